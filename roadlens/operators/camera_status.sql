-- Each registered camera at the monitors that reported, marked seen or not (whole table).
WITH rng AS (SELECT * FROM monitor_flow_action),
reg AS (SELECT DISTINCT monitor_id, camera_id FROM monitor_camera_info),
rep AS (SELECT DISTINCT monitor_id FROM rng),
seen AS (SELECT DISTINCT monitor_id, camera_id FROM rng WHERE camera_id IS NOT NULL),
status AS (
    SELECT r.monitor_id, r.camera_id, s.camera_id IS NOT NULL AS seen
    FROM reg r JOIN rep USING (monitor_id)
    LEFT JOIN seen s ON r.monitor_id = s.monitor_id AND r.camera_id = s.camera_id
),
health AS (
    SELECT monitor_id,
           coalesce(list_sort(list(camera_id) FILTER (WHERE NOT seen)), []::VARCHAR[]) AS silent_camera_ids,
           count(*) FILTER (WHERE NOT seen)::BIGINT AS silent_count, count(*)::BIGINT AS registered_count,
           count(*) FILTER (WHERE NOT seen) = 0 AS is_normal
    FROM status GROUP BY monitor_id
)
SELECT monitor_id, camera_id, seen FROM status
