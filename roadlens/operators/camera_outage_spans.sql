-- Maximal runs of consecutive silent days per registered camera whose monitor reported on each of them.
WITH silent AS (
    SELECT md.date, r.monitor_id, r.camera_id
    FROM (SELECT DISTINCT date, monitor_id FROM monitor_flow_action) md
    JOIN (SELECT DISTINCT monitor_id, camera_id FROM monitor_camera_info) r USING (monitor_id)
    WHERE NOT EXISTS (SELECT 1 FROM monitor_flow_action m
                      WHERE m.date = md.date AND m.monitor_id = r.monitor_id AND m.camera_id = r.camera_id)
),
runs AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY monitor_id, camera_id ORDER BY date) AS INTEGER) AS run
    FROM silent
)
SELECT monitor_id, camera_id, min(date) AS first_day, max(date) AS last_day, count(*)::BIGINT AS days
FROM runs GROUP BY monitor_id, camera_id, run
