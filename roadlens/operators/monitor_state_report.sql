-- Network camera totals for the first monitor-flow task's range.
WITH tp AS (
    SELECT task_id, task_type, json_valid(task_params) AS params_valid,
           CASE WHEN json_valid(task_params) THEN json_extract_string(task_params, '$.startDate[0]') END AS s_start,
           CASE WHEN json_valid(task_params) THEN json_extract_string(task_params, '$.endDate[0]') END AS s_end,
           CASE WHEN json_valid(task_params) THEN trim(json_extract_string(task_params, '$.topNum[0]')) END AS s_top,
           CASE WHEN json_valid(task_params) THEN json_extract_string(task_params, '$.roadFlow[0]') END AS s_route,
           CASE WHEN json_valid(task_params) THEN trim(json_extract_string(task_params, '$.extractNum[0]')) END AS s_extract,
           CASE WHEN json_valid(task_params) THEN trim(json_extract_string(task_params, '$.minShared[0]')) END AS s_shared
    FROM task
),
tasks AS (
    SELECT task_id, task_type, params_valid,
           CASE WHEN regexp_full_match(s_start, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(s_start AS DATE) END AS start_date,
           CASE WHEN regexp_full_match(s_end, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(s_end AS DATE) END AS end_date,
           CASE WHEN regexp_full_match(s_top, '[+-]?\d+') THEN TRY_CAST(s_top AS INTEGER) END AS top_num,
           CASE WHEN s_route IS NOT NULL
                THEN list_filter(list_transform(string_split(s_route, ','), lambda x: trim(x)), lambda x: x <> '') END AS route,
           CASE WHEN regexp_full_match(s_extract, '[+-]?\d+') THEN TRY_CAST(s_extract AS INTEGER) END AS extract_num,
           CASE WHEN regexp_full_match(s_shared, '[+-]?\d+') THEN TRY_CAST(s_shared AS INTEGER) END AS min_shared
    FROM tp
),
chosen AS (
    SELECT * FROM tasks WHERE task_id = (SELECT min(task_id) FROM tasks WHERE task_type = 'monitorFlow' AND start_date IS NOT NULL AND end_date IS NOT NULL)
),
rng AS (SELECT m.* FROM monitor_flow_action m, chosen WHERE m.date BETWEEN chosen.start_date AND chosen.end_date),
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
SELECT (SELECT task_id FROM chosen)::BIGINT AS task_id,
       count(*) FILTER (WHERE is_normal)::BIGINT AS normal_monitor_count,
       coalesce(sum(registered_count - silent_count), 0)::BIGINT AS normal_camera_count,
       count(*) FILTER (WHERE NOT is_normal)::BIGINT AS abnormal_monitor_count,
       coalesce(sum(silent_count), 0)::BIGINT AS abnormal_camera_count,
       coalesce(string_agg(monitor_id || ':' || array_to_string(silent_camera_ids, ',') || '|count:' || silent_count::VARCHAR,
                           '-' ORDER BY monitor_id), '') AS abnormal_monitor_camera_infos
FROM health
