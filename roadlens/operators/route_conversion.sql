-- Step conversion rates along the first route-conversion task's route, half up to 2 places.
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
    SELECT * FROM tasks WHERE task_id = (SELECT min(task_id) FROM tasks WHERE task_type = 'oneStepConvert' AND start_date IS NOT NULL AND end_date IS NOT NULL AND len(route) > 0)
),
p AS (SELECT DISTINCT * FROM monitor_flow_action),
tracks AS (
    SELECT c.task_id, p.car, list(p.monitor_id ORDER BY p.action_time, p.pass_id) AS track
    FROM p JOIN chosen c ON p.date BETWEEN c.start_date AND c.end_date
    WHERE p.car IS NOT NULL GROUP BY c.task_id, p.car
),
steps AS (
    SELECT task_id, route, unnest(range(1, len(route) + 1)) AS step FROM chosen
),
counts AS (
    SELECT s.task_id, s.step, s.route,
           coalesce(sum(len(list_filter(range(1, len(t.track) - s.step + 2),
                                        lambda i: t.track[i:i + s.step - 1] = s.route[1:s.step]))), 0)::BIGINT AS occurrences
    FROM steps s LEFT JOIN tracks t ON t.task_id = s.task_id
    GROUP BY s.task_id, s.step, s.route
)
SELECT  array_to_string(b.route[1:b.step], ',') AS route_prefix,
       ((200 * b.occurrences + a.occurrences) // (2 * a.occurrences)) / 100.0 AS rate
FROM counts b JOIN counts a ON a.task_id = b.task_id AND a.step = b.step - 1
WHERE a.occurrences > 0 AND b.occurrences > 0
