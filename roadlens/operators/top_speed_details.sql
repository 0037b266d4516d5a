-- The ten fastest speeding passes at each of the topNum monitors with most speeding passes.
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
    SELECT * FROM tasks WHERE task_id = (SELECT min(task_id) FROM tasks WHERE task_type = 'monitorFlow' AND top_num IS NOT NULL)
),
p AS (SELECT DISTINCT * FROM monitor_flow_action),
s AS (SELECT * FROM p WHERE speed > 120),
kept AS (
    SELECT monitor_id FROM (
        SELECT monitor_id, row_number() OVER (ORDER BY n DESC, monitor_id ASC) AS rn
        FROM (SELECT monitor_id, count(*) AS n FROM s GROUP BY 1)), chosen
    WHERE rn <= chosen.top_num
)
SELECT task_id, pass_id, date, monitor_id, camera_id, car, action_time, speed, road_id
FROM (SELECT chosen.task_id::BIGINT AS task_id, s.*,
             row_number() OVER (PARTITION BY s.monitor_id ORDER BY s.speed DESC, s.pass_id) AS rn
      FROM s JOIN kept USING (monitor_id), chosen)
WHERE rn <= 10
