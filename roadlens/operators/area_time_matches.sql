-- Pairs of passes by one car in districts 01 and 02 at most an hour apart.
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
p AS (SELECT DISTINCT * FROM monitor_flow_action),
r AS (SELECT p.* FROM p, chosen WHERE p.date BETWEEN chosen.start_date AND chosen.end_date AND p.car IS NOT NULL)
SELECT a.car, a.pass_id AS pass_id_a, a.action_time AS action_time_a, a.monitor_id AS monitor_id_a,
       b.pass_id AS pass_id_b, b.action_time AS action_time_b, b.monitor_id AS monitor_id_b
FROM r a JOIN r b ON a.car = b.car AND abs(epoch(a.action_time) - epoch(b.action_time)) <= 3600
WHERE a.area_id = '01' AND b.area_id = '02'
