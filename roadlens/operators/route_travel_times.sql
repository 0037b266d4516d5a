-- Per step of the first route-conversion task's route: direct transitions between its two monitors and their travel seconds.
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
seq AS (
    SELECT p.car, p.monitor_id, p.action_time,
           row_number() OVER (PARTITION BY p.car ORDER BY p.action_time, p.pass_id) AS rn
    FROM p, chosen WHERE p.date BETWEEN chosen.start_date AND chosen.end_date AND p.car IS NOT NULL
),
moves AS (
    SELECT b.monitor_id AS from_monitor, a.monitor_id AS to_monitor,
           epoch(a.action_time) - epoch(b.action_time) AS gap
    FROM seq a JOIN seq b ON a.car = b.car AND b.rn = a.rn - 1
),
steps AS (
    SELECT i::INTEGER AS step, route[i] AS from_monitor, route[i + 1] AS to_monitor
    FROM chosen, unnest(range(1, len(route))) AS t(i)
)
SELECT s.step, s.from_monitor, s.to_monitor, count(m.gap)::BIGINT AS transitions,
       min(m.gap)::BIGINT AS min_seconds, avg(m.gap)::DOUBLE AS avg_seconds, max(m.gap)::BIGINT AS max_seconds
FROM steps s LEFT JOIN moves m ON m.from_monitor = s.from_monitor AND m.to_monitor = s.to_monitor
GROUP BY s.step, s.from_monitor, s.to_monitor
