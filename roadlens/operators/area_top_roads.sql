-- The three busiest roads per district name in the first road-ranking task's range, graded.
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
    SELECT * FROM tasks WHERE task_id = (SELECT min(task_id) FROM tasks WHERE task_type = 'areaTopRoad' AND start_date IS NOT NULL AND end_date IS NOT NULL)
),
p AS (SELECT DISTINCT * FROM monitor_flow_action),
named AS (
    SELECT a.area_name, p.date, p.road_id, p.monitor_id
    FROM p JOIN area_info a ON p.area_id = a.area_id
    WHERE p.road_id IS NOT NULL
)
SELECT area_name, road_id, car_count, monitor_infos, CASE WHEN car_count > 170 THEN 'A LEVEL' WHEN car_count > 160 THEN 'B LEVEL'
            WHEN car_count > 150 THEN 'C LEVEL' ELSE 'D LEVEL' END AS flow_level
FROM (
    SELECT *, row_number() OVER (PARTITION BY area_name ORDER BY car_count DESC, road_id) AS rn
    FROM (SELECT area_name, road_id, sum(n)::BIGINT AS car_count,
                 list_sort(list(monitor_id || '=' || n::VARCHAR)) AS monitor_infos
          FROM (SELECT area_name, road_id, monitor_id, count(*) AS n
                FROM named, chosen WHERE named.date BETWEEN chosen.start_date AND chosen.end_date GROUP BY ALL)
          GROUP BY area_name, road_id))
WHERE rn <= 3
