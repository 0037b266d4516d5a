-- How every new task ends: the parameters it lacks decide.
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
checked AS (
    SELECT task_id, task_type, list_sort(list_filter([
        CASE WHEN start_date IS NULL THEN 'start_date' END,
        CASE WHEN end_date IS NULL THEN 'end_date' END,
        CASE WHEN task_type = 'monitorFlow' AND coalesce(top_num, 0) < 1 THEN 'top_num' END,
        CASE WHEN task_type = 'oneStepConvert' AND coalesce(len(route), 0) = 0 THEN 'route' END,
        CASE WHEN task_type = 'extractCar' AND coalesce(extract_num, 0) < 1 THEN 'extract_num' END],
        lambda x: x IS NOT NULL)) AS missing
    FROM tasks)
SELECT task_id, task_type,
       CASE WHEN len(missing) > 0 OR task_type NOT IN ('monitorFlow', 'areaTopRoad', 'oneStepConvert', 'withTheCar',
                                                       'extractCar', 'carTrack')
            THEN 'FAILED' ELSE 'FINISHED' END AS task_status, missing
FROM checked WHERE task_id IN (SELECT task_id FROM task WHERE task_status = 'NEW')
