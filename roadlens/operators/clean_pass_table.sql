-- Each pass once, under its own day, with its plate in one spelling and without sensor faults.
SELECT DISTINCT pass_id, CAST(action_time AT TIME ZONE 'UTC' AS DATE) AS date, monitor_id, camera_id,
       upper(nullif(regexp_extract(car, '([\x{4E00}-\x{9FFF}][A-Za-z][A-Za-z0-9]{5})([^A-Za-z0-9]|$)', 1), '')) AS car,
       action_time, CASE WHEN speed NOT IN (0, 999) THEN speed END AS speed, road_id, area_id
FROM monitor_flow_action
