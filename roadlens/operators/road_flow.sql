-- Passes per district name and road, with sorted 'monitor_id=n' strings.
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action),
named AS (
    SELECT a.area_name, p.date, p.road_id, p.monitor_id
    FROM p JOIN area_info a ON p.area_id = a.area_id
    WHERE p.road_id IS NOT NULL
)
SELECT area_name, road_id, sum(n)::BIGINT AS car_count, list_sort(list(monitor_id || '=' || n::VARCHAR)) AS monitor_infos
FROM (SELECT area_name, road_id, monitor_id, count(*) AS n FROM named GROUP BY ALL)
GROUP BY area_name, road_id
