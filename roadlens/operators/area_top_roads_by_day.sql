-- For each day, the three busiest roads per district name.
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action),
named AS (
    SELECT a.area_name, p.date, p.road_id, p.monitor_id
    FROM p JOIN area_info a ON p.area_id = a.area_id
    WHERE p.road_id IS NOT NULL
)
SELECT date, area_name, road_id, car_count, monitor_infos, CASE WHEN car_count > 170 THEN 'A LEVEL' WHEN car_count > 160 THEN 'B LEVEL'
            WHEN car_count > 150 THEN 'C LEVEL' ELSE 'D LEVEL' END AS flow_level
FROM (
    SELECT *, row_number() OVER (PARTITION BY date, area_name ORDER BY car_count DESC, road_id) AS rn
    FROM (SELECT date, area_name, road_id, sum(n)::BIGINT AS car_count,
                 list_sort(list(monitor_id || '=' || n::VARCHAR)) AS monitor_infos
          FROM (SELECT date, area_name, road_id, monitor_id, count(*) AS n FROM named GROUP BY ALL)
          GROUP BY date, area_name, road_id))
WHERE rn <= 3
