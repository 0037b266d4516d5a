-- Passes per district name, road and monitor, each pass_id once; unknown districts and null roads drop out.
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action)
SELECT a.area_name, p.road_id, p.monitor_id, count(*)::BIGINT AS car_count
FROM p JOIN area_info a ON p.area_id = a.area_id
WHERE p.road_id IS NOT NULL
GROUP BY ALL
