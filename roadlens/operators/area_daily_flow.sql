-- Per district name and day: passes and distinct plates.
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action)
SELECT a.area_name, p.date, count(*)::BIGINT AS passes, count(DISTINCT p.car)::BIGINT AS cars
FROM p JOIN area_info a ON p.area_id = a.area_id
GROUP BY ALL
