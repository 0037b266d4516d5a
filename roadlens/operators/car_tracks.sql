-- Each car's monitors in time order.
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action)
SELECT car, list(monitor_id ORDER BY action_time, pass_id) AS track, count(*)::BIGINT AS passes
FROM p WHERE car IS NOT NULL GROUP BY car
