-- Passes per monitor over the whole table, each pass_id once.
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action)
SELECT monitor_id, count(*)::BIGINT AS car_count FROM p GROUP BY monitor_id
