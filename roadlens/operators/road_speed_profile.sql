-- Per road and UTC hour: passes, mean speed and speeding passes.
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action)
SELECT road_id, to_timestamp(floor(epoch(action_time) / 3600) * 3600) AS hour,
       count(*)::BIGINT AS passes, avg(speed)::DOUBLE AS avg_speed, count(*) FILTER (WHERE speed > 120)::BIGINT AS speeding
FROM p WHERE road_id IS NOT NULL GROUP BY ALL
