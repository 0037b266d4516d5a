-- Per monitor, passes in four speed bands.
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action)
SELECT monitor_id,
       count(*) FILTER (WHERE speed <= 60)::BIGINT AS speed_0_60,
       count(*) FILTER (WHERE speed > 60 AND speed <= 90)::BIGINT AS speed_60_90,
       count(*) FILTER (WHERE speed > 90 AND speed <= 120)::BIGINT AS speed_90_120,
       count(*) FILTER (WHERE speed > 120)::BIGINT AS speed_120_max
FROM p GROUP BY monitor_id
