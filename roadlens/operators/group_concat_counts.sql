-- Per district id and road, the packed 'monitor=n|...' histogram.
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action),
gcc AS (
    SELECT area_id, road_id, string_agg(monitor_id || '=' || n::VARCHAR, '|' ORDER BY monitor_id) AS monitor_counts
    FROM (SELECT area_id, road_id, monitor_id, count(*) AS n FROM p
          WHERE area_id IS NOT NULL AND road_id IS NOT NULL GROUP BY ALL)
    GROUP BY area_id, road_id
)
SELECT * FROM gcc
