-- Passes per district id, road and monitor: what unpacking the packed histograms gives.
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action)
SELECT area_id, road_id, monitor_id, count(*)::BIGINT AS n FROM p
WHERE area_id IS NOT NULL AND road_id IS NOT NULL GROUP BY ALL
