-- The 100 plates with most passes, ties to the smaller plate.
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action)
SELECT car, passes, monitors, first_seen, last_seen
FROM (SELECT car, count(*)::BIGINT AS passes, count(DISTINCT monitor_id)::BIGINT AS monitors,
             min(action_time) AS first_seen, max(action_time) AS last_seen
      FROM p WHERE car IS NOT NULL GROUP BY car)
ORDER BY passes DESC, car LIMIT 100
