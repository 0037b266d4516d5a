WITH p AS (SELECT DISTINCT pass_id, car, action_time, monitor_id FROM monitor_flow_action WHERE car IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN action_time - lag(action_time) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM p WINDOW w AS (PARTITION BY car ORDER BY action_time, pass_id)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY car ORDER BY action_time, pass_id ROWS UNBOUNDED PRECEDING)::BIGINT AS trip
  FROM marked)
SELECT car, trip, min(action_time) AS started, max(action_time) AS ended,
       list(monitor_id ORDER BY action_time, pass_id) AS route
FROM numbered GROUP BY car, trip
