WITH p AS (SELECT DISTINCT pass_id, car, action_time, monitor_id FROM monitor_flow_action WHERE car IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN action_time - lag(action_time) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM p WINDOW w AS (PARTITION BY car ORDER BY action_time, pass_id)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY car ORDER BY action_time, pass_id ROWS UNBOUNDED PRECEDING) AS trip
  FROM marked),
trips AS (
  SELECT car, trip, list(monitor_id ORDER BY action_time, pass_id) AS route FROM numbered GROUP BY car, trip),
starts AS (SELECT car, trip, route, unnest(range(1, len(route))) AS first FROM trips),
parts AS (
  SELECT car, trip, route, first, unnest(range(first + 1, len(route) + 1)) AS last FROM starts)
SELECT array_to_string(route[first:last], ',') AS route, (last - first + 1)::INTEGER AS steps,
       count(DISTINCT car) AS cars, count(DISTINCT (car, trip)) AS trips
FROM parts GROUP BY route[first:last], last - first HAVING count(DISTINCT car) >= 10
