-- For each date, the five busiest monitors.
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action)
SELECT date, monitor_id, car_count, rank::INTEGER AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY car_count DESC, monitor_id DESC) AS rank
      FROM (SELECT date, monitor_id, count(*)::BIGINT AS car_count FROM p GROUP BY ALL))
WHERE rank <= 5
