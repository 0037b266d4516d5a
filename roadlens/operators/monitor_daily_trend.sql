-- Per monitor and day: passes, passes the calendar day before, and the change.
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action),
d AS (SELECT monitor_id, date, count(*)::BIGINT AS car_count FROM p GROUP BY ALL)
SELECT a.monitor_id, a.date, a.car_count, coalesce(b.car_count, 0)::BIGINT AS prev_count,
       (a.car_count - coalesce(b.car_count, 0))::BIGINT AS change
FROM d a LEFT JOIN d b ON a.monitor_id = b.monitor_id AND b.date = a.date - 1
