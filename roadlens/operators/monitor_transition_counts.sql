-- Transitions between consecutive passes of a car, with the mean gap.
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action),
seq AS (
    SELECT car, pass_id, action_time, monitor_id, date,
           row_number() OVER (PARTITION BY car ORDER BY action_time, pass_id) AS rn
    FROM p WHERE car IS NOT NULL
)
SELECT b.monitor_id AS from_monitor, a.monitor_id AS to_monitor, count(*)::BIGINT AS transitions,
       avg(epoch(a.action_time) - epoch(b.action_time))::DOUBLE AS avg_gap_seconds
FROM seq a JOIN seq b ON a.car = b.car AND b.rn = a.rn - 1
GROUP BY ALL
