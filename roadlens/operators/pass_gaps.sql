-- Each pass with the same car's previous pass.
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action),
seq AS (
    SELECT car, pass_id, action_time, monitor_id, date,
           row_number() OVER (PARTITION BY car ORDER BY action_time, pass_id) AS rn
    FROM p WHERE car IS NOT NULL
)
SELECT a.pass_id, a.car, a.action_time, a.monitor_id, b.pass_id AS prev_pass_id, b.monitor_id AS prev_monitor_id,
       (epoch(a.action_time) - epoch(b.action_time))::BIGINT AS gap_seconds
FROM seq a LEFT JOIN seq b ON a.car = b.car AND b.rn = a.rn - 1
