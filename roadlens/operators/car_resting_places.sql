-- Per car, the monitor it most often passed last before a pause of four hours or more.
WITH p AS (SELECT DISTINCT pass_id, car, monitor_id, action_time FROM monitor_flow_action WHERE car IS NOT NULL),
gaps AS (
    SELECT car, monitor_id,
           epoch_us(lead(action_time) OVER (PARTITION BY car ORDER BY action_time, pass_id)) - epoch_us(action_time) AS gap
    FROM p
),
places AS (
    SELECT car, monitor_id, count(*) AS n, sum(gap) AS rested FROM gaps WHERE gap >= 14400000000 GROUP BY ALL
)
SELECT car, monitor_id, n AS rests_there, CAST(sum(n) OVER (PARTITION BY car) AS BIGINT) AS rests
FROM places
QUALIFY row_number() OVER (PARTITION BY car ORDER BY n DESC, rested DESC, monitor_id) = 1
