-- Runs of at least three consecutive five-minute intervals with a mean speed of at most 60 km/h.
WITH p AS (
    SELECT DISTINCT pass_id, monitor_id, speed, floor(epoch(action_time) / 300)::BIGINT AS slot
    FROM monitor_flow_action WHERE speed IS NOT NULL AND action_time IS NOT NULL
),
slow AS (
    SELECT monitor_id, slot, count(*) AS n, sum(speed) AS total FROM p GROUP BY ALL HAVING avg(speed) <= 60
),
marked AS (
    SELECT *, CASE WHEN lag(slot) OVER (PARTITION BY monitor_id ORDER BY slot) = slot - 1 THEN 0 ELSE 1 END AS fresh
    FROM slow
),
runs AS (SELECT *, sum(fresh) OVER (PARTITION BY monitor_id ORDER BY slot) AS run FROM marked)
SELECT monitor_id, to_timestamp(min(slot) * 300) AS spell_start, to_timestamp((max(slot) + 1) * 300) AS spell_end,
       count(*)::BIGINT AS intervals, sum(n)::BIGINT AS passes, (sum(total) / sum(n))::DOUBLE AS avg_speed
FROM runs GROUP BY monitor_id, run HAVING count(*) >= 3
