-- Cars speeding on at least three distinct dates.
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action)
SELECT car, count(DISTINCT date)::BIGINT AS speeding_days, count(*)::BIGINT AS speeding_passes, max(speed) AS max_speed
FROM p WHERE speed > 120 AND car IS NOT NULL GROUP BY car HAVING count(DISTINCT date) >= 3
