-- Per car and day: passes, monitors, first and last sighting, top speed.
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action)
SELECT car, date, count(*)::BIGINT AS passes, count(DISTINCT monitor_id)::BIGINT AS monitors,
       min(action_time) AS first_seen, max(action_time) AS last_seen, max(speed) AS max_speed
FROM p WHERE car IS NOT NULL GROUP BY car, date
