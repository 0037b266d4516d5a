-- Each car's monitors in time order, per day.
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action)
SELECT date, car, track, array_to_string(track, ',') AS track_text
FROM (SELECT date, car, list(monitor_id ORDER BY action_time, pass_id) AS track
      FROM p WHERE car IS NOT NULL GROUP BY date, car)
