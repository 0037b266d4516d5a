-- Car-days per first and last monitor of the day.
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action)
SELECT origin_monitor, destination_monitor, count(*)::BIGINT AS car_days
FROM (SELECT car, date, arg_min(monitor_id, (action_time, pass_id)) AS origin_monitor,
             arg_max(monitor_id, (action_time, pass_id)) AS destination_monitor
      FROM p WHERE car IS NOT NULL GROUP BY car, date)
GROUP BY ALL
