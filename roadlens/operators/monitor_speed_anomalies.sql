-- Monitor hours whose mean speed is over 30 km/h off the median for that hour of the week.
WITH p AS (
    SELECT DISTINCT pass_id, monitor_id, speed, floor(epoch(action_time) / 3600)::BIGINT AS h
    FROM monitor_flow_action WHERE speed IS NOT NULL AND action_time IS NOT NULL
),
usual AS (SELECT monitor_id, h % 168 AS w, median(speed)::DOUBLE AS usual_speed FROM p GROUP BY ALL),
hours AS (
    SELECT monitor_id, h, count(*)::BIGINT AS passes, avg(speed)::DOUBLE AS avg_speed,
           count(*) FILTER (WHERE speed IN (0, 999))::BIGINT AS fault_readings
    FROM p GROUP BY ALL
)
SELECT hours.monitor_id, to_timestamp(h * 3600) AS hour, passes, avg_speed, usual_speed, fault_readings
FROM hours JOIN usual ON hours.monitor_id IS NOT DISTINCT FROM usual.monitor_id AND h % 168 = w
WHERE abs(avg_speed - usual_speed) > 30
