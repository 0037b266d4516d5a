-- Per day, the cars first seen that day.
SELECT date, count(*)::BIGINT AS new_cars
FROM (SELECT car, min(date) AS date FROM monitor_flow_action WHERE car IS NOT NULL GROUP BY car)
GROUP BY date
