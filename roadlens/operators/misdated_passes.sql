-- Passes filed under a day other than the UTC day of their photograph.
SELECT pass_id, date, action_date, (date - action_date)::INTEGER AS days_late
FROM (SELECT DISTINCT pass_id, date, CAST(action_time AT TIME ZONE 'UTC' AS DATE) AS action_date FROM monitor_flow_action)
WHERE date <> action_date
