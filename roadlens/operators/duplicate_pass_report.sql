-- Passes stored more than once, with their number of copies.
SELECT pass_id, count(*)::BIGINT AS copies, any_value(date) AS date, any_value(monitor_id) AS monitor_id
FROM monitor_flow_action GROUP BY pass_id HAVING count(*) > 1
