-- Every pass faster than 120 km/h, once per pass_id.
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action)
SELECT * FROM p WHERE speed > 120
