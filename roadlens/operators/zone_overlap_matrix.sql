-- For each pair of districts, the cars seen in both.
WITH ca AS (SELECT DISTINCT car, area_id FROM monitor_flow_action WHERE car IS NOT NULL AND area_id IS NOT NULL)
SELECT a.area_id AS area_a, b.area_id AS area_b, count(*)::BIGINT AS shared_cars
FROM ca a JOIN ca b ON a.car = b.car AND a.area_id < b.area_id
GROUP BY ALL
