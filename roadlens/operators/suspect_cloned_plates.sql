-- Pairs of passes with one plate in two districts less than a minute apart.
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action),
r AS (SELECT * FROM p WHERE car IS NOT NULL AND area_id IS NOT NULL)
SELECT a.car, a.pass_id AS pass_id_a, b.pass_id AS pass_id_b, a.area_id AS area_id_a, b.area_id AS area_id_b,
       abs(epoch(a.action_time) - epoch(b.action_time))::BIGINT AS gap_seconds
FROM r a JOIN r b ON a.car = b.car AND a.pass_id < b.pass_id AND a.area_id <> b.area_id
                 AND abs(epoch(a.action_time) - epoch(b.action_time)) < 60
