-- Each pass once, an unknown district or road replaced by the most common known one at its monitor.
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action),
areas AS (
    SELECT monitor_id, area_id AS usual_area
    FROM (SELECT monitor_id, area_id, count(*) AS n FROM p WHERE area_id IN (SELECT area_id FROM area_info) GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY monitor_id ORDER BY n DESC, area_id) = 1
),
roads AS (
    SELECT monitor_id, road_id AS usual_road
    FROM (SELECT monitor_id, road_id, count(*) AS n FROM p WHERE road_id IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY monitor_id ORDER BY n DESC, road_id) = 1
),
completed AS (
    SELECT p.*, coalesce(p.road_id, usual_road) AS road,
           CASE WHEN p.area_id IN (SELECT area_id FROM area_info) THEN p.area_id
                ELSE coalesce(usual_area, p.area_id) END AS area
    FROM p LEFT JOIN areas USING (monitor_id) LEFT JOIN roads USING (monitor_id)
)
SELECT pass_id, date, monitor_id, camera_id, car, action_time, speed, road AS road_id, area AS area_id,
       area IS DISTINCT FROM area_id OR road IS DISTINCT FROM road_id AS repaired
FROM completed
