-- Reporting cameras missing from the registry at their monitor.
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action)
SELECT a.monitor_id, a.camera_id, a.passes, a.first_seen, a.last_seen,
       a.monitor_id IN (SELECT monitor_id FROM monitor_camera_info) AS monitor_registered
FROM (SELECT monitor_id, camera_id, count(*)::BIGINT AS passes, min(action_time) AS first_seen,
             max(action_time) AS last_seen
      FROM p WHERE camera_id IS NOT NULL GROUP BY ALL) a
WHERE NOT EXISTS (SELECT 1 FROM monitor_camera_info r WHERE r.monitor_id = a.monitor_id AND r.camera_id = a.camera_id)
