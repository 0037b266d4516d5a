-- Days on which a registered camera recorded nothing while its monitor reported.
SELECT md.date, r.monitor_id, r.camera_id
FROM (SELECT DISTINCT date, monitor_id FROM monitor_flow_action) md
JOIN (SELECT DISTINCT monitor_id, camera_id FROM monitor_camera_info) r USING (monitor_id)
WHERE NOT EXISTS (SELECT 1 FROM monitor_flow_action m
                  WHERE m.date = md.date AND m.monitor_id = r.monitor_id AND m.camera_id = r.camera_id)
