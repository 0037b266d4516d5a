-- A camera registry built from the cameras seen in the passes.
SELECT DISTINCT monitor_id, camera_id FROM monitor_flow_action WHERE camera_id IS NOT NULL
