-- The distinct plates seen at four monitors.
SELECT DISTINCT car FROM monitor_flow_action
WHERE car IS NOT NULL AND monitor_id IN ('0000', '0001', '0002', '0003')
