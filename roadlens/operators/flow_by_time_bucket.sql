-- Passes per monitor and five-minute UTC bucket, with a readable label.
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action)
SELECT monitor_id, bucket_start,
       strftime(bucket_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') || '~'
           || strftime((bucket_start + INTERVAL 300 SECOND) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS label,
       count(*)::BIGINT AS car_count
FROM (SELECT monitor_id, to_timestamp(floor(epoch(action_time) / 300) * 300) AS bucket_start FROM p)
GROUP BY monitor_id, bucket_start
