-- The sorted distinct plates per monitor and five-minute bucket.
WITH occ AS (
    SELECT DISTINCT monitor_id, to_timestamp(floor(epoch(action_time) / 300) * 300) AS bucket_start, car
    FROM monitor_flow_action WHERE car IS NOT NULL
)
SELECT monitor_id, bucket_start, list_sort(list(car)) AS cars, count(*)::BIGINT AS car_count
FROM occ GROUP BY monitor_id, bucket_start
