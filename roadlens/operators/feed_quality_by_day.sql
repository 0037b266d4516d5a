-- Per UTC arrival day: deliveries, valid ones, each reject reason, and retries of an earlier delivery within an hour.
WITH raw AS (
    SELECT message_id, arrival_time,
           CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
    FROM pass_messages
),
split AS (
    SELECT message_id, arrival_time, string_split(line, chr(9)) AS parts FROM raw
),
fields AS (
    SELECT message_id, arrival_time, len(parts) = 8 AS ok,
           list_transform(parts, lambda x: CASE WHEN trim(x) IN ('', 'null', 'NULL') THEN NULL ELSE trim(x) END) AS f
    FROM split
),
typed AS (
    SELECT message_id, arrival_time, ok,
           CASE WHEN ok AND regexp_full_match(f[1], '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(f[1] AS DATE) END AS date,
           CASE WHEN ok AND regexp_full_match(f[2], '[0-9]+') THEN lpad(f[2], CAST(greatest(4, length(f[2])) AS INTEGER), '0') END AS monitor_id,
           CASE WHEN ok AND regexp_full_match(f[3], '[0-9]+') THEN lpad(f[3], CAST(greatest(5, length(f[3])) AS INTEGER), '0') END AS camera_id,
           CASE WHEN ok THEN f[4] END AS car,
           CASE WHEN ok AND regexp_full_match(f[5], '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN f[5] END AS t_text,
           CASE WHEN ok AND regexp_full_match(f[6], '[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS speed,
           CASE WHEN ok AND regexp_full_match(f[7], '[0-9]+') THEN regexp_replace(f[7], '^0+([0-9])', '\1') END AS road_id,
           CASE WHEN ok AND regexp_full_match(f[8], '[0-9]+') THEN lpad(f[8], CAST(greatest(2, length(f[8])) AS INTEGER), '0') END AS area_id
    FROM fields
),
timed AS (
    SELECT *, list_transform(regexp_split_to_array(t_text, '[- :]'), lambda x: CAST(x AS INTEGER)) AS tp
    FROM typed
),
parsed AS (
    SELECT message_id, arrival_time, date, monitor_id, camera_id, car,
           CASE WHEN t_text IS NOT NULL AND tp[4] <= 23 AND tp[5] <= 59 AND tp[6] <= 59
                     AND TRY_CAST(printf('%04d-%02d-%02d', tp[1], tp[2], tp[3]) AS DATE) IS NOT NULL
                THEN timezone('UTC', make_timestamp(tp[1], tp[2], tp[3], tp[4], tp[5], tp[6])) END AS action_time,
           speed, road_id, area_id, ok
    FROM timed
),
feed AS (
    SELECT message_id, arrival_time, date, monitor_id, camera_id, car, action_time, speed, road_id, area_id,
           CASE WHEN NOT ok THEN 'field_count'
                WHEN action_time IS NULL THEN 'bad_time'
                WHEN monitor_id IS NULL THEN 'no_monitor' END AS reject_reason
    FROM parsed
),
retry AS (
    SELECT m.message_id FROM pass_messages m
    WHERE EXISTS (SELECT 1 FROM pass_messages e
                  WHERE e.value = m.value AND e.message_id < m.message_id
                    AND abs(epoch(m.arrival_time) - epoch(e.arrival_time)) <= 3600)
)
SELECT CAST(f.arrival_time AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
       count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE f.reject_reason IS NULL)::BIGINT AS valid,
       count(*) FILTER (WHERE f.reject_reason = 'field_count')::BIGINT AS field_count,
       count(*) FILTER (WHERE f.reject_reason = 'bad_time')::BIGINT AS bad_time,
       count(*) FILTER (WHERE f.reject_reason = 'no_monitor')::BIGINT AS no_monitor,
       count(r.message_id)::BIGINT AS retries
FROM feed f LEFT JOIN retry r ON f.message_id = r.message_id
GROUP BY 1
