-- Per monitor, the UTC hour of day with most passes (ties to the smaller hour).
WITH p AS (SELECT DISTINCT * FROM monitor_flow_action)
SELECT monitor_id, hour AS peak_hour, n::BIGINT AS peak_passes, total::BIGINT AS passes
FROM (
    SELECT *, row_number() OVER (PARTITION BY monitor_id ORDER BY n DESC, hour) AS rn,
              sum(n) OVER (PARTITION BY monitor_id) AS total
    FROM (SELECT monitor_id, CAST(hour(action_time AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS n
          FROM p GROUP BY ALL)
)
WHERE rn = 1
