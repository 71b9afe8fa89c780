-- The least-squares line of duration on size over each topic's successful batches.
WITH durations AS (
    SELECT topic, batch_time_ms, max(epoch_us(finished_at) - epoch_us(started_at)) / 1000 AS duration
    FROM batch_reports
    WHERE failure_reason IS NULL AND started_at IS NOT NULL AND finished_at IS NOT NULL
    GROUP BY ALL
),
sizes AS (
    SELECT topic, batch_time_ms, sum(until_offset - from_offset) AS size
    FROM (SELECT DISTINCT * FROM offset_ledger) GROUP BY ALL
)
SELECT
    topic,
    count(*) AS batches,
    if(min(size) < max(size), regr_intercept(duration, size), NULL) AS base_ms,
    if(min(size) < max(size), regr_slope(duration, size), NULL) AS ms_per_record
FROM durations JOIN sizes USING (topic, batch_time_ms)
GROUP BY topic
