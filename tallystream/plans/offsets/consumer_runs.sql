-- Each topic's runs of batches at most 60 seconds apart.
WITH batches AS (
    SELECT
        topic,
        batch_time_ms,
        bool_and(failure_reason IS NOT NULL) AS is_failed,
        bool_or(epoch_us(finished_at) - epoch_us(started_at) > 60000000) AS is_slow,
        batch_time_ms - lag(batch_time_ms) OVER (PARTITION BY topic ORDER BY batch_time_ms) - 60000 AS pause_ms
    FROM batch_reports
    GROUP BY topic, batch_time_ms
)
SELECT
    topic,
    min(batch_time_ms) AS first_batch_ms,
    max(batch_time_ms) AS last_batch_ms,
    count(*) AS batches,
    count(*) FILTER (is_failed) AS failed_batches,
    count(*) FILTER (is_slow) AS slow_batches,
    max(pause_ms) FILTER (pause_ms > 0) AS downtime_ms
FROM (SELECT *, count(*) FILTER (pause_ms > 0) OVER (PARTITION BY topic ORDER BY batch_time_ms) AS run_no FROM batches)
GROUP BY topic, run_no
