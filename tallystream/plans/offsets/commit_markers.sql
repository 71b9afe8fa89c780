-- Each topic's last successful and last reported batch.
SELECT
    topic,
    max(reports.batch_time_ms) FILTER (failure_reason IS NULL) AS batch_time_ms,
    max(reports.batch_time_ms) AS last_reported_ms
FROM batch_reports AS reports
GROUP BY topic
