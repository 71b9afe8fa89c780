-- The ledger rows of each topic's last successful batch.
WITH markers AS (
    SELECT topic, max(batch_time_ms) AS marker_ms FROM batch_reports WHERE failure_reason IS NULL GROUP BY topic
)
SELECT DISTINCT batch_time_ms, topic, partition_id, from_offset, until_offset
FROM offset_ledger JOIN markers USING (topic)
WHERE batch_time_ms = marker_ms
