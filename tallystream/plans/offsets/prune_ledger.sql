-- The ledger rows that are recent, uncommitted or define a position.
WITH markers AS (
    SELECT topic, max(batch_time_ms) AS marker_ms FROM batch_reports WHERE failure_reason IS NULL GROUP BY topic
),
positions AS (
    SELECT topic, partition_id, arg_max(until_offset, batch_time_ms) AS next_offset, max(batch_time_ms) AS position_ms
    FROM offset_ledger JOIN markers USING (topic)
    WHERE batch_time_ms <= marker_ms
    GROUP BY ALL
)
SELECT DISTINCT batch_time_ms, topic, partition_id, from_offset, until_offset
FROM offset_ledger LEFT JOIN markers USING (topic) LEFT JOIN positions USING (topic, partition_id)
WHERE marker_ms IS NULL OR batch_time_ms > marker_ms - 600000 OR batch_time_ms = position_ms
