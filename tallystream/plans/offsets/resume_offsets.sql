-- Where each partition's last range at or before the marker ends.
WITH markers AS (
    SELECT topic, max(batch_time_ms) AS marker_ms FROM batch_reports WHERE failure_reason IS NULL GROUP BY topic
),
positions AS (
    SELECT topic, partition_id, arg_max(until_offset, batch_time_ms) AS next_offset, max(batch_time_ms) AS position_ms
    FROM offset_ledger JOIN markers USING (topic)
    WHERE batch_time_ms <= marker_ms
    GROUP BY ALL
)
SELECT topic, partition_id, next_offset, position_ms AS batch_time_ms FROM positions
