-- Every row at or above its partition's position.
WITH markers AS (
    SELECT topic, max(batch_time_ms) AS marker_ms FROM batch_reports WHERE failure_reason IS NULL GROUP BY topic
),
positions AS (
    SELECT topic, partition_id, arg_max(until_offset, batch_time_ms) AS next_offset, max(batch_time_ms) AS position_ms
    FROM offset_ledger JOIN markers USING (topic)
    WHERE batch_time_ms <= marker_ms
    GROUP BY ALL
)
SELECT topic, partition_id, msg_offset, msg_key, hex(msg_value) AS value_hex
FROM topic_records LEFT JOIN positions USING (topic, partition_id)
WHERE coalesce(msg_offset >= next_offset, true)
