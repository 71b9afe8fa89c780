-- Each partition's position, end and unread records.
WITH markers AS (
    SELECT topic, max(batch_time_ms) AS marker_ms FROM batch_reports WHERE failure_reason IS NULL GROUP BY topic
),
positions AS (
    SELECT topic, partition_id, arg_max(until_offset, batch_time_ms) AS next_offset, max(batch_time_ms) AS position_ms
    FROM offset_ledger JOIN markers USING (topic)
    WHERE batch_time_ms <= marker_ms
    GROUP BY ALL
),
records AS (
    SELECT
        DISTINCT topic,
        partition_id,
        msg_offset,
        arrived_at,
        next_offset,
        coalesce(msg_offset >= next_offset, true) AS is_pending
    FROM topic_records LEFT JOIN positions USING (topic, partition_id)
)
SELECT
    topic,
    partition_id,
    next_offset,
    max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (is_pending) AS pending_records,
    floor(epoch_us(min(arrived_at) FILTER (is_pending)) / 1000)::BIGINT AS oldest_pending_ms
FROM records
GROUP BY ALL
