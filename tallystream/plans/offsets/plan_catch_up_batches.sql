-- Each partition's unread offsets in adjoining chunks of 100.
WITH markers AS (
    SELECT topic, max(batch_time_ms) AS marker_ms FROM batch_reports WHERE failure_reason IS NULL GROUP BY topic
),
positions AS (
    SELECT topic, partition_id, arg_max(until_offset, batch_time_ms) AS next_offset, max(batch_time_ms) AS position_ms
    FROM offset_ledger JOIN markers USING (topic)
    WHERE batch_time_ms <= marker_ms
    GROUP BY ALL
),
backlog AS (
    SELECT *, (row_number() OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) + 99) // 100 AS chunk_no
    FROM (SELECT DISTINCT topic, partition_id, msg_offset FROM topic_records)
    LEFT JOIN positions USING (topic, partition_id)
    WHERE coalesce(msg_offset >= next_offset, true)
)
SELECT
    topic,
    partition_id,
    chunk_no,
    coalesce(
        lag(max(msg_offset) + 1) OVER (PARTITION BY topic, partition_id ORDER BY chunk_no), next_offset, min(msg_offset)
    ) AS from_offset,
    max(msg_offset) + 1 AS until_offset,
    count(*) AS records
FROM backlog
GROUP BY topic, partition_id, chunk_no, next_offset
