-- The least and one past the greatest offset of each batch in each partition.
WITH ranges AS (
    SELECT
        floor(epoch_us(arrived_at) / 60000000)::BIGINT * 60000 + 60000 AS batch_time_ms,
        topic,
        partition_id,
        min(msg_offset) AS from_offset,
        max(msg_offset) + 1 AS until_offset
    FROM topic_records
    GROUP BY ALL
)
SELECT batch_time_ms, topic, partition_id, from_offset, until_offset FROM ranges
