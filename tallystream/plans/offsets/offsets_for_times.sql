-- Each partition's least offset from every five-minute mark at which its topic had traffic.
WITH arrivals AS (
    SELECT
        topic,
        partition_id,
        floor(epoch_us(arrived_at) / 300000000)::BIGINT * 300000 AS interval_ms,
        min(msg_offset) AS least_offset,
        max(msg_offset) AS greatest_offset
    FROM topic_records
    GROUP BY ALL
)
SELECT
    topic,
    partition_id,
    seek_ms,
    coalesce(min(least_offset) FILTER (interval_ms >= seek_ms), max(greatest_offset) + 1) AS next_offset
FROM arrivals JOIN (SELECT DISTINCT topic, interval_ms AS seek_ms FROM arrivals) USING (topic)
GROUP BY topic, partition_id, seek_ms
