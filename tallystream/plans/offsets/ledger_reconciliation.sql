-- The offsets that each batch covers, and the records that are still there.
WITH ranges AS (
    SELECT l.*, count(msg_offset) AS present, coalesce(sum(octet_length(msg_value)), 0) AS value_bytes
    FROM (SELECT DISTINCT * FROM offset_ledger) AS l
    LEFT JOIN (SELECT DISTINCT * FROM topic_records) AS r
        ON r.topic = l.topic AND r.partition_id = l.partition_id
            AND msg_offset >= from_offset AND msg_offset < until_offset
    GROUP BY ALL
)
SELECT *, present = expected AS complete
FROM (
    SELECT
        topic,
        batch_time_ms,
        sum(greatest(until_offset - from_offset, 0))::BIGINT AS expected,
        sum(present)::BIGINT AS present,
        sum(value_bytes)::BIGINT AS value_bytes
    FROM ranges
    GROUP BY ALL
)
