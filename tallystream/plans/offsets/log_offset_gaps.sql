-- The holes between each partition's neighbouring offsets.
SELECT *, until_offset - from_offset AS missing
FROM (
    SELECT
        topic,
        partition_id,
        lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) + 1 AS from_offset,
        msg_offset AS until_offset
    FROM topic_records
)
WHERE missing > 0
