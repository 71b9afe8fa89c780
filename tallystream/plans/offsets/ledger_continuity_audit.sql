-- Ranges that don't start where the partition's previous range ended.
WITH chained AS (
    SELECT *, lag(batch_time_ms) OVER batches AS previous_batch_ms, from_offset - lag(until_offset) OVER batches AS jump
    FROM (SELECT DISTINCT * FROM offset_ledger)
    WINDOW batches AS (PARTITION BY topic, partition_id ORDER BY batch_time_ms)
)
SELECT
    topic,
    partition_id,
    batch_time_ms,
    previous_batch_ms,
    if(jump > 0, 'gap', 'overlap') AS kind,
    abs(jump) AS offsets
FROM chained
WHERE jump <> 0
