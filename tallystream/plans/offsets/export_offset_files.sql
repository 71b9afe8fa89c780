-- For each topic with a position, its marker and a checkpoint that lists all its positions.
WITH markers AS (
    SELECT topic, max(batch_time_ms) AS marker_ms FROM batch_reports WHERE failure_reason IS NULL GROUP BY topic
),
positions AS (
    SELECT topic, partition_id, arg_max(until_offset, batch_time_ms) AS next_offset, max(batch_time_ms) AS position_ms
    FROM offset_ledger JOIN markers USING (topic)
    WHERE batch_time_ms <= marker_ms
    GROUP BY ALL
),
ranges AS (
    SELECT
        DISTINCT topic,
        marker_ms,
        partition_id,
        if(position_ms = marker_ms, from_offset, until_offset) AS start,
        until_offset
    FROM offset_ledger JOIN positions USING (topic, partition_id) JOIN markers USING (topic)
    WHERE batch_time_ms = position_ms
)
SELECT
    'checkpoints/' || marker_ms || '_' || topic AS file_path,
    to_json(list(
        {'topic': topic, 'partition': partition_id, 'fromOffset': start, 'untilOffset': until_offset}
        ORDER BY partition_id
    ))::VARCHAR AS file_text
FROM ranges
GROUP BY topic, marker_ms
UNION
SELECT 'markers/' || topic, marker_ms::VARCHAR FROM ranges
