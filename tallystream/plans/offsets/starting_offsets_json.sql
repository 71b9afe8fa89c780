-- Each topic's partitions with their positions, or -2 for the earliest offset, as JSON.
WITH markers AS (
    SELECT topic, max(batch_time_ms) AS marker_ms FROM batch_reports WHERE failure_reason IS NULL GROUP BY topic
),
positions AS (
    SELECT topic, partition_id, arg_max(until_offset, batch_time_ms) AS next_offset, max(batch_time_ms) AS position_ms
    FROM offset_ledger JOIN markers USING (topic)
    WHERE batch_time_ms <= marker_ms
    GROUP BY ALL
)
SELECT
    topic,
    count(*) AS partitions,
    '{' || to_json(topic) || ':{'
        || string_agg('"' || partition_id || '":' || coalesce(next_offset, -2), ',' ORDER BY partition_id)
        || '}}' AS offsets_json
FROM (SELECT DISTINCT topic, partition_id FROM topic_records) FULL JOIN positions USING (topic, partition_id)
GROUP BY topic
