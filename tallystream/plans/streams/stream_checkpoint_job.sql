-- A checkpoint of adjoining ranges per topic and batch, and a marker per topic.
WITH ranges AS (
    SELECT
        floor(epoch_us(arrived_at) / 60000000)::BIGINT * 60000 + 60000 AS batch_time_ms,
        topic,
        partition_id,
        min(msg_offset) AS from_offset,
        max(msg_offset) + 1 AS until_offset
    FROM topic_records
    GROUP BY ALL
),
reached AS (
    SELECT
        topic,
        batches.batch_time_ms,
        partition_id,
        min(from_offset) AS least_offset,
        max(until_offset) AS until_offset
    FROM (SELECT DISTINCT topic, batch_time_ms FROM ranges) AS batches JOIN ranges USING (topic)
    WHERE ranges.batch_time_ms <= batches.batch_time_ms
    GROUP BY ALL
),
chained AS (
    SELECT
        *,
        coalesce(
            lag(until_offset) OVER (PARTITION BY topic, partition_id ORDER BY batch_time_ms), least_offset
        ) AS from_offset
    FROM reached
)
SELECT
    'checkpoints/' || batch_time_ms || '_' || topic AS file_path,
    to_json(list(
        {'topic': topic, 'partition': partition_id, 'fromOffset': from_offset, 'untilOffset': until_offset}
        ORDER BY partition_id
    ))::VARCHAR AS file_text
FROM chained
GROUP BY topic, batch_time_ms
UNION ALL
SELECT 'markers/' || topic, max(batch_time_ms)::VARCHAR FROM ranges GROUP BY topic
