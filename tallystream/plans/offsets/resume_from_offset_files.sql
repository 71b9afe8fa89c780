-- Where each partition restarts according to the offset folder, and why.
WITH marked AS (
    SELECT substr(marker.file_path, 9) AS topic, checkpoint.file_text
    FROM offset_files AS marker
    LEFT JOIN offset_files AS checkpoint
        ON checkpoint.file_path = 'checkpoints/' || marker.file_text || '_' || substr(marker.file_path, 9)
    WHERE starts_with(marker.file_path, 'markers/') AND marker.file_text IS NOT NULL
),
listed AS (
    SELECT *, [
        {
            topic: if(json_type(item, '$.topic') = 'VARCHAR', item ->> '$.topic', NULL),
            partition_id: if(
                json_type(item, '$.partition') LIKE '%BIGINT', try_cast(item ->> '$.partition' AS BIGINT), NULL
            ),
            from_offset: if(
                json_type(item, '$.fromOffset') LIKE '%BIGINT', try_cast(item ->> '$.fromOffset' AS BIGINT), NULL
            ),
            until_offset: if(
                json_type(item, '$.untilOffset') LIKE '%BIGINT', try_cast(item ->> '$.untilOffset' AS BIGINT), NULL
            )
        }
        FOR item IN json_extract(if(try(json_type(file_text)) = 'ARRAY', file_text, NULL), '$[*]')
    ] AS ranges
    FROM marked
),
checked AS (
    SELECT *, coalesce(len(ranges) = list_unique([
        r.partition_id FOR r IN ranges IF r.topic = topic AND r.from_offset IS NOT NULL AND r.until_offset IS NOT NULL
    ]), false) AS is_sound
    FROM listed
),
positions AS (
    SELECT unnest(ranges, recursive := true) FROM checked WHERE is_sound
)
SELECT
    topic,
    partition_id,
    CASE
        WHEN is_sound IS NULL THEN 'no_marker'
        WHEN file_text IS NULL THEN 'no_checkpoint'
        WHEN NOT is_sound THEN 'corrupt'
        WHEN until_offset IS NULL THEN 'unlisted'
        ELSE 'resumed'
    END AS status,
    CASE status WHEN 'resumed' THEN until_offset WHEN 'corrupt' THEN NULL ELSE earliest END AS next_offset
FROM (SELECT topic, partition_id, min(msg_offset) AS earliest FROM topic_records GROUP BY ALL)
LEFT JOIN checked USING (topic)
LEFT JOIN positions USING (topic, partition_id)
