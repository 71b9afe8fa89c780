-- The store's binary files after the topic's backlog has been counted as one batch.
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
),
records AS (
    -- Cast to text, every byte that isn't printable ASCII is spelled as an escape.
    SELECT
        *,
        floor(epoch_us(arrived_at) / 60000000)::BIGINT * 60000 + 60000 AS batch_time_ms,
        regexp_replace(msg_value::VARCHAR, '\\x..', ' ', 'g') AS ascii,
        regexp_extract_all(ascii, '[a-zA-Z0-9]+') AS words
    FROM topic_records
),
counts AS (
    SELECT 'word_' || word AS file_name, word, count(*) AS "count"
    FROM (
        SELECT unnest(words) AS word
        FROM records LEFT JOIN positions USING (topic, partition_id)
        WHERE topic = 'test-wordcount'
            AND coalesce(msg_offset >= until_offset, true)
            AND topic NOT IN (SELECT topic FROM checked WHERE file_text IS NOT NULL AND NOT is_sound)
    )
    GROUP BY word
),
encoded AS (
    SELECT
        *,
        '0A' || array_to_string([
            printf('%02X', (strlen(word) >> s) % 128 + if(strlen(word) >> s >= 128, 128, 0))
            FOR s IN range(0, 35, 7) IF s = 0 OR strlen(word) >> s > 0
        ], '') || hex(word) || '10' || array_to_string([
            printf('%02X', ("count" >> s) % 128 + if("count" >> s >= 128, 128, 0))
            FOR s IN range(0, 35, 7) IF s = 0 OR "count" >> s > 0
        ], '') AS proto_hex
    FROM counts
)
SELECT file_name, word IS NOT NULL AS rewritten, coalesce(encoded.proto_hex, hex(file_bytes)) AS proto_hex
FROM store_files FULL JOIN encoded USING (file_name)
WHERE NOT ends_with(file_name, '.txt')
