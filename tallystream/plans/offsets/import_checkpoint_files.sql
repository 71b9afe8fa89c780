-- The ranges in every well-named, sound checkpoint.
WITH named AS (
    SELECT
        unnest(regexp_extract(file_path, '(?s)^checkpoints/([1-9][0-9]{0,17})_(.*)$', ['digits', 'topic'])),
        file_text
    FROM offset_files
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
    FROM named
),
checked AS (
    SELECT *, coalesce(len(ranges) = list_unique([
        r.partition_id FOR r IN ranges IF r.topic = topic AND r.from_offset IS NOT NULL AND r.until_offset IS NOT NULL
    ]), false) AS is_sound
    FROM listed
)
SELECT digits::BIGINT AS batch_time_ms, unnest(ranges, recursive := true)
FROM checked
WHERE digits <> '' AND is_sound
