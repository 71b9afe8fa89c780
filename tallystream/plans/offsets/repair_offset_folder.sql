-- Each marker, moved back to its topic's nearest sound checkpoint.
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
),
markers AS (
    SELECT
        substr(file_path, 9) AS topic,
        file_text,
        trim(file_text, ' ' || chr(9) || chr(13) || chr(10)) AS stripped,
        try_cast(regexp_extract(stripped, '^[1-9][0-9]{0,17}$') AS BIGINT) AS claimed_ms
    FROM offset_files
    WHERE starts_with(file_path, 'markers/')
),
sound AS (
    SELECT topic, try_cast(digits AS BIGINT) AS batch_time_ms FROM checked WHERE is_sound AND len(ranges) > 0
),
mended AS (
    SELECT *, (SELECT max(batch_time_ms) FROM sound WHERE topic = markers.topic AND batch_time_ms <= claimed_ms) AS marker_ms
    FROM markers
)
SELECT
    topic, claimed_ms, marker_ms,
    CASE WHEN marker_ms IS NULL THEN 'reset'
         WHEN marker_ms < claimed_ms THEN 'rewound'
         WHEN stripped <> file_text THEN 'trimmed'
         ELSE 'kept'
    END AS action
FROM mended
