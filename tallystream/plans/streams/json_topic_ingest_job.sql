-- Each record once, with its status and its top-level string fields.
WITH decoded AS (
    SELECT DISTINCT *, try(decode(msg_value)) AS payload FROM topic_records
),
parsed AS (
    SELECT *, if(try(json_type(payload)) = 'OBJECT', payload, NULL) AS object FROM decoded
)
SELECT
    topic,
    partition_id,
    msg_offset,
    CASE
        WHEN msg_value IS NULL THEN 'null_value'
        WHEN payload IS NULL THEN 'bad_encoding'
        WHEN object IS NULL THEN 'bad_json'
        ELSE 'ok'
    END AS status,
    if(json_type(object, '$.level') = 'VARCHAR', object ->> '$.level', NULL) AS level,
    if(json_type(object, '$.source') = 'VARCHAR', object ->> '$.source', NULL) AS source,
    if(json_type(object, '$.text') = 'VARCHAR', object ->> '$.text', NULL) AS text
FROM parsed
