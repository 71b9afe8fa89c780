-- Occurrences of each word in the top-level text field of JSON messages.
WITH decoded AS (
    SELECT *, try(decode(msg_value)) AS payload FROM topic_records
),
parsed AS (
    SELECT *, if(try(json_type(payload)) = 'OBJECT', payload, NULL) AS object FROM decoded
)
SELECT topic, word, count(*) AS "count"
FROM (
    SELECT topic, unnest(regexp_extract_all(object ->> '$.text', '[a-zA-Z0-9]+')) AS word
    FROM parsed
    WHERE json_type(object, '$.text') = 'VARCHAR'
)
GROUP BY ALL
