-- The layout, word and count of each JSON value.
WITH objects AS (
    SELECT file_name[:-5] AS row_key, if(try(json_type(payload)) = 'OBJECT', payload, NULL) AS object
    FROM (SELECT file_name, try(decode(file_bytes)) AS payload FROM store_files)
    WHERE ends_with(file_name, '.txt')
),
json_values AS (
    SELECT
        row_key,
        CASE
            WHEN json_type(object, '$.word_') = 'VARCHAR' AND json_type(object, '$.count_') LIKE '%BIGINT'
                AND try_cast(object ->> '$.count_' AS BIGINT) BETWEEN 0 AND 2147483647 THEN 'old'
            WHEN json_type(object, '$.word') = 'VARCHAR' AND json_type(object, '$.count') LIKE '%BIGINT'
                AND try_cast(object ->> '$.count' AS BIGINT) BETWEEN 0 AND 2147483647 THEN 'plain'
            ELSE 'bad'
        END AS layout,
        CASE layout WHEN 'old' THEN object ->> '$.word_' WHEN 'plain' THEN object ->> '$.word' END AS word,
        CASE layout WHEN 'old' THEN object ->> '$.count_' WHEN 'plain' THEN object ->> '$.count' END::BIGINT AS "count"
    FROM objects
)
SELECT row_key, layout, word, "count" FROM json_values
