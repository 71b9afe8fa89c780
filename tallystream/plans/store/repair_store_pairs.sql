-- For each broken pair, the record in its newer usable file, encoded anew.
WITH headed AS (
    -- The patterns match the hex of a tag and of a varint in its shortest form.
    SELECT
        file_name,
        hex(file_bytes) AS digits,
        regexp_extract(digits, '^0A([0-7].|(?:[89A-F].){1,4}(?:0[^0]|[1-7].))', 1) AS head,
        list_sum(
            [(('0x' || substr(head, 2 * n + 1, 2))::BIGINT % 128) << (7 * n) FOR n IN range(length(head) // 2)]
        )::BIGINT AS size
    FROM store_files
    WHERE NOT ends_with(file_name, '.txt')
),
framed AS (
    SELECT
        file_name,
        try(decode(unhex(substr(digits, 3 + length(head), 2 * size)))) AS word,
        regexp_extract(
            try(substr(digits, 3 + length(head) + 2 * size)), '^10([0-7].|(?:[89A-F].){1,4}(?:0[^0]|[1-7].))$', 1
        ) AS tail,
        list_sum(
            [(('0x' || substr(tail, 2 * n + 1, 2))::BIGINT % 128) << (7 * n) FOR n IN range(length(tail) // 2)]
        )::BIGINT AS tally,
        coalesce(word IS NOT NULL AND tally <= 2147483647, false) AS valid
    FROM headed
),
binary_values AS (
    SELECT file_name, valid, if(valid, word, NULL) AS word, if(valid, tally, NULL) AS "count" FROM framed
),
objects AS (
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
),
audit AS (
    SELECT
        coalesce(b.file_name, j.row_key) AS row_key,
        CASE
            WHEN b.file_name IS NULL THEN 'no_binary'
            WHEN j.row_key IS NULL THEN 'no_json'
            WHEN NOT b.valid THEN 'bad_binary'
            WHEN j.layout = 'bad' THEN 'bad_json'
            WHEN b.word <> j.word OR b."count" <> j."count" THEN 'differ'
            WHEN NOT ends_with(b.file_name, '_' || b.word) THEN 'wrong_key'
        END AS status
    FROM binary_values AS b FULL JOIN json_values AS j ON b.file_name = j.row_key
),
usable AS (
    SELECT row_key, word, "count"
    FROM (
        SELECT file_name, file_name AS row_key, word, "count" FROM binary_values
        UNION ALL
        SELECT row_key || '.txt', row_key, word, "count" FROM json_values
    )
    JOIN store_files USING (file_name)
    WHERE ends_with(row_key, '_' || word)
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY modified_at DESC, file_name) = 1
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
    FROM usable
)
SELECT row_key, status, word, "count", proto_hex, '{"word":' || to_json(word) || ',"count":' || "count" || '}' AS json
FROM audit LEFT JOIN encoded USING (row_key)
WHERE status IS NOT NULL
