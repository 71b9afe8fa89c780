-- Each word of the files with its count, under its key and in both encodings.
WITH occurrences AS (
    SELECT file_path, modified_at, unnest(regexp_extract_all(file_text, '[a-zA-Z0-9]+')) AS word FROM text_files
),
counts AS (
    SELECT word, count(*) AS "count" FROM occurrences GROUP BY word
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
SELECT
    'readme_' || word AS row_key,
    word,
    "count",
    proto_hex,
    '{"word":"' || word || '","count":' || "count" || '}' AS json
FROM encoded
