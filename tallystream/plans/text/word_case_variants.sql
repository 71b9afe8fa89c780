-- Counts per lower-cased word, with its commonest spelling.
WITH occurrences AS (
    SELECT file_path, modified_at, unnest(regexp_extract_all(file_text, '[a-zA-Z0-9]+')) AS word FROM text_files
),
counts AS (
    SELECT word, count(*) AS "count" FROM occurrences GROUP BY word
)
SELECT
    lower(word) AS folded,
    sum("count")::BIGINT AS "count",
    count(*) AS spellings,
    first(word ORDER BY counts."count" DESC, word) AS top_spelling,
    max(counts."count") AS top_count
FROM counts
GROUP BY folded
