-- Words ranked by count, with the cumulative share of all occurrences.
WITH occurrences AS (
    SELECT file_path, modified_at, unnest(regexp_extract_all(file_text, '[a-zA-Z0-9]+')) AS word FROM text_files
),
counts AS (
    SELECT word, count(*) AS "count" FROM occurrences GROUP BY word
)
SELECT word, "count", row_number() OVER ranks AS word_rank, sum("count") OVER ranks / sum("count") OVER () AS coverage
FROM counts
WINDOW ranks AS (ORDER BY "count" DESC, word)
