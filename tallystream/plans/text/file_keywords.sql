-- Each file's five best words by TF-IDF.
WITH occurrences AS (
    SELECT file_path, modified_at, unnest(regexp_extract_all(file_text, '[a-zA-Z0-9]+')) AS word FROM text_files
),
scored AS (
    SELECT
        file_path,
        word,
        count(*) AS "count",
        count(*) * ln((SELECT count(DISTINCT file_path) FROM occurrences) / count(*) OVER (PARTITION BY word)) AS score
    FROM occurrences
    GROUP BY file_path, word
)
SELECT
    file_path,
    row_number() OVER (PARTITION BY file_path ORDER BY round(score, 9) DESC, word) AS word_rank,
    word,
    "count",
    score
FROM scored
QUALIFY word_rank <= 5
