-- Consecutive words of a line, with their count relative to chance.
WITH pairs AS (
    SELECT unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word
    FROM (
        SELECT regexp_extract_all(unnest(regexp_split_to_array(file_text, '[\r\n]')), '[a-zA-Z0-9]+') AS words
        FROM text_files
    )
)
SELECT
    first_word,
    second_word,
    "count",
    "count" * sum("count") OVER ()
        / (sum("count") OVER (PARTITION BY first_word) * sum("count") OVER (PARTITION BY second_word)) AS lift
FROM (SELECT first_word, second_word, count(*) AS "count" FROM pairs GROUP BY ALL)
