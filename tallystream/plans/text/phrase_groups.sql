-- Words joined by chains of strong neighbourhood, named after the least of them.
WITH RECURSIVE occurrences AS (
    SELECT file_path, modified_at, unnest(regexp_extract_all(file_text, '[a-zA-Z0-9]+')) AS word FROM text_files
),
counts AS (
    SELECT word, count(*) AS "count" FROM occurrences GROUP BY word
),
pairs AS (
    SELECT unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word
    FROM (
        SELECT regexp_extract_all(unnest(regexp_split_to_array(file_text, '[\r\n]')), '[a-zA-Z0-9]+') AS words
        FROM text_files
    )
),
links AS (
    SELECT a, b
    FROM (SELECT first_word AS a, second_word AS b FROM pairs UNION ALL SELECT second_word, first_word FROM pairs)
    JOIN counts AS of_a ON of_a.word = a
    JOIN counts AS of_b ON of_b.word = b
    WHERE a <> b
    GROUP BY a, b
    HAVING count(*) >= 3 AND 4 * count(*) >= max(greatest(of_a."count", of_b."count"))
),
reached AS (
    SELECT a AS word, a AS other FROM links
    UNION
    SELECT word, b FROM reached JOIN links ON a = other
)
SELECT word, min(other) AS group_word, count(DISTINCT other) AS group_size FROM reached GROUP BY word
