-- Pairs and triples of words in at least 5 lines and in one in 500 of the lines with a word.
WITH bodies AS (
    SELECT file_path, regexp_replace(regexp_replace(file_text, '^\x{FEFF}', ''), '\r\n?', chr(10), 'g') AS body
    FROM text_files
),
lines AS (
    SELECT file_path, generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS line
    FROM (
        SELECT file_path, string_split(regexp_replace(body, '\n$', ''), chr(10)) AS pieces FROM bodies WHERE body <> ''
    )
),
members AS (
    SELECT DISTINCT file_path, line_no, unnest(regexp_extract_all(line, '[a-zA-Z0-9]+')) AS word FROM lines
),
threshold AS (
    SELECT greatest(5, count(DISTINCT (file_path, line_no)) / 500) AS lines FROM members
),
frequent AS (
    SELECT * FROM members QUALIFY count(*) OVER (PARTITION BY word) >= (SELECT lines FROM threshold)
),
pairs AS (
    SELECT file_path, line_no, a.word || ' ' || b.word AS words, b.word AS last_word
    FROM frequent AS a JOIN frequent AS b USING (file_path, line_no)
    WHERE a.word < b.word
    QUALIFY count(*) OVER (PARTITION BY a.word, b.word) >= (SELECT lines FROM threshold)
)
SELECT words, 2 AS set_size, count(*) AS line_count FROM pairs GROUP BY words
UNION ALL
SELECT words || ' ' || word, 3, count(*)
FROM pairs JOIN frequent USING (file_path, line_no)
WHERE last_word < word
GROUP BY words, word
HAVING count(*) >= (SELECT lines FROM threshold)
