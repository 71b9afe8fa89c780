-- For each word and file, the occurrences and the lines they are in.
WITH bodies AS (
    SELECT file_path, regexp_replace(regexp_replace(file_text, '^\x{FEFF}', ''), '\r\n?', chr(10), 'g') AS body
    FROM text_files
),
lines AS (
    SELECT file_path, generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS line
    FROM (
        SELECT file_path, string_split(regexp_replace(body, '\n$', ''), chr(10)) AS pieces FROM bodies WHERE body <> ''
    )
)
SELECT word, file_path, count(*) AS "count", list_sort(list(DISTINCT line_no)) AS line_nos
FROM (SELECT file_path, line_no, unnest(regexp_extract_all(line, '[a-zA-Z0-9]+')) AS word FROM lines)
GROUP BY word, file_path
