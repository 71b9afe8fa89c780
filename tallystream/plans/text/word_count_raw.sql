-- Occurrences of each raw token, the empty one included.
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
tokens AS (
    SELECT file_path, line_no, generate_subscripts(pieces, 1) AS token_no, unnest(pieces) AS token
    FROM (
        SELECT *, string_split(regexp_replace(line, ' +$', ''), ' ') AS pieces
        FROM lines
        WHERE NOT regexp_full_match(line, ' +')
    )
)
SELECT token AS word, count(*) AS "count" FROM tokens GROUP BY token
