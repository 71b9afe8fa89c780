-- Occurrences of each whole line.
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
SELECT line, count(*) AS "count" FROM lines GROUP BY line
