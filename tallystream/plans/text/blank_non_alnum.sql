-- Lines with a space for each code point that isn't an ASCII letter or digit.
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
blanked AS (
    SELECT file_path, line_no, regexp_replace(line, '[^a-zA-Z0-9]', ' ', 'g') AS line FROM lines
)
SELECT file_path, line_no, line FROM blanked
