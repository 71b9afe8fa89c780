-- The word and count in each binary value that is exactly what the writer produces.
WITH headed AS (
    -- The patterns match the hex of a tag and of a varint in its shortest form.
    SELECT
        file_name,
        hex(file_bytes) AS digits,
        regexp_extract(digits, '^0A([0-7].|(?:[89A-F].){1,4}(?:0[^0]|[1-7].))', 1) AS head,
        list_sum(
            [(('0x' || substr(head, 2 * n + 1, 2))::BIGINT % 128) << (7 * n) FOR n IN range(length(head) // 2)]
        )::BIGINT AS size
    FROM store_files
    WHERE NOT ends_with(file_name, '.txt')
),
framed AS (
    SELECT
        file_name,
        try(decode(unhex(substr(digits, 3 + length(head), 2 * size)))) AS word,
        regexp_extract(
            try(substr(digits, 3 + length(head) + 2 * size)), '^10([0-7].|(?:[89A-F].){1,4}(?:0[^0]|[1-7].))$', 1
        ) AS tail,
        list_sum(
            [(('0x' || substr(tail, 2 * n + 1, 2))::BIGINT % 128) << (7 * n) FOR n IN range(length(tail) // 2)]
        )::BIGINT AS tally,
        coalesce(word IS NOT NULL AND tally <= 2147483647, false) AS valid
    FROM headed
),
binary_values AS (
    SELECT file_name, valid, if(valid, word, NULL) AS word, if(valid, tally, NULL) AS "count" FROM framed
)
SELECT file_name, valid, word, "count" FROM binary_values
