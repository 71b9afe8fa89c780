-- The store's binary values after each key's last valid write.
WITH valid AS (
    SELECT *, tally AS "count" FROM count_writes WHERE word IS NOT NULL AND tally BETWEEN 0 AND 2147483647
),
winners AS (
    SELECT out_name || '_' || word AS row_key, word, "count"
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY batch_time_ms DESC, write_id DESC) = 1
),
encoded AS (
    SELECT
        *,
        '0A' || array_to_string([
            printf('%02X', (strlen(word) >> s) % 128 + if(strlen(word) >> s >= 128, 128, 0))
            FOR s IN range(0, 35, 7) IF s = 0 OR strlen(word) >> s > 0
        ], '') || hex(word) || '10' || array_to_string([
            printf('%02X', ("count" >> s) % 128 + if("count" >> s >= 128, 128, 0))
            FOR s IN range(0, 35, 7) IF s = 0 OR "count" >> s > 0
        ], '') AS proto_hex
    FROM winners
)
SELECT
    coalesce(encoded.row_key, file_name) AS row_key,
    CASE WHEN word IS NULL THEN 'kept' WHEN file_name IS NULL THEN 'added' ELSE 'replaced' END AS action,
    coalesce(encoded.proto_hex, hex(file_bytes)) AS proto_hex
FROM (SELECT * FROM store_files WHERE NOT ends_with(file_name, '.txt'))
FULL JOIN encoded ON encoded.row_key = file_name
