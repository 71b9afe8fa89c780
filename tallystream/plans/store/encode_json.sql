-- Each valid write in the plain and in the old JSON layout.
WITH valid AS (
    SELECT *, tally AS "count" FROM count_writes WHERE word IS NOT NULL AND tally BETWEEN 0 AND 2147483647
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
    FROM valid
)
SELECT
    write_id,
    '{"word":' || to_json(word) || ',"count":' || tally || '}' AS json,
    '{"bitField0_":3,"word_":' || to_json(word) || ',"count_":' || tally
        || ',"memoizedIsInitialized":1,"unknownFields":{"fields":{},"fieldsDescending":{}},"memoizedSize":'
        || length(proto_hex) // 2 || ',"memoizedHashCode":0}' AS old_json
FROM encoded
