-- Each word's count in the topic's last batch that has it, in both encodings.
WITH records AS (
    -- Cast to text, every byte that isn't printable ASCII is spelled as an escape.
    SELECT
        *,
        floor(epoch_us(arrived_at) / 60000000)::BIGINT * 60000 + 60000 AS batch_time_ms,
        regexp_replace(msg_value::VARCHAR, '\\x..', ' ', 'g') AS ascii,
        regexp_extract_all(ascii, '[a-zA-Z0-9]+') AS words
    FROM topic_records
),
batch_counts AS (
    SELECT topic, batch_time_ms, word, count(*) AS "count"
    FROM (SELECT topic, batch_time_ms, unnest(words) AS word FROM records)
    GROUP BY ALL
),
last_counts AS (
    SELECT * FROM batch_counts WHERE topic = 'test-wordcount'
    QUALIFY batch_time_ms = max(batch_time_ms) OVER (PARTITION BY topic, word)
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
    FROM last_counts
)
SELECT
    'word_' || word AS row_key,
    word,
    "count",
    batch_time_ms,
    proto_hex,
    '{"word":"' || word || '","count":' || "count" || '}' AS json
FROM encoded
