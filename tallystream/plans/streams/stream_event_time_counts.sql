-- Occurrences per ten-minute window of creation, over records at most ten minutes late.
WITH records AS (
    -- Cast to text, every byte that isn't printable ASCII is spelled as an escape.
    SELECT
        *,
        floor(epoch_us(arrived_at) / 60000000)::BIGINT * 60000 + 60000 AS batch_time_ms,
        regexp_replace(msg_value::VARCHAR, '\\x..', ' ', 'g') AS ascii,
        regexp_extract_all(ascii, '[a-zA-Z0-9]+') AS words
    FROM topic_records
),
windowed AS (
    SELECT floor(epoch_us(created_at) / 300000000)::BIGINT * 300000 - unnest([0, 300000]) AS window_start_ms, words
    FROM records
    WHERE epoch_us(arrived_at) - epoch_us(created_at) <= 600000000
)
SELECT window_start_ms, word, count(*) AS "count"
FROM (SELECT window_start_ms, unnest(words) AS word FROM windowed)
GROUP BY ALL
