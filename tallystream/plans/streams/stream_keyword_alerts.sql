-- Batches in which at least 3 messages, and a third of all, hold 'error'.
WITH records AS (
    -- Cast to text, every byte that isn't printable ASCII is spelled as an escape.
    SELECT
        *,
        floor(epoch_us(arrived_at) / 60000000)::BIGINT * 60000 + 60000 AS batch_time_ms,
        regexp_replace(msg_value::VARCHAR, '\\x..', ' ', 'g') AS ascii,
        regexp_extract_all(ascii, '[a-zA-Z0-9]+') AS words
    FROM topic_records
)
SELECT *, hits / messages AS hit_share
FROM (
    SELECT topic, batch_time_ms, count(msg_value) AS messages, count(*) FILTER (contains(lower(ascii), 'error')) AS hits
    FROM records
    GROUP BY ALL
)
WHERE hits >= 3 AND 3 * hits >= messages
