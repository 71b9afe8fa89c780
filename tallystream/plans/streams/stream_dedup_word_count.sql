-- Occurrences of each word, and messages with it, over distinct messages.
WITH records AS (
    -- Cast to text, every byte that isn't printable ASCII is spelled as an escape.
    SELECT
        *,
        floor(epoch_us(arrived_at) / 60000000)::BIGINT * 60000 + 60000 AS batch_time_ms,
        regexp_replace(msg_value::VARCHAR, '\\x..', ' ', 'g') AS ascii,
        regexp_extract_all(ascii, '[a-zA-Z0-9]+') AS words
    FROM topic_records
),
messages AS (
    SELECT row_number() OVER () AS message_no, topic, any_value(words) AS words
    FROM records
    GROUP BY topic, msg_key, created_at, msg_value
)
SELECT topic, word, count(*) AS "count", count(DISTINCT message_no) AS messages
FROM (SELECT message_no, topic, unnest(words) AS word FROM messages)
GROUP BY ALL
