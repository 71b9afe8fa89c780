-- How much more often messages with a word hold 'error' than messages at large.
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
    SELECT words, contains(lower(ascii), 'error')::INT AS hit FROM records WHERE msg_value IS NOT NULL
)
SELECT word, count(*) AS messages, sum(hit)::BIGINT AS hit_messages, avg(hit) / (SELECT avg(hit) FROM messages) AS lift
FROM (SELECT hit, unnest(list_distinct(words)) AS word FROM messages)
GROUP BY word
HAVING hit_messages >= 3
