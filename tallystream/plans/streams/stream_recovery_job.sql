-- Each word's count in its topic's last batch that has it, and the topic's last batch.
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
    SELECT * FROM batch_counts
    QUALIFY batch_time_ms = max(batch_time_ms) OVER (PARTITION BY topic, word)
)
SELECT topic, word, "count", batch_time_ms, marker_ms
FROM last_counts JOIN (SELECT topic, max(batch_time_ms) AS marker_ms FROM records GROUP BY topic) USING (topic)
