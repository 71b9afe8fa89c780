-- Words with at least 5 occurrences in a batch, and more than in the five minutes before.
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
counts AS (
    SELECT batch_time_ms, word, sum("count")::BIGINT AS "count" FROM batch_counts GROUP BY ALL
)
SELECT now.batch_time_ms, now.word, now."count", coalesce(sum(past."count"), 0)::BIGINT AS prior_count
FROM counts AS now
LEFT JOIN counts AS past ON past.word = now.word AND now.batch_time_ms - past.batch_time_ms BETWEEN 1 AND 300000
WHERE now."count" >= 5 AND now.batch_time_ms >= (SELECT min(batch_time_ms) FROM records) + 300000
GROUP BY ALL
HAVING now."count" > prior_count
