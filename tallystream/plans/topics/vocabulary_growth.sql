-- Per topic and batch: words, distinct words, new words and all words so far.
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
first_seen AS (
    SELECT topic, word, min(batch_time_ms) AS first_ms FROM batch_counts GROUP BY ALL
),
batches AS (
    SELECT
        topic,
        batch_time_ms,
        coalesce(sum("count"), 0)::BIGINT AS words,
        count(word) AS distinct_words,
        count(*) FILTER (first_ms = batch_time_ms) AS new_words
    FROM (SELECT DISTINCT topic, batch_time_ms FROM records)
    LEFT JOIN batch_counts USING (topic, batch_time_ms)
    LEFT JOIN first_seen USING (topic, word)
    GROUP BY ALL
)
SELECT *, sum(new_words) OVER (PARTITION BY topic ORDER BY batch_time_ms)::BIGINT AS vocabulary FROM batches
