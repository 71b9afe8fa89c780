-- Each key's runs of messages without a pause of more than two minutes.
WITH records AS (
    -- Cast to text, every byte that isn't printable ASCII is spelled as an escape.
    SELECT
        *,
        floor(epoch_us(arrived_at) / 60000000)::BIGINT * 60000 + 60000 AS batch_time_ms,
        regexp_replace(msg_value::VARCHAR, '\\x..', ' ', 'g') AS ascii,
        regexp_extract_all(ascii, '[a-zA-Z0-9]+') AS words
    FROM topic_records
),
paused AS (
    SELECT
        *,
        epoch_us(created_at) - lag(epoch_us(created_at)) OVER (PARTITION BY topic, msg_key ORDER BY created_at) AS pause
    FROM records
    WHERE msg_key IS NOT NULL AND created_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 120000000) OVER (PARTITION BY topic, msg_key ORDER BY created_at) AS session_no
    FROM paused
)
SELECT
    topic,
    msg_key,
    floor(epoch_us(min(created_at)) / 1000)::BIGINT AS start_ms,
    floor(epoch_us(max(created_at)) / 1000)::BIGINT AS end_ms,
    count(*) AS records,
    coalesce(sum(len(words)), 0)::BIGINT AS words
FROM numbered
GROUP BY topic, msg_key, session_no
