-- The first record of each word that has no binary file in the store.
WITH records AS (
    -- Cast to text, every byte that isn't printable ASCII is spelled as an escape.
    SELECT
        *,
        floor(epoch_us(arrived_at) / 60000000)::BIGINT * 60000 + 60000 AS batch_time_ms,
        regexp_replace(msg_value::VARCHAR, '\\x..', ' ', 'g') AS ascii,
        regexp_extract_all(ascii, '[a-zA-Z0-9]+') AS words
    FROM topic_records
)
SELECT word, topic, partition_id, msg_offset
FROM (SELECT arrived_at, topic, partition_id, msg_offset, unnest(words) AS word FROM records)
WHERE 'word_' || word NOT IN (SELECT file_name FROM store_files)
QUALIFY row_number() OVER (PARTITION BY word ORDER BY arrived_at, topic, partition_id, msg_offset) = 1
