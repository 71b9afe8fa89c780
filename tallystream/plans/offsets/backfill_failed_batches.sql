-- Word counts of the records covered by each batch that never succeeded.
WITH failed AS (
    SELECT DISTINCT *
    FROM offset_ledger ANTI JOIN (SELECT * FROM batch_reports WHERE failure_reason IS NULL) USING (topic, batch_time_ms)
),
occurrences AS (
    -- Cast to text, every byte that isn't printable ASCII is spelled as an escape.
    SELECT
        l.topic,
        batch_time_ms,
        unnest(regexp_extract_all(regexp_replace(msg_value::VARCHAR, '\\x..', ' ', 'g'), '[a-zA-Z0-9]+')) AS word
    FROM (SELECT DISTINCT * FROM topic_records) AS r
    JOIN failed AS l
        ON r.topic = l.topic AND r.partition_id = l.partition_id
            AND msg_offset >= from_offset AND msg_offset < until_offset
)
SELECT topic, batch_time_ms, word, count(*) AS "count" FROM occurrences GROUP BY ALL
