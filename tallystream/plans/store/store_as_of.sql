-- Each word's winning valid write among those before the newest batch.
SELECT out_name, word, tally AS "count", batch_time_ms
FROM count_writes
WHERE word IS NOT NULL AND tally BETWEEN 0 AND 2147483647
    AND batch_time_ms < (SELECT max(batch_time_ms) FROM count_writes)
QUALIFY row_number() OVER (PARTITION BY out_name, word ORDER BY batch_time_ms DESC, write_id DESC) = 1
