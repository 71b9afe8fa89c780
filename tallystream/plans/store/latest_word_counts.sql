-- Each word's write with the greatest batch time, then the greatest id.
SELECT out_name, word, tally AS "count", batch_time_ms
FROM count_writes
WHERE word IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY out_name, word ORDER BY batch_time_ms DESC, write_id DESC) = 1
