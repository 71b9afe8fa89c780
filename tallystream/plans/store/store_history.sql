-- Each word's writes as numbered versions with their intervals of validity.
SELECT
    write_id,
    out_name,
    word,
    row_number() OVER versions AS version_no,
    tally AS "count",
    lag(tally) OVER versions AS previous_count,
    batch_time_ms AS valid_from_ms,
    lead(batch_time_ms) OVER versions AS valid_until_ms
FROM (SELECT DISTINCT * FROM count_writes WHERE word IS NOT NULL)
WINDOW versions AS (PARTITION BY out_name, word ORDER BY batch_time_ms, write_id)
