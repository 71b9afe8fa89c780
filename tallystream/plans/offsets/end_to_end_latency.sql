-- Each record's wait for the first success of a batch that covers it, summarised per ten minutes.
WITH arrivals AS (
    SELECT DISTINCT topic, partition_id, msg_offset, (us - (us % 1000 + 1000) % 1000) // 1000 AS arrived_ms
    FROM (SELECT *, epoch_us(arrived_at) AS us FROM topic_records)
),
ranges AS (
    SELECT topic, partition_id, from_offset, until_offset, (us - (us % 1000 + 1000) % 1000) // 1000 AS stored_ms
    FROM offset_ledger JOIN (SELECT *, epoch_us(finished_at) AS us FROM batch_reports) USING (topic, batch_time_ms)
    WHERE failure_reason IS NULL
),
waits AS (
    SELECT a.topic, floor(arrived_ms / 600000)::BIGINT * 600000 AS interval_start_ms, min(stored_ms) - arrived_ms AS ms
    FROM arrivals AS a
    LEFT JOIN ranges AS r
        ON a.topic = r.topic AND a.partition_id = r.partition_id
        AND from_offset <= msg_offset AND msg_offset < until_offset
    GROUP BY a.topic, a.partition_id, msg_offset, arrived_ms
),
sorted AS (
    SELECT topic, interval_start_ms, count(*) AS records, count(ms) AS "stored", list(ms ORDER BY ms NULLS LAST) AS waits
    FROM waits
    GROUP BY topic, interval_start_ms
)
SELECT
    topic, interval_start_ms, records, "stored",
    waits[(50 * "stored" + 99) // 100] AS p50_ms, waits[(99 * "stored" + 99) // 100] AS p99_ms, waits["stored"] AS max_ms
FROM sorted
