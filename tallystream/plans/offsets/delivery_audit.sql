-- Each partition's records by the number of successful batches that cover them.
WITH markers AS (
    SELECT topic, max(batch_time_ms) AS marker_ms FROM batch_reports WHERE failure_reason IS NULL GROUP BY topic
),
positions AS (
    SELECT topic, partition_id, arg_max(until_offset, batch_time_ms) AS next_offset, max(batch_time_ms) AS position_ms
    FROM offset_ledger JOIN markers USING (topic)
    WHERE batch_time_ms <= marker_ms
    GROUP BY ALL
),
processed AS (
    SELECT DISTINCT *
    FROM offset_ledger SEMI JOIN (SELECT * FROM batch_reports WHERE failure_reason IS NULL) USING (topic, batch_time_ms)
),
covered AS (
    SELECT r.*, count(batch_time_ms) AS batches
    FROM (SELECT DISTINCT topic, partition_id, msg_offset FROM topic_records) AS r
    LEFT JOIN processed AS l
        ON r.topic = l.topic AND r.partition_id = l.partition_id
            AND msg_offset >= from_offset AND msg_offset < until_offset
    GROUP BY ALL
)
SELECT
    topic,
    partition_id,
    count(*) FILTER (batches = 1) AS processed_once,
    count(*) FILTER (batches > 1) AS processed_again,
    count(*) FILTER (batches = 0 AND msg_offset < next_offset) AS lost,
    count(*) FILTER (batches = 0 AND coalesce(msg_offset >= next_offset, true)) AS pending
FROM covered LEFT JOIN positions USING (topic, partition_id)
GROUP BY ALL
