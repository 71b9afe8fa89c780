-- Each partition's size against its topic's mean, and its most frequent key.
WITH sizes AS (
    SELECT topic, partition_id, count(*) AS records, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
    FROM topic_records
    GROUP BY ALL
),
top_keys AS (
    SELECT topic, partition_id, msg_key, count(*) AS key_records
    FROM topic_records
    WHERE msg_key IS NOT NULL
    GROUP BY topic, partition_id, msg_key
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY key_records DESC, msg_key) = 1
)
SELECT
    sizes.*,
    records / avg(records) OVER (PARTITION BY topic) AS load_ratio,
    msg_key AS top_key,
    coalesce(key_records, 0) AS top_key_records
FROM sizes LEFT JOIN top_keys USING (topic, partition_id)
