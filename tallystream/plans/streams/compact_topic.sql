-- Each key's record with the greatest offset, unless its value is null.
SELECT DISTINCT topic, partition_id, msg_key, msg_offset, hex(msg_value) AS value_hex
FROM topic_records
WHERE msg_key IS NOT NULL
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY topic, partition_id, msg_key) AND msg_value IS NOT NULL
