-- Every row of the subscribed topic.
SELECT topic, partition_id, msg_offset, msg_key, hex(msg_value) AS value_hex
FROM topic_records
WHERE topic = 'test-wordcount'
