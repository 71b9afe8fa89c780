-- The positions in dumps whose lines are all well formed and name different partitions.
WITH lines AS (
    SELECT dump_id, string_split(unnest(string_split(rtrim(dump_text, chr(10)), chr(10))), ':') AS fields
    FROM offset_dumps
),
entries AS (
    SELECT
        dump_id,
        fields[1] AS topic,
        if(regexp_full_match(fields[2], '[+-]?[0-9]+'), try_cast(fields[2] AS INTEGER), NULL)::BIGINT AS partition_id,
        if(regexp_full_match(fields[4], '[+-]?[0-9]+'), try_cast(fields[4] AS BIGINT), NULL) AS next_offset
    FROM lines
)
SELECT *
FROM entries
WHERE dump_id NOT IN (
    SELECT dump_id FROM entries WHERE partition_id IS NULL OR next_offset IS NULL
    UNION
    SELECT dump_id FROM entries GROUP BY dump_id, topic, partition_id HAVING count(*) > 1
)
