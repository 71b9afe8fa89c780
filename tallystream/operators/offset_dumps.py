"""Parse offset dumps in the legacy text format, one `topic:partition:ignored:offset` per line.

Each dump is validated within a single row, so parsing needs no shuffle. One malformed line rejects
the whole dump, because resuming from a partial dump would silently replay the missing partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    exists,
    get,
    inline,
    lit,
    rtrim,
    size,
    split,
    struct,
    transform,
    when,
)

from tallystream.operators.columns import with_column_once


def validate_dumps(dumps: DataFrame) -> DataFrame:
    """Add the parsed `entries` and a rejection `reason`, which is null for valid dumps."""
    body = rtrim("dump_text", lit("\n"))
    entries = col("entries")
    partition_keys = transform(
        entries, lambda e: concat_ws(":", e["topic"], e["partition_id"])
    )
    reason = (
        when(body.isNull(), "null_text")
        .when(body == "", "no_lines")
        .when(
            exists(
                entries,
                lambda e: e["partition_id"].isNull() | e["next_offset"].isNull(),
            ),
            "malformed_line",
        )
        .when(
            size(array_distinct(partition_keys)) < size(entries), "repeated_partition"
        )
    )
    fields = transform(split(body, "\n"), lambda line: split(line, ":"))
    return with_column_once(
        dumps, "entries", transform(fields, _parse_entry)
    ).withColumn("reason", reason)


def extract_dump_positions(validated_dumps: DataFrame) -> DataFrame:
    """Return (dump_id, topic, partition_id, next_offset) for each line of each sound dump."""
    return validated_dumps.filter(col("reason").isNull()).select(
        "dump_id", inline("entries")
    )


def _parse_entry(fields: Column) -> Column:
    return struct(
        get(fields, 0).alias("topic"),
        _parse_integer(get(fields, 1), "int").alias("partition_id"),
        _parse_integer(get(fields, 3), "bigint").alias("next_offset"),
    )


def _parse_integer(field: Column, data_type: str) -> Column:
    # A cast alone would accept leading and trailing whitespace.
    return when(field.rlike(r"\A[+-]?[0-9]+\z"), field.try_cast(data_type)).cast(
        "bigint"
    )
