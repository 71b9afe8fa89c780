"""Key-value store with a binary value and a JSON value for each `<prefix>_<word>` key.

In `store_files`, the values are separate files (KEY and KEY.txt) and can become inconsistent. The
tables written by this library store both in one row, so they are updated atomically.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    least,
    left,
    length,
    lit,
    struct,
    substr,
    when,
)

from tallystream.functions import count_records
from tallystream.functions.text import try_decode_utf8
from tallystream.operators.columns import with_column_once, with_json_fields

JSON_SUFFIX = ".txt"
STREAM_PREFIX = "word"
FILE_PREFIX = "readme"

# Word and count field names for each JSON layout, in order of precedence.
_JSON_LAYOUTS = {"old": ("word_", "count_"), "plain": ("word", "count")}


def row_key(prefix: Column) -> Column:
    """Build the `<prefix>_<word>` row key from the `word` column."""
    return concat(prefix, lit("_"), col("word"))


def with_row_key(counts: DataFrame, prefix: str) -> DataFrame:
    """Add a `row_key` column derived from `word`."""
    return counts.withColumn("row_key", row_key(lit(prefix)))


def with_serialized_values(counts: DataFrame, *, old_json: bool = False) -> DataFrame:
    """Add `proto` and `json` columns to (word, count) rows. An out-of-range count fails the job.

    JSON uses the plain layout by default. Set `old_json` for the layout that legacy readers expect.
    """
    json_col = (
        count_records.to_old_json() if old_json else count_records.to_plain_json()
    )
    validated = counts.withColumn("count", count_records.checked_count("count"))
    return validated.withColumns(
        {"proto": count_records.to_protobuf(), "json": json_col}
    )


def to_store_files(entries: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot each (row_key, proto, json) row into two (file_name, file_bytes, `passthrough_cols`) rows."""
    return entries.selectExpr(
        f"stack(2, row_key, proto, row_key || '{JSON_SUFFIX}', binary(json)) AS (file_name, file_bytes)",
        *passthrough_cols,
    )


def pair_files_by_key(files: DataFrame) -> DataFrame:
    """Return (row_key, has_binary, proto, json) for each key with either file, without decoding."""
    binary_files = _filter_binary_files(files).selectExpr(
        "file_name AS row_key", "true AS has_binary", "file_bytes AS proto"
    )
    json_files = _filter_json_files(files).selectExpr("row_key", "file_bytes AS json")
    return binary_files.join(json_files, "row_key", "full").fillna(
        {"has_binary": False}
    )


def upsert(file_pairs: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert (row_key, word, count) records into the file pairs, recording the outcome in `action`.

    A key exists if it has a binary value. Orphaned JSON files with no update pass through unchanged.
    """
    serialized = with_serialized_values(updates).selectExpr(
        "row_key", "proto AS new_proto", "binary(json) AS new_json"
    )
    return file_pairs.join(serialized, "row_key", "full").selectExpr(
        "row_key",
        "CASE WHEN new_proto IS NULL THEN 'kept' WHEN has_binary THEN 'replaced' ELSE 'added' END AS action",
        "new_proto IS NOT NULL OR has_binary AS has_binary",
        "coalesce(new_proto, proto) AS proto",
        "coalesce(new_json, json) AS json",
    )


def get_stored_words(files: DataFrame, prefix: str = STREAM_PREFIX) -> DataFrame:
    """Return each `word` that has a binary file under `prefix`, regardless of the file's contents."""
    file_name = col("file_name")
    matching_files = _filter_binary_files(files).filter(
        file_name.startswith(f"{prefix}_")
    )
    return matching_files.select(substr(file_name, lit(len(prefix) + 2)).alias("word"))


def decode_binary_files(files: DataFrame) -> DataFrame:
    """Decode the binary files, adding `valid`, `word` and `count` columns.

    Each file is decoded optimistically and is valid if re-encoding reproduces the original bytes.
    This round-trip check catches truncation, trailing bytes, incorrect tags and padded varints.
    """
    # A word cannot be longer than its file. Capping the length keeps byte positions within 32 bits.
    word_length = least(
        count_records.varint_value("length_bytes"), length("file_bytes")
    ).cast("int")
    framed = (
        _filter_binary_files(files)
        .withColumn("length_bytes", count_records.varint_at("file_bytes", "2"))
        .withColumns({"length": word_length, "start": 2 + length("length_bytes")})
        .withColumn(
            "count_bytes", count_records.varint_at("file_bytes", "start + length + 1")
        )
    )
    record = struct(
        try_decode_utf8(expr("substr(file_bytes, start, length)")).alias("word"),
        count_records.varint_value("count_bytes").alias("count"),
    )
    reencoded = count_records.to_protobuf("record.word", "record.count")
    is_valid = (col("record.count") <= count_records.MAX_COUNT) & (
        reencoded == col("file_bytes")
    )
    validated = with_column_once(framed, "record", record).withColumn(
        "valid", is_valid.eqNullSafe(True)
    )
    return validated.selectExpr(
        *files.columns,
        "valid",
        "if(valid, record.word, NULL) AS word",
        "if(valid, record.count, NULL) AS count",
    )


def decode_json_files(files: DataFrame) -> DataFrame:
    """Decode the JSON files, adding `row_key`, `layout` ('old', 'plain' or 'bad'), `word` and `count`."""

    def parse_layout(layout: str) -> Column:
        word, count = (col("fields")[name] for name in _JSON_LAYOUTS[layout])
        record = struct(
            lit(layout).alias("layout"), word.alias("word"), count.alias("count")
        )
        return when(
            word.isNotNull() & count.between(0, count_records.MAX_COUNT), record
        )

    word_fields, count_fields = zip(*_JSON_LAYOUTS.values())
    return (
        with_json_fields(
            _filter_json_files(files), "file_bytes", word_fields, count_fields
        )
        .withColumn("record", coalesce(*map(parse_layout, _JSON_LAYOUTS)))
        .select(*files.columns, "row_key", "record.*")
        .fillna({"layout": "bad"})
    )


def audit_file_pairs(files: DataFrame) -> DataFrame:
    """Check each file pair for consistency and return (row_key, status, binary, json).

    `binary` and `json` are structs of the corresponding file's word, count and modification time.
    """
    record_expr = "struct(word, count, modified_at)"
    binary_records = decode_binary_files(files).selectExpr(
        "file_name AS row_key", f"{record_expr} AS binary"
    )
    json_records = decode_json_files(files).selectExpr(
        "row_key", f"{record_expr} AS json"
    )
    status_expr = """
        CASE WHEN binary IS NULL THEN 'no_binary'
             WHEN json IS NULL THEN 'no_json'
             WHEN binary.word IS NULL THEN 'bad_binary'
             WHEN json.word IS NULL THEN 'bad_json'
             WHEN binary.word <> json.word OR binary.count <> json.count THEN 'differ'
             WHEN NOT endswith(row_key, '_' || binary.word) THEN 'wrong_key'
             ELSE 'ok'
        END AS status
    """
    return binary_records.join(json_records, "row_key", "full").selectExpr(
        "row_key", status_expr, "binary", "json"
    )


def recover_file_pairs(files: DataFrame) -> DataFrame:
    """Return (row_key, status, word, count) for each key whose file pair fails the audit.

    The record is recovered from the latest valid file whose word matches the key, and is null if
    neither file qualifies. Ties go to the binary file because it is written first.
    """
    binary_expr, json_expr = (
        f"if(endswith(row_key, '_' || {column}.word), {column}, NULL)"
        for column in ("binary", "json")
    )
    latest_expr = f"if({json_expr}.modified_at > {binary_expr}.modified_at, json, coalesce({binary_expr}, {json_expr}))"
    invalid_pairs = audit_file_pairs(files).filter("status <> 'ok'")
    return invalid_pairs.withColumn("best", expr(latest_expr)).select(
        "row_key", "status", "best.word", "best.count"
    )


def _filter_binary_files(files: DataFrame) -> DataFrame:
    return files.filter(~col("file_name").endswith(JSON_SUFFIX))


def _filter_json_files(files: DataFrame) -> DataFrame:
    file_name = col("file_name")
    key = left(file_name, length(file_name) - len(JSON_SUFFIX))
    return files.filter(file_name.endswith(JSON_SUFFIX)).withColumn("row_key", key)
