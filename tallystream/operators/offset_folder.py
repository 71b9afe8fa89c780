"""Operators for a consumer's offset directory, represented as (file_path, file_text) rows.

`checkpoints/<batch time>_<topic>` contains a batch's offset ranges as a JSON array, and
`markers/<topic>` contains the timestamp of the topic's last committed batch.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    regexp_extract,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from tallystream.functions.strict_json import as_integer, as_string, object_array
from tallystream.operators.batches import BATCH_KEY
from tallystream.operators.columns import with_column_once
from tallystream.operators.joins import Lookup
from tallystream.operators.ledger import (
    LEDGER_COLUMNS,
    PARTITION_KEY,
    get_latest_batch_markers,
)
from tallystream.operators.ordered import (
    frame_before_current_row,
    frame_through_current_row,
)
from tallystream.operators.topic_log import with_idle_partitions
from tallystream.scratch import materialize

CHECKPOINTS_DIR = "checkpoints/"
MARKERS_DIR = "markers/"

# Maps the integer fields of a checkpoint's offset range to ledger column names.
_RANGE_FIELDS = {
    "partition": "partition_id",
    "fromOffset": "from_offset",
    "untilOffset": "until_offset",
}
_BATCH_TIME_PATTERN = "[1-9][0-9]{0,17}"
_CHECKPOINT_PATH_PATTERN = rf"(?s)\A{CHECKPOINTS_DIR}({_BATCH_TIME_PATTERN})_(.*)\z"


def validate_checkpoint_files(files: DataFrame) -> DataFrame:
    """Parse the checkpoint files, adding `batch_time_ms`, `topic`, `ranges` and a rejection `reason`."""
    batch_time, topic = (
        regexp_extract("file_path", _CHECKPOINT_PATH_PATTERN, group) for group in (1, 2)
    )
    checkpoints = files.filter(
        col("file_path").startswith(CHECKPOINTS_DIR)
    ).withColumns({"batch_time_ms": batch_time.try_cast("bigint"), "topic": topic})
    reason = when(col("batch_time_ms").isNull(), "bad_name").otherwise(col("reason"))
    return _with_parsed_ranges(checkpoints).withColumn("reason", reason)


def to_ledger(checkpoints: DataFrame) -> DataFrame:
    """Convert the valid checkpoints from `validate_checkpoint_files` to ledger rows."""
    valid_checkpoints = checkpoints.filter(col("reason").isNull())
    return valid_checkpoints.select("batch_time_ms", inline("ranges")).select(
        *LEDGER_COLUMNS
    )


def resolve_marker_checkpoints(files: DataFrame) -> DataFrame:
    """Resolve each readable marker to its checkpoint, returning (topic, marker, status, reason, ranges).

    `status` is 'no_checkpoint', 'corrupt' or 'sound'. Marker text is used verbatim, and only the
    referenced checkpoints are parsed.
    """
    path = col("file_path")
    readable_files = files.filter(col("file_text").isNotNull()).select(
        "file_path", "file_text"
    )
    markers = Lookup.of(
        readable_files.filter(path.startswith(MARKERS_DIR))
        .select(
            substr(path, lit(len(MARKERS_DIR) + 1)).alias("topic"),
            col("file_text").alias("marker"),
        )
        .withColumn("file_path", _checkpoint_path(col("marker")))
    )
    referenced_files = markers.join(readable_files, ["file_path"], "semi")
    status = (
        when(col("file_text").isNull(), "no_checkpoint")
        .when(col("reason").isNotNull(), "corrupt")
        .otherwise("sound")
    )
    validated = _with_parsed_ranges(
        markers.rows.join(referenced_files, "file_path", "left")
    )
    return materialize(
        validated.select("topic", "marker", status.alias("status"), "reason", "ranges")
    )


def get_committed_positions(resolved_markers: DataFrame) -> DataFrame:
    """Return (topic, partition_id, next_offset) as listed in sound `marked_checkpoints`."""
    ranges = resolved_markers.filter("status = 'sound'").select(inline("ranges"))
    return ranges.selectExpr(*PARTITION_KEY, "until_offset AS next_offset")


def get_resume_points(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return (topic, partition_id, status, next_offset) for each partition with records.

    A partition restarts from its earliest offset unless its status is 'resumed'. A 'corrupt'
    checkpoint yields a null offset instead, because guessing could lose or duplicate records.
    """
    resolved_markers = resolve_marker_checkpoints(files)
    earliest_offsets = records.groupBy(*PARTITION_KEY).agg(
        F.min("msg_offset").alias("earliest")
    )
    status_expr = """
        CASE WHEN status IS NULL THEN 'no_marker'
             WHEN status <> 'sound' THEN status
             WHEN next_offset IS NULL THEN 'unlisted'
             ELSE 'resumed'
        END AS status
    """
    next_offset_expr = (
        "if(status <=> 'corrupt', NULL, coalesce(next_offset, earliest)) AS next_offset"
    )
    return (
        earliest_offsets.join(
            get_committed_positions(resolved_markers), PARTITION_KEY, "left"
        )
        .join(resolved_markers.select("topic", "status"), "topic", "left")
        .selectExpr(*PARTITION_KEY, status_expr, next_offset_expr)
    )


def validate_restart_points(files: DataFrame) -> DataFrame:
    """Validate checkpoints as in `validate_checkpoint_files`, also rejecting those with no partitions."""
    reason_expr = (
        "coalesce(reason, if(size(ranges) = 0, 'no_partition', NULL)) AS reason"
    )
    return validate_checkpoint_files(files).selectExpr(
        "file_path", "file_text", *BATCH_KEY, reason_expr
    )


def repair_markers(files: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Rewind each marker to the nearest valid checkpoint from `validate_restart_points`.

    Returns (topic, file_path, file_text, claimed_ms, marker_ms, action). Markers never advance,
    because later checkpoints may not have been committed.
    """
    trimmed_text = btrim("file_text", lit(" \t\r\n"))
    markers = Lookup.of(
        files.filter(col("file_path").startswith(MARKERS_DIR)).select(
            substr("file_path", lit(len(MARKERS_DIR) + 1)).alias("topic"),
            "file_path",
            "file_text",
            regexp_extract(trimmed_text, rf"\A{_BATCH_TIME_PATTERN}\z", 0)
            .try_cast("bigint")
            .alias("claimed_ms"),
        )
    )
    valid_checkpoints = checkpoints.filter("reason IS NULL").select(*BATCH_KEY)
    candidates = (
        markers.select("topic", "claimed_ms")
        .join(valid_checkpoints, ["topic"])
        .filter("batch_time_ms <= claimed_ms")
    )
    action_expr = """
        CASE WHEN marker_ms IS NULL THEN 'reset'
             WHEN marker_ms < claimed_ms THEN 'rewound'
             WHEN file_text <> string(marker_ms) THEN 'trimmed'
             ELSE 'kept'
        END
    """
    return markers.rows.join(
        get_latest_batch_markers(candidates), "topic", "left"
    ).withColumn("action", expr(action_expr))


def find_unrecognized_files(files: DataFrame) -> DataFrame:
    """Return the files outside the checkpoint and marker directories."""
    return files.filter(
        ~col("file_path").startswith(CHECKPOINTS_DIR)
        & ~col("file_path").startswith(MARKERS_DIR)
    )


def make_ranges_contiguous(ranges: DataFrame) -> DataFrame:
    """Make each partition's offset ranges contiguous, adding empty ranges for batches where it was idle.

    Once a partition first appears, it has a row in every subsequent batch of its topic.
    """
    # The window has one row per batch, regardless of the partition's record volume.
    window = Window.partitionBy(*PARTITION_KEY).orderBy("batch_time_ms")
    contiguous_ranges = with_idle_partitions(ranges, "batch_time_ms").select(
        "batch_time_ms",
        *PARTITION_KEY,
        coalesce(
            F.max("until_offset").over(frame_before_current_row(window)), "from_offset"
        ).alias("from_offset"),
        F.max("until_offset")
        .over(frame_through_current_row(window))
        .alias("until_offset"),
    )
    return contiguous_ranges.filter(col("until_offset").isNotNull())


def to_checkpoint_files(ledger: DataFrame) -> DataFrame:
    """Serialize already deduplicated ledger rows to one checkpoint file per topic and batch."""
    fields = [col(column).alias(field) for field, column in _RANGE_FIELDS.items()]
    ranges_json = to_json(sort_array(collect_list(struct("topic", *fields))))
    files = ledger.groupBy(*BATCH_KEY).agg(ranges_json.alias("file_text"))
    return files.select(
        _checkpoint_path(col("batch_time_ms")).alias("file_path"), "file_text"
    )


def to_marker_files(markers: DataFrame) -> DataFrame:
    """Serialize (topic, marker_ms) rows to marker files."""
    return markers.selectExpr(
        f"'{MARKERS_DIR}' || topic AS file_path", "string(marker_ms) AS file_text"
    )


def _checkpoint_path(batch_time: Column) -> Column:
    return concat(
        lit(CHECKPOINTS_DIR), batch_time.cast("string"), lit("_"), col("topic")
    )


def _with_parsed_ranges(files: DataFrame) -> DataFrame:
    """Parse `file_text` as a checkpoint for `topic`, adding `ranges` and `reason` (null if valid)."""

    def parse_range(item: Column) -> Column:
        integer_cols = [
            as_integer(item[field]).alias(column)
            for field, column in _RANGE_FIELDS.items()
        ]
        return struct(as_string(item["topic"]).alias("topic"), *integer_cols)

    items = object_array(col("file_text"), ["topic", *_RANGE_FIELDS])
    has_null_field = " OR ".join(
        f"r.{column} IS NULL" for column in ("topic", *_RANGE_FIELDS.values())
    )
    reason_expr = f"""
        CASE WHEN file_text IS NULL THEN 'unreadable'
             WHEN ranges IS NULL THEN 'not_an_array_of_objects'
             WHEN exists(ranges, r -> {has_null_field}) THEN 'missing_or_mistyped_field'
             WHEN exists(ranges, r -> r.topic <> topic) THEN 'other_topic'
             WHEN size(array_distinct(ranges.partition_id)) < size(ranges) THEN 'repeated_partition'
        END
    """
    return with_column_once(files, "ranges", transform(items, parse_range)).withColumn(
        "reason", expr(reason_expr)
    )
