"""Jobs that write, import and prune the offset ledger and its commit markers, and replay batches from it."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallystream.operators import ledger as ledgers
from tallystream.operators import offset_dumps, offset_folder
from tallystream.operators.batches import (
    BATCH_KEY,
    count_message_words,
    with_batch_time,
)
from tallystream.operators.delivery import records_in_ranges
from tallystream.operators.messages import RECORD_KEY
from tallystream.operators.seek import build_range_predicate
from tallystream.scratch import cached, materialize
from tallystream.sinks.merges import replace_by_group, upsert_by_key
from tallystream.sinks.table import TableSpec
from tallystream.sources.tables import SCHEMAS

LEDGER = TableSpec("ledger", SCHEMAS["offset_ledger"], replace_by_group(*BATCH_KEY))
PRUNED_LEDGER = TableSpec("pruned_ledger", SCHEMAS["offset_ledger"])
MARKERS = TableSpec("markers", "topic STRING, marker_ms BIGINT", upsert_by_key("topic"))
EXPORTED_OFFSET_FILES = TableSpec(
    "exported_offset_files", "file_path STRING, file_text STRING"
)
REPAIRED_OFFSET_FILES = TableSpec(
    "repaired_offset_files",
    "file_path STRING, file_text STRING",
    upsert_by_key("file_path"),
)
REJECTED_OFFSET_FILES = TableSpec(
    "rejected_offset_files",
    "file_path STRING, file_text STRING, reason STRING",
    upsert_by_key("file_path"),
)
REJECTED_CHECKPOINTS = TableSpec(
    "rejected_checkpoints",
    "file_path STRING, file_text STRING, reason STRING",
    upsert_by_key("file_path"),
)
REJECTED_DUMPS = TableSpec(
    "rejected_dumps",
    f"{SCHEMAS['offset_dumps']}, reason STRING",
    upsert_by_key("dump_id"),
)
BACKFILLED_COUNTS = TableSpec(
    "backfilled_counts",
    "topic STRING, batch_time_ms BIGINT, word STRING, count BIGINT",
    replace_by_group(*BATCH_KEY),
)


def write_offset_ranges(records: DataFrame, output_dir: str) -> DataFrame:
    """Write each batch's offset ranges, overwriting its existing rows, and return the ledger."""
    ledger = LEDGER.at(records.sparkSession, output_dir)
    ledger.append(ledgers.offset_ranges(with_batch_time(records)))
    return ledger.read()


def commit_markers(reports: DataFrame, output_dir: str) -> DataFrame:
    """Upsert the commit marker of each topic with a successful batch, and return every topic's progress."""
    progress = materialize(ledgers.get_commit_progress(reports))
    markers = progress.selectExpr("topic", "batch_time_ms AS marker_ms").dropna()
    MARKERS.at(reports.sparkSession, output_dir).append(markers)
    return progress


def import_checkpoints(files: DataFrame, output_dir: str) -> DataFrame:
    """Load valid checkpoint files into the ledger, quarantine invalid ones, and return the ledger."""
    ledger = LEDGER.at(files.sparkSession, output_dir)
    with cached(offset_folder.validate_checkpoint_files(files)) as validated:
        REJECTED_CHECKPOINTS.at(files.sparkSession, output_dir).append(
            validated.filter("reason IS NOT NULL")
        )
        ledger.append(offset_folder.to_ledger(validated))
    return ledger.read()


def export_offset_files(
    ledger: DataFrame, reports: DataFrame, output_dir: str
) -> DataFrame:
    """Export the offset files that `restart` or `resume` needs to continue from the ledger's offsets."""
    ranges = materialize(ledgers.get_resume_ranges(ledger, ledgers.markers(reports)))
    export_table = EXPORTED_OFFSET_FILES.at(ledger.sparkSession, output_dir)
    markers = offset_folder.to_marker_files(ledgers.get_latest_batch_markers(ranges))
    export_table.replace(offset_folder.to_checkpoint_files(ranges).union(markers))
    return export_table.read()


def repair_offset_folder(files: DataFrame, output_dir: str) -> DataFrame:
    """Write valid checkpoints, then repaired markers. Quarantine the originals of dropped or modified files.

    Returns (topic, claimed_ms, marker_ms, action). A dropped marker is stored as a tombstone with
    null `file_text`, which readers treat as absent.
    """
    checkpoints = materialize(offset_folder.validate_restart_points(files))
    markers = materialize(offset_folder.repair_markers(files, checkpoints))
    rejected_dfs = (
        checkpoints.filter("reason IS NOT NULL").select(
            "file_path", "file_text", "reason"
        ),
        markers.filter("action <> 'kept'").selectExpr(
            "file_path", "file_text", "'marker_' || action"
        ),
        offset_folder.find_unrecognized_files(files).selectExpr(
            "file_path", "file_text", "'stray_file'"
        ),
    )
    REJECTED_OFFSET_FILES.at(files.sparkSession, output_dir).append(
        reduce(DataFrame.union, rejected_dfs)
    )
    repaired_table = REPAIRED_OFFSET_FILES.at(files.sparkSession, output_dir)
    repaired_table.append(checkpoints.filter("reason IS NULL"))
    repaired_table.append(offset_folder.to_marker_files(markers))
    return markers.select("topic", "claimed_ms", "marker_ms", "action")


def import_dumps(dumps: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine malformed dumps and return the offsets from the valid ones."""
    validated = offset_dumps.validate_dumps(dumps)
    REJECTED_DUMPS.at(dumps.sparkSession, output_dir).append(
        validated.filter("reason IS NOT NULL")
    )
    return offset_dumps.extract_dump_positions(validated)


def prune_ledger(
    ledger: DataFrame,
    reports: DataFrame,
    output_dir: str,
    retention_ms: int = ledgers.DEFAULT_RETENTION_MS,
) -> DataFrame:
    """Drop expired ledger rows that are not needed for a restart, write the result to a new table and return it."""
    pruned_table = PRUNED_LEDGER.at(ledger.sparkSession, output_dir)
    pruned_table.replace(
        ledgers.prune_expired_ranges(ledger, ledgers.markers(reports), retention_ms)
    )
    return pruned_table.read()


def backfill(
    records: DataFrame, ledger: DataFrame, reports: DataFrame, output_dir: str
) -> DataFrame:
    """Count the words of every batch that never succeeded, and return all backfilled counts.

    The counts are stored under their original batch, overwriting that batch's previous output.
    Commit markers are not modified, so a running consumer is unaffected.
    """
    failed_ranges = materialize(
        ledgers.filter_ranges_by_outcome(ledger, reports, succeeded=False)
    )
    replayed = records_in_ranges(
        records.filter(build_range_predicate(failed_ranges)).select(
            *RECORD_KEY, "msg_value"
        ),
        failed_ranges,
    )
    # Add a placeholder row with a null word per batch, so batches with no words still overwrite their old output.
    counts = count_message_words(replayed, BATCH_KEY).unionByName(
        failed_ranges.select(*BATCH_KEY).distinct(), allowMissingColumns=True
    )
    table = BACKFILLED_COUNTS.at(records.sparkSession, output_dir)
    table.append(counts)
    return table.read().filter(col("word").isNotNull())
