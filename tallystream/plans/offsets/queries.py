"""Queries over `offset_ledger`, `batch_reports`, `offset_files`, `offset_dumps` and record offsets."""

from pyspark.sql import DataFrame, SparkSession

from tallystream.jobs import offset_upkeep
from tallystream.operators import (
    batch_reports,
    delivery,
    latency,
    ledger,
    offset_folder,
    topic_log,
)
from tallystream.scratch import resolve_output_folder
from tallystream.sources.tables import read_table


def offset_ranges(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build an offset ledger from the records' arrival times.

    One row per batch and partition with at least one record. Batches already in `output` are overwritten.
    """
    return offset_upkeep.write_offset_ranges(
        _read_records(spark, tables), resolve_output_folder(spark, output)
    )


def commit_markers(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Set each topic's commit marker from the batch reports.

    One row per topic. If `last_reported_ms` is later than the marker's `batch_time_ms`, the latest
    batches have failed.
    """
    return offset_upkeep.commit_markers(
        _read_reports(spark, tables), resolve_output_folder(spark, output)
    )


def committed_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Return the offset ranges of each topic's last successful batch.

    One row per partition that the ledger lists for that specific batch.
    """
    return ledger.committed_ranges(
        _read_ledger(spark, tables), ledger.markers(_read_reports(spark, tables))
    )


def resume_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Return the offsets the ledger's consumer would resume from.

    One row per partition with a position, including the batch that set it. Batches after the commit
    marker are ignored.
    """
    return ledger.positions(
        _read_ledger(spark, tables), ledger.markers(_read_reports(spark, tables))
    )


def starting_offsets_json(spark: SparkSession, tables: str) -> DataFrame:
    """Format the consumer positions as Kafka's `startingOffsets` option.

    One row per topic. Every known partition is listed; those without a position get -2 (the earliest
    offset).
    """
    return ledger.starting_offsets(
        _read_records(spark, tables), resume_offsets(spark, tables)
    )


def prune_ledger(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    retention_ms: int = ledger.DEFAULT_RETENTION_MS,
) -> DataFrame:
    """Apply a retention period to the ledger and write the result to a new table.

    Retains recent and uncommitted rows, plus each partition's last committed row regardless of age, so
    consumer positions don't change.
    """
    output = resolve_output_folder(spark, output)
    return offset_upkeep.prune_ledger(
        _read_ledger(spark, tables), _read_reports(spark, tables), output, retention_ms
    )


def parse_offset_lines(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Recover consumer positions from dumps of `topic:partition:from:until` lines.

    One row per line of each valid dump. Any error quarantines the entire dump.
    """
    dumps = read_table(spark, tables, "offset_dumps", spread=True)
    return offset_upkeep.import_dumps(dumps, resolve_output_folder(spark, output))


def import_checkpoint_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Convert an offset folder's checkpoints into ledger rows.

    An unexpected file name or any error in the JSON quarantines the entire file. The import is
    idempotent.
    """
    files = read_table(spark, tables, "offset_files", spread=True)
    return offset_upkeep.import_checkpoints(files, resolve_output_folder(spark, output))


def export_offset_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export the ledger's positions for a consumer that reads an offset folder.

    One row per file: each topic's commit marker, and a checkpoint that lists all its positions.
    """
    output = resolve_output_folder(spark, output)
    return offset_upkeep.export_offset_files(
        _read_ledger(spark, tables), _read_reports(spark, tables), output
    )


def resume_from_offset_files(spark: SparkSession, tables: str) -> DataFrame:
    """Preview a restart from the offset folder.

    One row per partition, with its `next_offset` and a `status`: 'resumed', 'unlisted', 'corrupt',
    'no_checkpoint' or 'no_marker'.
    """
    return offset_folder.get_resume_points(
        read_table(spark, tables, "offset_files"), _read_records(spark, tables)
    )


def consumer_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Measure consumer lag.

    One row per partition, with its position, end offset, number of unread records and the arrival time
    of the oldest unread record.
    """
    return delivery.consumer_lag(
        _read_records(spark, tables), resume_offsets(spark, tables)
    )


def ledger_continuity_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Check that each partition's offset ranges are contiguous.

    One row per discontinuity: a 'gap' of offsets that were skipped, or an 'overlap' of offsets that
    were read twice.
    """
    return ledger.find_discontinuities(_read_ledger(spark, tables))


def ledger_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Check which recorded batches can still be replayed.

    One row per topic and batch, `complete` if the topic still has a record at every offset that the
    batch covers.
    """
    return delivery.reconcile(_read_ledger(spark, tables), _read_records(spark, tables))


def delivery_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count records by delivery status.

    One row per partition, splitting its records into processed once, reprocessed, lost and pending.
    Lost records precede the consumer position but belong to no successful batch.
    """
    processed_ranges = ledger.filter_ranges_by_outcome(
        _read_ledger(spark, tables), _read_reports(spark, tables), succeeded=True
    )
    return delivery.audit_delivery(
        _read_records(spark, tables), processed_ranges, resume_offsets(spark, tables)
    )


def backfill_failed_batches(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Backfill the word counts of batches that never succeeded.

    Each batch is replayed from its ledger ranges. One row per topic, batch and word.
    """
    output = resolve_output_folder(spark, output)
    return offset_upkeep.backfill(
        _read_records(spark, tables),
        _read_ledger(spark, tables),
        _read_reports(spark, tables),
        output,
    )


def plan_catch_up_batches(
    spark: SparkSession, tables: str, chunk_records: int = 100
) -> DataFrame:
    """Plan a restart in steps of `chunk_records` records per partition.

    One row per partition and step. The ranges are contiguous from the consumer position to the end
    offset, and offset gaps don't count towards their size.
    """
    return delivery.plan_catch_up(
        _read_records(spark, tables), resume_offsets(spark, tables), chunk_records
    )


def log_offset_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find the offsets missing from each topic's log.

    One row per gap between two records of a partition, as a half-open range.
    """
    return topic_log.find_offset_gaps(_read_records(spark, tables))


def offsets_for_times(spark: SparkSession, tables: str) -> DataFrame:
    """Map timestamps to offsets, for rewinding a consumer.

    One row per partition and five-minute interval in which its topic had traffic, with the first offset
    to read from the start of that interval.
    """
    return topic_log.offsets_for_times(_read_records(spark, tables))


def partition_skew(spark: SparkSession, tables: str) -> DataFrame:
    """Measure partition skew within each topic.

    One row per partition. A `load_ratio` of 1 equals the topic mean, and `top_key` is the hot key most
    likely to explain a higher ratio.
    """
    return topic_log.compute_partition_load(_read_records(spark, tables))


def consumer_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Return each topic's consumer uptime history.

    One row per run of consecutive batches, with the number that failed, the number that took over a
    minute, and the downtime before the run.
    """
    return batch_reports.consumer_runs(_read_reports(spark, tables))


def batch_duration_model(spark: SparkSession, tables: str) -> DataFrame:
    """Model batch duration, to estimate how many records fit in a one-minute batch interval.

    One row per topic, with the intercept `base_ms` and slope `ms_per_record` of a least-squares fit.
    """
    return batch_reports.fit_duration_model(
        _read_reports(spark, tables), _read_ledger(spark, tables)
    )


def end_to_end_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the latency from a record's arrival until a successful batch has stored its counts.

    One row per topic and ten-minute arrival interval, with the number of `stored` records and their
    exact median, 99th percentile and maximum latency. Latency includes downtime and replays.
    """
    return latency.latency_by_interval(
        _read_records(spark, tables),
        _read_ledger(spark, tables),
        _read_reports(spark, tables),
    )


def repair_offset_folder(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Repair an offset folder so that a restart replays a few batches instead of failing or starting over.

    One row per marker, which is 'kept', 'trimmed' of whitespace, 'rewound' to the nearest valid
    checkpoint, or 'reset' if there is none. Pass `output` to `restart` or `resume` as their offsets.
    """
    files = read_table(spark, tables, "offset_files", spread=True)
    return offset_upkeep.repair_offset_folder(
        files, resolve_output_folder(spark, output)
    )


def _read_records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "topic_records")


def _read_ledger(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "offset_ledger")


def _read_reports(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "batch_reports")
