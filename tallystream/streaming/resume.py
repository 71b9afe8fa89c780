"""Resume a word count from a stopped consumer's offset folder and store.

`restart_word_count` processes the backlog as a single batch and exits; `resume_word_count` keeps streaming
in one-minute batches. Both maintain the same two tables, `OFFSET_FOLDER` and `STORE_COPY`, and write in the
same order: checkpoint, store, marker.
"""

import logging
import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, timestamp_millis, unix_millis

from tallystream.filesystem import exists
from tallystream.functions.clock import BATCH_INTERVAL_MS, batch_time_ms
from tallystream.operators import keyed_store, offset_folder
from tallystream.operators import ledger as ledgers
from tallystream.operators.batches import compute_count_upserts, with_batch_time
from tallystream.operators.counts import count_words
from tallystream.operators.joins import Lookup
from tallystream.operators.messages import RECORD_KEY
from tallystream.scratch import cached, resolve_output_folder, materialize
from tallystream.sinks.merges import upsert_by_key, sum_by_key
from tallystream.sinks.table import Table, TableSpec
from tallystream.sources.records import Subscription
from tallystream.streaming.job import LIVE, Schedule, StreamJob
from tallystream.streaming.offset_folder import (
    OFFSET_FOLDER,
    SEEN_RANGES,
    OffsetFolderJob,
    positions_to_empty_ranges,
)

logger = logging.getLogger(__name__)

STORE_COPY = TableSpec(
    "store_copy",
    "file_name STRING, file_bytes BINARY, batch_time_ms BIGINT",
    upsert_by_key("file_name"),
)
_BACKLOG_COUNTS = TableSpec(
    "backlog_counts", "word STRING, count BIGINT", sum_by_key("word")
)
# One row per starting position, plus one row with a null partition that holds the earliest batch time.
_RESUME_START = TableSpec(
    "resume_start",
    "topic STRING, partition_id BIGINT, next_offset BIGINT, first_batch_ms BIGINT",
)

_RESUME_JOB = "resume"


@dataclass(frozen=True)
class RestartResult:
    """Checkpoint status and outputs of a restarted or resumed job."""

    status: str
    """The status of the committed checkpoint: 'sound', 'no_marker', 'no_checkpoint' or 'corrupt'."""

    batch_time_ms: int | None
    """The last batch committed by this run, or None if no records were read."""

    store: Table
    """The store's files; `batch_time_ms` is null for files unchanged since import."""

    folder: Table
    """The checkpoints and markers that have been added."""


class _CommitState(NamedTuple):
    """The committed state of one topic, as recorded in an offset folder."""

    status: str
    positions: DataFrame

    marker_ms: int | None
    """The batch time that the marker points to."""

    made_at_ms: int | None
    """The marker's modification time, falling back to its batch time if unknown."""


def restart_word_count(
    subscription: Subscription,
    offset_files: DataFrame,
    store_files: DataFrame,
    output: str,
    *,
    old_json: bool = False,
) -> RestartResult:
    """Count the words in a topic's backlog as a single batch and upsert the counts into a copy of the store.

    Starting offsets come only from the offset folder: `offset_files`, overlaid with the files that earlier
    restarts wrote to `output`. Nothing is committed until the backlog's last micro-batch has been
    processed. If the committed checkpoint is corrupt, the job reports it and reads no records.
    """
    spark = offset_files.sparkSession
    if exists(spark, f"{output.rstrip('/')}/{_RESUME_JOB}_checkpoint"):
        raise ValueError(
            f"A resumed stream keeps {output}; give it as offsets and store, with a new output folder."
        )
    store, folder, commit_state = _import_consumer_state(
        subscription.topic, offset_files, store_files, output
    )
    if commit_state.status == "corrupt":
        return RestartResult(commit_state.status, None, store, folder)

    start_positions = Lookup.of(commit_state.positions)
    backlog_job = _BacklogJob(spark, start_positions).run(
        subscription.stream(spark, start_positions.rows)
    )
    consumed_ranges = backlog_job.ranges.read()
    batch_ms = consumed_ranges.agg(F.max("batch_time_ms")).first()[0]
    if batch_ms is None:
        return RestartResult(commit_state.status, None, store, folder)
    # Reusing the existing marker's batch time would make the new checkpoint count as committed too early.
    if commit_state.marker_ms is not None and batch_ms <= commit_state.marker_ms:
        batch_ms = commit_state.marker_ms + BATCH_INTERVAL_MS

    batch_columns = {"batch_time_ms": lit(batch_ms)}
    ranges = ledgers.widen_ranges(
        consumed_ranges.unionByName(
            positions_to_empty_ranges(start_positions.rows)
        ).withColumns(batch_columns)
    )
    folder.append(offset_folder.to_checkpoint_files(ranges))
    store.append(
        _counts_to_store_files(
            backlog_job.counts.read().withColumns(batch_columns), old_json
        )
    )
    folder.append(
        offset_folder.to_marker_files(ledgers.get_latest_batch_markers(ranges))
    )
    return RestartResult(commit_state.status, batch_ms, store, folder)


def resume_word_count(
    subscription: Subscription,
    offset_files: DataFrame,
    store_files: DataFrame,
    output: str,
    schedule: Schedule = LIVE,
    *,
    old_json: bool = False,
) -> RestartResult:
    """Resume a topic from its committed positions and stream per-minute word counts into a copy of the store.

    Records that were pending when the marker was written go into the first batch after that time. Later runs
    continue from the state in `output`, including state left by a restart. If the committed checkpoint is corrupt,
    the job reports it and reads no records. A write error or 32-bit count overflow fails the batch before commit.
    """
    spark = offset_files.sparkSession
    store, folder, commit_state = _import_consumer_state(
        subscription.topic, offset_files, store_files, output
    )
    if commit_state.status == "corrupt":
        return RestartResult(commit_state.status, None, store, folder)
    job = _ResumedJob(spark, output, subscription.topic, commit_state, old_json)
    job.run(subscription.stream(spark, job.start.rows), schedule)
    return RestartResult(commit_state.status, job.committed_ms, store, folder)


def _import_consumer_state(
    topic: str, offset_files: DataFrame, store_files: DataFrame, output: str
) -> tuple[Table, Table, _CommitState]:
    spark = offset_files.sparkSession
    store = STORE_COPY.at(spark, output)
    folder = OFFSET_FOLDER.at(spark, output)
    if not store.exists():
        store.append(store_files.withColumn("batch_time_ms", lit(None)))

    has_topic_suffix = col("file_path").endswith(topic)
    files = offset_files.filter(has_topic_suffix)
    if folder.exists():
        added_files = folder.read(has_topic_suffix)
        files = files.join(added_files, "file_path", "anti").unionByName(
            added_files, allowMissingColumns=True
        )
    files = materialize(files)
    resolved_markers = offset_folder.resolve_marker_checkpoints(files).filter(
        col("topic") == topic
    )
    status, marker, reason = resolved_markers.select(
        "status", "marker", "reason"
    ).first() or ("no_marker", "", None)
    if status == "corrupt":
        logger.error(
            "Topic %s is not restarted: its checkpoint %r is corrupt (%s).",
            topic,
            marker,
            reason,
        )

    marker_ms = int(marker) if re.fullmatch("[0-9]{1,18}", marker) else None
    marker_file = files.filter(col("file_path") == offset_folder.MARKERS_DIR + topic)
    (modified_ms,) = marker_file.select(unix_millis("modified_at")).first() or (None,)
    committed_at_ms = marker_ms if modified_ms is None else modified_ms
    return (
        store,
        folder,
        _CommitState(
            status,
            offset_folder.get_committed_positions(resolved_markers),
            marker_ms,
            committed_at_ms,
        ),
    )


def _counts_to_store_files(counts: DataFrame, old_json: bool) -> DataFrame:
    keyed_counts = keyed_store.with_row_key(counts, keyed_store.STREAM_PREFIX)
    return keyed_store.to_store_files(
        keyed_store.with_serialized_values(keyed_counts, old_json=old_json),
        "batch_time_ms",
    )


class _BacklogJob(StreamJob):
    """Aggregates the offset `ranges` and word `counts` of all unread records in the shared scratch directory."""

    def __init__(self, spark: SparkSession, start: Lookup):
        # Use a temporary Spark checkpoint so that it can't conflict with the offset folder.
        super().__init__(spark, resolve_output_folder(spark), "backlog")
        self._start = start
        self.ranges = self.keep(SEEN_RANGES)
        self.counts = self.keep(_BACKLOG_COUNTS)

    def prepare(self, records: DataFrame) -> DataFrame:
        return with_batch_time(records).select(
            *RECORD_KEY, "batch_time_ms", "msg_value"
        )

    def apply(self, micro_batch: DataFrame, token: str) -> None:
        with cached(ledgers.unread_records(micro_batch, self._start)) as unread_records:
            self.ranges.append(ledgers.offset_ranges(unread_records), token)
            self.counts.append(count_words(unread_records, "msg_value"), token)


class _ResumedJob(OffsetFolderJob):
    """Counts a topic's words from `start`, storing each micro-batch's counts between its checkpoint and marker writes.

    The first run persists the starting positions. After that, Spark's checkpoint tracks progress, so
    a record that arrives out of offset order is still counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        topic: str,
        commit_state: _CommitState,
        old_json: bool,
    ):
        super().__init__(spark, output, _RESUME_JOB)
        self.tied_to(topic=topic, old_json=old_json)
        self._store = self.keep(STORE_COPY)
        self._topic = topic
        self._old_json = old_json
        self._marker_ms = commit_state.marker_ms
        self.committed_ms: int | None = None

        start_table = _RESUME_START.at(spark, output)
        if not start_table.exists():
            first_batch_time = batch_time_ms(
                timestamp_millis(lit(commit_state.made_at_ms).cast("bigint"))
            )
            first_batch_df = spark.range(0, 1, 1, 1).select(
                first_batch_time.alias("first_batch_ms")
            )
            start_table.replace(
                commit_state.positions.unionByName(
                    first_batch_df, allowMissingColumns=True
                )
            )
        self.start = Lookup.of(
            start_table.read().filter("partition_id IS NOT NULL").drop("first_batch_ms")
        )
        self._first_batch_ms = (
            start_table.read().agg(F.max("first_batch_ms")).first()[0]
        )

    def has_deliveries(self) -> bool:
        return self._seen.exists()

    def prepare(self, records: DataFrame) -> DataFrame:
        batch_time = greatest(
            batch_time_ms(col("arrived_at")), lit(self._first_batch_ms)
        )
        return records.select(
            *RECORD_KEY, batch_time.alias("batch_time_ms"), "msg_value"
        )

    def apply(self, micro_batch: DataFrame, token: str) -> None:
        with cached(ledgers.unread_records(micro_batch, self.start)) as unread_records:
            if unread_records.count():
                super().apply(unread_records, token)

    def with_start(self, ranges: DataFrame) -> DataFrame:
        return ledgers.widen_ranges(
            ranges.unionByName(positions_to_empty_ranges(self.start.rows))
        )

    def commit(
        self,
        micro_batch: DataFrame,
        checkpoints: DataFrame,
        markers: DataFrame,
        token: str,
    ) -> None:
        # Extending the checkpoint that the marker points to is itself a commit, so do it after the store write.
        is_committed = (
            col("file_path")
            == f"{offset_folder.CHECKPOINTS_DIR}{self._marker_ms}_{self._topic}"
        )
        with cached(checkpoints):
            self.folder.append(
                checkpoints.filter(~is_committed), f"{token}-checkpoints"
            )
            self._store.append(
                _counts_to_store_files(
                    self._changed_counts(micro_batch), self._old_json
                ),
                token,
            )
            self.folder.append(
                checkpoints.filter(is_committed).union(markers), f"{token}-markers"
            )
        self.committed_ms = self._marker_ms = int(markers.first().file_text)

    def _changed_counts(self, micro_batch: DataFrame) -> DataFrame:
        oldest_batch_ms = micro_batch.agg(F.min("batch_time_ms")).first()[0]
        recent_counts = keyed_store.decode_binary_files(
            self._store.read(col("batch_time_ms") >= oldest_batch_ms)
        )
        return compute_count_upserts(
            micro_batch, recent_counts.withColumn("topic", lit(self._topic))
        )
