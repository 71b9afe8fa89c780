"""Streaming word count: each batch is counted independently and its counts are upserted into the store."""

from collections.abc import Mapping
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallystream.operators import ledger as ledgers
from tallystream.operators.batches import compute_count_upserts, with_batch_time
from tallystream.operators.joins import Lookup
from tallystream.operators.keyed_store import (
    STREAM_PREFIX,
    with_row_key,
    with_serialized_values,
)
from tallystream.operators.messages import RECORD_KEY
from tallystream.scratch import cached
from tallystream.session import session_conf
from tallystream.sinks.merges import upsert_by_key
from tallystream.sinks.table import TableSpec
from tallystream.sources.records import DEFAULT_TOPIC, Subscription
from tallystream.sources.tables import SCHEMAS
from tallystream.streaming.job import CATCH_UP, LIVE, Schedule, StreamJob


def _get_latest_markers(markers: DataFrame) -> DataFrame:
    return markers.groupBy("topic").agg(F.max("marker_ms").alias("marker_ms"))


STREAM_LEDGER = TableSpec(
    "stream_ledger", SCHEMAS["offset_ledger"], ledgers.widen_ranges
)
STREAM_STORE = TableSpec(
    "stream_store",
    "topic STRING, row_key STRING, word STRING, count BIGINT, batch_time_ms BIGINT, proto BINARY, json STRING",
    upsert_by_key("topic", "word"),
)
STREAM_MARKERS = TableSpec(
    "stream_markers", "topic STRING, marker_ms BIGINT", _get_latest_markers
)

# With AQE, a streaming plan runs its scans and shuffles eagerly, even for a micro-batch the job never reads.
_DISABLE_STATELESS_AQE_CONF = {
    "spark.sql.adaptive.streaming.stateless.enabled": "false"
}


class WordCountJob(StreamJob):
    """Maintains, per topic, each word's count from the latest batch that contained it.

    Each micro-batch writes the `ledger`, then the `store`, then the `markers`. This ensures that a marker never
    points to a batch with missing output, and that the ledger records the offset ranges of any incomplete batch.
    """

    def __init__(self, spark: SparkSession, output: str, *, old_json: bool = False):
        super().__init__(spark, output, "word_count")
        self._old_json = old_json
        self.ledger = self.keep(STREAM_LEDGER)
        self.store = self.keep(STREAM_STORE)
        self.markers = self.keep(STREAM_MARKERS)

    def prepare(self, records: DataFrame) -> DataFrame:
        return with_batch_time(records).select(
            *RECORD_KEY, "batch_time_ms", "msg_value"
        )

    def apply(self, micro_batch: DataFrame, token: str) -> None:
        if self.store.was_written(token):
            # Only the commit can be missing. Get the batch times from the ledger to avoid rereading the records.
            self.commit(self.ledger.rows_of(token), token)
            return
        with cached(micro_batch):
            self.ledger.append(ledgers.offset_ranges(micro_batch), token)
            counts = with_row_key(self._changed_counts(micro_batch), STREAM_PREFIX)
            self.store.append(
                with_serialized_values(counts, old_json=self._old_json), token
            )
            self.commit(micro_batch, token)

    def run(self, records: DataFrame, schedule: Schedule = CATCH_UP) -> Self:
        with session_conf(self.spark, _DISABLE_STATELESS_AQE_CONF):
            return super().run(records, schedule)

    def commit(self, micro_batch: DataFrame, token: str) -> None:
        """Advance each topic's marker to its latest batch in `micro_batch`, which may hold records or ledger rows."""
        self.markers.append(ledgers.get_latest_batch_markers(micro_batch), token)

    def counts_with_markers(self) -> DataFrame:
        """Return the stored counts joined with their topic's `marker_ms`, which is null before the first commit."""
        counts = self.store.read().select("topic", "word", "count", "batch_time_ms")
        return Lookup.of(self.markers.read()).join(counts, ["topic"], "left")

    def _changed_counts(self, micro_batch: DataFrame) -> DataFrame:
        if not self.store.exists():
            return compute_count_upserts(micro_batch, None)
        # When records arrive in order, this reads only the last minute's word counts.
        oldest_batch_ms = micro_batch.agg(F.min("batch_time_ms")).first()[0]
        return compute_count_upserts(
            micro_batch, self.store.read(col("batch_time_ms") >= oldest_batch_ms)
        )


def run_stream_word_count(
    spark: SparkSession,
    output: str,
    *,
    topic: str = DEFAULT_TOPIC,
    source: str | None = None,
    endpoint: str | None = None,
    kafka_options: Mapping[str, str] | None = None,
    schedule: Schedule = LIVE,
    old_json: bool = False,
) -> WordCountJob:
    """Count a topic's words from Parquet files at `source` or from the Kafka brokers at `endpoint`.

    By default the job triggers a micro-batch every minute and stops after an hour. A write error or
    32-bit count overflow fails the micro-batch before it is committed.
    """
    records = Subscription(topic, source, endpoint, kafka_options or {}).stream(spark)
    return (
        WordCountJob(spark, output, old_json=old_json)
        .tied_to(topic=topic, old_json=old_json)
        .run(records, schedule)
    )


def simulate_crash_before_commit(records: DataFrame, output: str) -> bool:
    """Run the job and inject a failure at the worst-case point, between a store write and its commit.

    Use this to verify a deployment's crash recovery. Returns False if there were no records to process.
    """
    job = _CrashingJob(records.sparkSession, output)
    try:
        job.run(records)
    except StreamingQueryException:
        if not job.has_crashed:
            raise
    return job.has_crashed


class _CrashingJob(WordCountJob):
    has_crashed = False

    def commit(self, micro_batch: DataFrame, token: str) -> None:
        self.has_crashed = True
        raise RuntimeError(f"Rehearsed crash before the commit of {token}")
