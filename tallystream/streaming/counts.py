"""Streaming word count variants: per batch, cumulative, by event time, and deduplicated."""

from dataclasses import replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    unix_micros,
    when,
)

from tallystream.functions.clock import MINUTE_MS, interval_start_ms
from tallystream.functions.text import words
from tallystream.operators.batches import (
    BATCH_KEY,
    count_message_words,
    with_batch_time,
)
from tallystream.operators.counts import count_term_and_document_frequencies
from tallystream.scratch import cached
from tallystream.session import session_conf
from tallystream.sinks.merges import upsert_by_key, sum_by_key
from tallystream.sinks.table import TableSpec
from tallystream.sources.tables import SCHEMAS
from tallystream.streaming.job import (
    CATCH_UP,
    Schedule,
    StreamJob,
    among_values_of,
    deduplicate_against_seen,
)

BATCH_COUNTS = TableSpec(
    "batch_counts",
    "topic STRING, batch_time_ms BIGINT, word STRING, count BIGINT",
    sum_by_key(*BATCH_KEY, "word"),
)
RUNNING_TOTALS = TableSpec(
    "running_totals",
    "topic STRING, word STRING, count BIGINT, first_batch_ms BIGINT, last_batch_ms BIGINT",
    upsert_by_key("topic", "word"),
)
PANE_COUNTS = TableSpec(
    "pane_counts",
    "pane_start_ms BIGINT, word STRING, count BIGINT",
    sum_by_key("pane_start_ms", "word"),
)
OUT_OF_BOUNDS_RECORDS = TableSpec(
    "untimely_records", f"{SCHEMAS['topic_records']}, reason STRING"
)
DEDUPLICATED_COUNTS = TableSpec(
    "deduplicated_counts",
    "topic STRING, word STRING, count BIGINT, messages BIGINT",
    sum_by_key("topic", "word"),
)
SEEN_MESSAGES = TableSpec(
    "seen_messages", "digest BINARY, hour_ms BIGINT", partition_by=("hour_ms",)
)

# Partition value for messages with a null `created_at`; it cannot collide with a real hour boundary.
_NULL_HOUR_SENTINEL = -1

# Per-word state outgrows the executor heap, where Spark's default state store keeps it.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class BatchCountsJob(StreamJob):
    """Maintains word counts per topic and batch in `counts`."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output, "batch_counts")
        self.counts = self.keep(BATCH_COUNTS)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return with_batch_time(records_df).select(*BATCH_KEY, "msg_value")

    def apply(self, micro_batch_df: DataFrame, token: str) -> None:
        self.counts.append(count_message_words(micro_batch_df, BATCH_KEY), token)


class RunningTotalsJob(StreamJob):
    """Maintains cumulative word counts per topic in Spark's state store and upserts them into `totals`.

    `state_partitions` is fixed on the first run and defaults to the session's shuffle partition count.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output: str, state_partitions: int | None = None
    ):
        super().__init__(spark, output, "running_totals")
        self.totals = self.keep(RUNNING_TOTALS)
        self._state_partitions = state_partitions or spark.conf.get(
            "spark.sql.shuffle.partitions"
        )

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return (
            with_batch_time(records_df)
            .select(*BATCH_KEY, explode(words(col("msg_value"))).alias("word"))
            .groupBy("topic", "word")
            .agg(
                count("*").alias("count"),
                F.min("batch_time_ms").alias("first_batch_ms"),
                F.max("batch_time_ms").alias("last_batch_ms"),
            )
        )

    def apply(self, micro_batch_df: DataFrame, token: str) -> None:
        # Omit the token: Spark must execute a replayed micro-batch to rebuild its state, and
        # upserting the same totals is idempotent.
        self.totals.append(micro_batch_df)

    def run(self, records_df: DataFrame, schedule: Schedule = CATCH_UP) -> Self:
        with session_conf(
            self.spark,
            {
                **_ROCKSDB_STATE_STORE_CONF,
                "spark.sql.shuffle.partitions": str(self._state_partitions),
            },
        ):
            return super().run(records_df, schedule)


class EventTimeCountsJob(StreamJob):
    """Counts words in sliding windows over `created_at`, routing late or null-timestamp records to `untimely`.

    Lateness depends on a record's own event and arrival times, not on earlier records. Each record is
    counted once, in a pane the length of the slide interval; a window is the sum of its panes.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        slide_ms: int = 5 * MINUTE_MS,
        panes_per_window: int = 2,
        max_delay_ms: int = 10 * MINUTE_MS,
    ):
        super().__init__(spark, output, "event_time_counts")
        self.untimely = self.keep(OUT_OF_BOUNDS_RECORDS)
        self._panes = self.keep(PANE_COUNTS)
        # The window aggregation already sums counts across writes, so merging first would only add a shuffle.
        self._unmerged_panes = replace(PANE_COUNTS, merge=None).at(spark, output)
        self._slide_ms = slide_ms
        self._panes_per_window = panes_per_window
        self._max_delay_ms = max_delay_ms
        self.tied_to(slide_ms=slide_ms, max_delay_ms=max_delay_ms)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        is_late = (
            unix_micros("arrived_at") - unix_micros("created_at")
            > self._max_delay_ms * 1000
        )
        reason = when(col("created_at").isNull(), "no_created_at").when(
            is_late, "too_late"
        )
        return records_df.withColumn("reason", reason)

    def apply(self, micro_batch_df: DataFrame, token: str) -> None:
        pane_start_ms = interval_start_ms(col("created_at"), self._slide_ms)
        with cached(micro_batch_df):
            self.untimely.append(micro_batch_df.filter("reason IS NOT NULL"), token)
            on_time_df = micro_batch_df.filter("reason IS NULL").withColumn(
                "pane_start_ms", pane_start_ms
            )
            self._panes.append(
                count_message_words(on_time_df, ["pane_start_ms"]), token
            )

    def window_counts(self) -> DataFrame:
        """Return (window_start_ms, word, count), including windows that are still open.

        A window's count is a difference of cumulative sums, so each pane is shuffled once regardless of how
        many windows contain it. The number of panes per word grows with elapsed time, not with data volume.
        """
        window_spec = Window.partitionBy("word").orderBy("pane_start_ms")
        window_length_ms = self._panes_per_window * self._slide_ms
        # Offsets from a pane's start to the end of each window that contains it.
        end_offsets_ms = range(self._slide_ms, window_length_ms + 1, self._slide_ms)

        def sum_counts_before(offset_ms: int) -> Column:
            return F.sum("count").over(
                window_spec.rangeBetween(Window.unboundedPreceding, offset_ms - 1)
            )

        totals_df = self._unmerged_panes.read().select(
            "word",
            "pane_start_ms",
            lag("pane_start_ms").over(window_spec).alias("previous_ms"),
            coalesce(sum_counts_before(0), lit(0)).alias("earlier_total"),
            *(
                sum_counts_before(end_ms).alias(f"total_{end_ms}")
                for end_ms in end_offsets_ms
            ),
        )
        window_exprs = [
            f"pane_start_ms - {window_length_ms - end_ms}, total_{end_ms} - earlier_total"
            for end_ms in end_offsets_ms
        ]
        # Keep each word's first row per window; only its difference is sure to cover the whole window.
        return (
            totals_df.selectExpr(
                "*",
                f"stack({len(window_exprs)}, {', '.join(window_exprs)}) AS (window_start_ms, count)",
            )
            .filter("previous_ms IS NULL OR previous_ms < window_start_ms")
            .select("window_start_ms", "word", "count")
        )


class DeduplicatedCountsJob(StreamJob):
    """Maintains word counts per topic over deduplicated messages in `counts`.

    The deduplication key is (topic, key, creation time, value), which catches both redeliveries and
    producer retries at a new offset. Only a SHA-256 digest of each message is stored, partitioned by
    creation hour so that a micro-batch reads only the matching partitions.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output, "deduplicated_counts")
        self.counts = self.keep(DEDUPLICATED_COUNTS)
        self._seen = self.keep(SEEN_MESSAGES)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        dedup_key_expr = "to_json(struct(binary(topic), binary(msg_key), unix_micros(created_at), sha2(msg_value, 256)))"
        hour_ms = coalesce(
            interval_start_ms(col("created_at"), 60 * MINUTE_MS),
            lit(_NULL_HOUR_SENTINEL),
        )
        digest = expr(f"unhex(sha2({dedup_key_expr}, 256))")
        return records_df.select(
            "topic", "msg_value", hour_ms.alias("hour_ms"), digest.alias("digest")
        )

    def apply(self, micro_batch_df: DataFrame, token: str) -> None:
        build_hour_filter = partial(among_values_of, column="hour_ms")
        with cached(
            deduplicate_against_seen(
                micro_batch_df, [self._seen], ["digest"], build_hour_filter
            )
        ) as new_df:
            # Write counts first: once the digests are stored, a replayed micro-batch has no new rows.
            self.counts.append(
                count_term_and_document_frequencies(
                    new_df, "msg_value", "messages", ["topic"]
                ),
                token,
            )
            self._seen.append(new_df, token)
