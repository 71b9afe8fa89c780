"""Jobs that ingest records into tables: raw, from committed offsets, parsed, or compacted by key."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallystream.operators.joins import Lookup
from tallystream.operators.ledger import unread_records
from tallystream.operators.messages import RECORD_KEY, parse_messages
from tallystream.operators.seek import build_unread_predicate
from tallystream.operators.topic_log import latest_per_key
from tallystream.scratch import cached
from tallystream.session import session_conf
from tallystream.sinks.table import TIMESTAMP_PUSHDOWN_CONF, TableSpec
from tallystream.sources.records import subscribe
from tallystream.sources.tables import SCHEMAS
from tallystream.streaming.job import (
    CATCH_UP,
    Schedule,
    StreamJob,
    deduplicate_against_seen,
    in_span_of,
    run_query,
    validate_checkpoint_options,
)

UNREAD_RECORDS = TableSpec("unread_records", SCHEMAS["topic_records"])
MESSAGES = TableSpec(
    "messages",
    "topic STRING, partition_id BIGINT, msg_offset BIGINT, msg_key STRING, created_at TIMESTAMP, "
    "arrived_at TIMESTAMP, level STRING, source STRING, text STRING",
)
REJECTED_MESSAGES = TableSpec(
    "rejected_messages", f"{SCHEMAS['topic_records']}, status STRING"
)
LATEST_VALUES = TableSpec(
    "latest_values",
    "topic STRING, partition_id BIGINT, msg_key STRING, msg_offset BIGINT, msg_value BINARY",
    latest_per_key,
)


def ingest_records(
    records_df: DataFrame,
    output: str,
    schedule: Schedule = CATCH_UP,
    topic: str | None = None,
) -> DataFrame:
    """Append raw records, optionally filtered by `topic`, to a Parquet table exactly once, and return the table."""
    path = f"{output.rstrip('/')}/landed_records"
    validate_checkpoint_options(
        records_df.sparkSession, f"{path}_checkpoint", topic=topic
    )
    if topic is not None:
        records_df = subscribe(records_df, topic)
    with session_conf(records_df.sparkSession, TIMESTAMP_PUSHDOWN_CONF):
        run_query(
            records_df.writeStream.format("parquet").option("path", path),
            f"{path}_checkpoint",
            schedule,
        )
    return records_df.sparkSession.read.schema(records_df.schema).parquet(path)


class ConsumerMigrationJob(StreamJob):
    """Resumes from another consumer's committed offsets, writing exactly its unread records to `records`."""

    def __init__(self, spark: SparkSession, output: str, offsets_df: DataFrame):
        super().__init__(spark, output, "take_over")
        self.records = self.keep(UNREAD_RECORDS)
        # Snapshot the offsets before the stream starts, so that later commits don't change the starting point.
        self._start = Lookup.of(offsets_df)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return records_df.filter(build_unread_predicate(self._start.rows))

    def apply(self, micro_batch_df: DataFrame, token: str) -> None:
        self.records.append(unread_records(micro_batch_df, self._start), token)


class JsonIngestJob(StreamJob):
    """Deduplicates and parses records into `messages`; invalid ones go to `rejected` with their payload and status."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output, "json_ingest")
        self.messages = self.keep(MESSAGES)
        self.rejected = self.keep(REJECTED_MESSAGES)

    def apply(self, micro_batch_df: DataFrame, token: str) -> None:
        build_arrival_filter = partial(in_span_of, stamp="arrived_at")
        new_df = deduplicate_against_seen(
            micro_batch_df,
            [self.messages, self.rejected],
            RECORD_KEY,
            build_arrival_filter,
        )
        rejected_payload = when(col("status") != "ok", col("msg_value"))
        with cached(
            parse_messages(new_df).withColumn("msg_value", rejected_payload)
        ) as parsed_df:
            self.messages.append(parsed_df.filter("status = 'ok'"), token)
            self.rejected.append(parsed_df.filter("status <> 'ok'"), token)

    def outcomes(self) -> DataFrame:
        """Return the union of accepted and rejected records, each with its `status`."""
        accepted_df = self.messages.read().withColumn("status", lit("ok"))
        return accepted_df.unionByName(self.rejected.read(), allowMissingColumns=True)


class CompactionJob(StreamJob):
    """Maintains the latest value per partition and message key; a null value is a tombstone that deletes the key."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output, "compaction")
        self._latest = self.keep(LATEST_VALUES)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return records_df.select(*RECORD_KEY, "msg_key", "msg_value")

    def apply(self, micro_batch_df: DataFrame, token: str) -> None:
        self._latest.append(latest_per_key(micro_batch_df), token)

    def values(self) -> DataFrame:
        """Return the non-deleted keys. Tombstones stay in storage to supersede older records that arrive late."""
        return self._latest.read().filter(col("msg_value").isNotNull())
