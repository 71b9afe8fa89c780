"""Parquet and Kafka streaming sources with the `topic_records` schema."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, when

from tallystream.filesystem import is_file
from tallystream.operators.ledger import EARLIEST
from tallystream.operators.seek import build_unread_predicate
from tallystream.sources.tables import SCHEMAS, repartition_if_small, table_path

DEFAULT_TOPIC = "test-wordcount"

_DELIVERY_BYTES_PER_CORE = 256 * 1024 * 1024
_KAFKA_LOG_APPEND_TIME = 1
_MAX_KAFKA_PARTITIONS = 100_000


@dataclass(frozen=True)
class Subscription:
    """A single topic, read from Parquet files at `source` or from Kafka at `endpoint` with connector `options`."""

    topic: str = DEFAULT_TOPIC
    source: str | None = None
    endpoint: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    partitions: int = 0
    """Partition count of the Kafka topic; only needed if the highest-numbered partition has no starting offset."""

    def __post_init__(self):
        if (self.source is None) == (self.endpoint is None):
            raise ValueError("Give either a source or an endpoint.")

    def stream(
        self, spark: SparkSession, offsets_df: DataFrame | None = None
    ) -> DataFrame:
        """Stream the topic, seeking to (topic, partition_id, next_offset) `positions`.

        Kafka starts exactly there. Files may still give some earlier records.
        """
        if self.source is None:
            offset_options = (
                {}
                if offsets_df is None
                else {"startingOffsets": self.starting_offsets(offsets_df)}
            )
            return stream_kafka(
                spark, self.endpoint, self.topic, {**self.options, **offset_options}
            )
        records_df = subscribe(stream_files(spark, self.source), self.topic)
        return (
            records_df
            if offsets_df is None
            else records_df.filter(build_unread_predicate(offsets_df))
        )

    def starting_offsets(self, offsets_df: DataFrame) -> str:
        """Build Kafka's `startingOffsets`. It must list every partition, so missing ones default to earliest."""
        topic_offsets_df = subscribe(offsets_df, self.topic).select(
            "partition_id", "next_offset"
        )
        offsets = dict(topic_offsets_df.take(_MAX_KAFKA_PARTITIONS + 1))
        if not offsets:
            return "earliest"
        num_partitions = max(self.partitions, max(offsets) + 1)
        if min(offsets) < 0 or num_partitions > _MAX_KAFKA_PARTITIONS:
            raise ValueError(
                f"The positions of {self.topic} name partitions that no Kafka topic has."
            )
        return json.dumps(
            {
                self.topic: {
                    partition: offsets.get(partition, EARLIEST)
                    for partition in range(num_partitions)
                }
            }
        )


def stream_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream a Parquet file, or a directory that receives new Parquet files.

    A backlog is split into micro-batches sized to the cluster, so that a failure replays one
    micro-batch rather than the entire backlog.
    """
    # By default, Spark silently ignores new files whose modification time is over a week old.
    reader = spark.readStream.schema(SCHEMAS["topic_records"]).option(
        "maxFileAge", "36500d"
    )
    reader = reader.option(
        "maxBytesPerTrigger",
        spark.sparkContext.defaultParallelism * _DELIVERY_BYTES_PER_CORE,
    )
    if is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, tables_dir: str, *, spread: bool = False
) -> DataFrame:
    """Stream the `topic_records` table from `tables_dir`. See `read_table` for `spread`."""
    path = table_path(tables_dir, "topic_records")
    records_df = stream_files(spark, path)
    return (
        repartition_if_small(records_df, path, "topic_records")
        if spread
        else records_df
    )


def subscribe(records_df: DataFrame, topic: str) -> DataFrame:
    """Filter records to a single topic."""
    return records_df.filter(col("topic") == topic)


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a Kafka topic. Spark's Kafka connector must be on the classpath."""
    reader = spark.readStream.format("kafka").options(
        **build_kafka_options(bootstrap_servers, topic, options)
    )
    return from_kafka(reader.load())


def build_kafka_options(
    bootstrap_servers: str, topic: str, options: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Build the Kafka connector options, starting from the earliest offsets unless overridden in `options`.

    To migrate from another consumer, pass its starting-offsets JSON as `startingOffsets`.
    """
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        **(options or {}),
    }


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka connector rows to the `topic_records` schema.

    A Kafka message has one timestamp: the producer's CreateTime or the broker's LogAppendTime. With
    CreateTime, `arrived_at` is the micro-batch timestamp, which Spark preserves across replays.
    """
    is_log_append_time = col("timestampType") == _KAFKA_LOG_APPEND_TIME
    return kafka_df.select(
        col("key").cast("string").alias("msg_key"),
        col("value").alias("msg_value"),
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        when(~is_log_append_time, col("timestamp")).alias("created_at"),
        when(is_log_append_time, col("timestamp"))
        .otherwise(current_timestamp())
        .alias("arrived_at"),
    )
