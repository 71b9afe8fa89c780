"""Queries that stream `topic_records` into an output folder and return the stored results.

Reruns with the same `output` are incremental: only files newly added to the table are processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallystream.functions.text import DEFAULT_KEYWORD
from tallystream.operators.keyed_store import JSON_SUFFIX, get_stored_words
from tallystream.operators.messages import MESSAGE_FIELDS, RECORD_KEY
from tallystream.plans.offsets.queries import resume_offsets
from tallystream.scratch import resolve_output_folder
from tallystream.sources.records import (
    DEFAULT_TOPIC,
    Subscription,
    stream_table,
    subscribe,
)
from tallystream.sources.tables import read_table, table_path
from tallystream.streaming import (
    counts,
    landing,
    monitors,
    offset_folder,
    resume,
    word_count,
)
from tallystream.streaming.job import CATCH_UP

_RAW_RECORD_COLUMNS = [*RECORD_KEY, "msg_key", "hex(msg_value) AS value_hex"]


def stream_word_count_job(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Run the streaming word count on one topic and return the contents of its store.

    One row per word, with both serialized values and its count in the latest batch that contained it
    (not a running total).
    """
    job = word_count.run_stream_word_count(
        spark,
        resolve_output_folder(spark, output),
        topic=topic,
        source=table_path(tables, "topic_records"),
        schedule=CATCH_UP,
    )
    return job.store.read().selectExpr(
        "row_key", "word", "count", "batch_time_ms", "hex(proto) AS proto_hex", "json"
    )


def stream_recovery_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Demonstrate that the streaming word count recovers from a worst-case crash.

    All topics are counted. The job is stopped between a store write and its commit, and a new job
    resumes from the persisted state. One row per topic and word, with the topic's marker.
    """
    output = resolve_output_folder(spark, output)
    word_count.simulate_crash_before_commit(
        stream_table(spark, tables, spread=True), output
    )
    job = word_count.WordCountJob(spark, output).run(
        stream_table(spark, tables, spread=True)
    )
    return job.counts_with_markers()


def stream_restart_job(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Restart a topic's word count from a stopped consumer's offset folder and store.

    The entire backlog is counted as one batch. One row per binary file in the resulting store;
    `rewritten` flags the files written by this run.
    """
    restart = resume.restart_word_count(
        *_load_consumer_state(spark, tables, topic),
        resolve_output_folder(spark, output)
    )
    is_rewritten = coalesce(col("batch_time_ms") == restart.batch_time_ms, lit(False))
    binary_files = restart.store.read(~col("file_name").endswith(JSON_SUFFIX))
    return binary_files.select(
        "file_name",
        is_rewritten.alias("rewritten"),
        F.hex("file_bytes").alias("proto_hex"),
    )


def stream_resume_job(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Resume from a stopped consumer's offsets, writing word counts to its store in one-minute batches.

    One row per key with a binary value. `batch_time_ms` is the last batch that wrote the key, or null if
    it is unchanged since the consumer stopped. The `resume` command runs the same job continuously.
    """
    resumed = resume.resume_word_count(
        *_load_consumer_state(spark, tables, topic),
        resolve_output_folder(spark, output),
        CATCH_UP
    )
    binary_files = resumed.store.read(~col("file_name").endswith(JSON_SUFFIX))
    return binary_files.selectExpr(
        "file_name AS row_key", "batch_time_ms", "hex(file_bytes) AS proto_hex"
    )


def stream_checkpoint_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the offset folder for a consumer subscribed to all topics.

    One row per file. Each checkpoint lists every partition seen so far, with an empty range for idle
    partitions, so a single checkpoint is enough to restart.
    """
    job = offset_folder.OffsetFolderJob(spark, resolve_output_folder(spark, output))
    return job.run(stream_table(spark, tables)).folder.read()


def topic_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Archive the raw records of one topic.

    Every row is ingested once, including redeliveries and invalid bytes, so that other jobs can be
    replayed from the archive.
    """
    raw_records = landing.ingest_records(
        stream_table(spark, tables), resolve_output_folder(spark, output), topic=topic
    )
    return raw_records.selectExpr(*_RAW_RECORD_COLUMNS)


def topic_stream_from(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Archive the records that are still unconsumed according to the offset ledger.

    Each partition is read from its committed offset, or from the earliest offset if it has none.
    """
    job = landing.ConsumerMigrationJob(
        spark, resolve_output_folder(spark, output), resume_offsets(spark, tables)
    )
    return (
        job.run(stream_table(spark, tables))
        .records.read()
        .selectExpr(*_RAW_RECORD_COLUMNS)
    )


def json_topic_ingest_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Parse the topics' JSON messages into a table of level, source and text.

    One row per distinct record. Records whose `status` is not 'ok' are quarantined with their raw bytes.
    """
    job = landing.JsonIngestJob(spark, resolve_output_folder(spark, output))
    return (
        job.run(stream_table(spark, tables))
        .outcomes()
        .select(*RECORD_KEY, "status", *MESSAGE_FIELDS)
    )


def compact_topic(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Apply log compaction to the topics and return their current state.

    One row per partition and message key, with the value at its highest offset. A null value at that
    offset is a tombstone and deletes the key.
    """
    latest_values = (
        landing.CompactionJob(spark, resolve_output_folder(spark, output))
        .run(stream_table(spark, tables))
        .values()
    )
    return latest_values.withColumn("value_hex", F.hex("msg_value")).drop("msg_value")


def batch_word_count(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Store per-batch word counts, preserving the history that the keyed store overwrites.

    One row per topic, batch and word, with the word's count in that batch only.
    """
    job = counts.BatchCountsJob(spark, resolve_output_folder(spark, output))
    return job.run(stream_table(spark, tables, spread=True)).counts.read()


def stream_running_totals(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Demonstrate that the running totals remain correct after a restart.

    The job is stopped after writing a micro-batch's totals but before Spark commits it, and a new job
    resumes from the persisted state. One row per topic and word, as in `update_running_totals`.
    """
    output = resolve_output_folder(spark, output)
    interrupted_job = counts.RunningTotalsJob(
        spark, output, spark.sparkContext.defaultParallelism
    )
    interrupted_job.rehearse_stop(stream_table(spark, tables, spread=True))
    return (
        counts.RunningTotalsJob(spark, output)
        .run(stream_table(spark, tables, spread=True))
        .totals.read()
    )


def update_running_totals(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Update each topic's cumulative word counts.

    One row per topic and word, with its total and the first and last batch that contained it.
    """
    job = counts.RunningTotalsJob(spark, resolve_output_folder(spark, output))
    return job.run(stream_table(spark, tables, spread=True)).totals.read()


def stream_event_time_counts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count words by event time instead of arrival time.

    One row per word and ten-minute window, sliding every five minutes. Records that have no creation
    time or are more than ten minutes late are routed to a side table.
    """
    job = counts.EventTimeCountsJob(spark, resolve_output_folder(spark, output))
    return job.run(stream_table(spark, tables, spread=True)).window_counts()


def stream_dedup_word_count(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count words after deduplicating resent and redelivered messages.

    One row per topic and word, with its occurrences and the number of distinct messages containing it.
    """
    job = counts.DeduplicatedCountsJob(spark, resolve_output_folder(spark, output))
    return job.run(stream_table(spark, tables, spread=True)).counts.read()


def stream_keyword_alerts(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    keyword: str = DEFAULT_KEYWORD,
) -> DataFrame:
    """Return alerts for the one-minute batches in which a keyword spikes in a topic.

    One row per topic and batch where the keyword occurs in at least 3 messages and in at least a third
    of all messages.
    """
    job = monitors.KeywordAlertsJob(
        spark, resolve_output_folder(spark, output), keyword
    ).tied_to(keyword=keyword)
    return job.run(stream_table(spark, tables)).alerts()


def stream_new_words(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Find the first occurrence of each word that is not in the store.

    One row per new word, with the key of the earliest record that contains it.
    """
    known_words = get_stored_words(read_table(spark, tables, "store_files"))
    job = monitors.NewWordsJob(spark, resolve_output_folder(spark, output), known_words)
    return (
        job.run(stream_table(spark, tables, spread=True))
        .words.read()
        .select("word", *RECORD_KEY)
    )


def stream_key_sessions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Sessionize the records by message key.

    One row per topic, key and session, with its record and word counts. An inactivity gap of more than
    two minutes ends a session.
    """
    job = monitors.SessionsJob(spark, resolve_output_folder(spark, output))
    return job.run(stream_table(spark, tables, spread=True)).sessions()


def approx_heavy_words(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Track heavy hitters (words that make up at least 0.1% of the stream) using 2000 counters.

    One row per heavy hitter. The error in `estimate` is at most 0.05% of `total_words`.
    """
    job = monitors.HeavyHittersJob(spark, resolve_output_folder(spark, output))
    return job.run(stream_table(spark, tables, spread=True)).heavy_words()


def _load_consumer_state(
    spark: SparkSession, tables: str, topic: str
) -> tuple[Subscription, DataFrame, DataFrame]:
    subscription = Subscription(topic, source=table_path(tables, "topic_records"))
    return (
        subscription,
        read_table(spark, tables, "offset_files"),
        read_table(spark, tables, "store_files"),
    )
