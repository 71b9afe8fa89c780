"""Stream monitoring jobs: keyword spikes, new words, producer sessions and heavy hitters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    try_divide,
    unix_micros,
)

from tallystream.functions.clock import MINUTE_MS
from tallystream.functions.text import (
    DEFAULT_KEYWORD,
    contains_ignoring_ascii_case,
    words,
)
from tallystream.operators.batches import BATCH_KEY, with_batch_time
from tallystream.operators.counts import count_words
from tallystream.operators.joins import Lookup
from tallystream.operators.messages import RECORD_KEY
from tallystream.operators.ordered import merge_spans
from tallystream.operators.portions import split_into_chunks
from tallystream.operators.sketches import MisraGriesSummary
from tallystream.sinks.merges import sum_by_key
from tallystream.sinks.table import TableSpec
from tallystream.streaming.job import StreamJob

SESSION_GAP_MS = 2 * MINUTE_MS


def _get_earliest_records(sightings: DataFrame) -> DataFrame:
    earliest_record = F.min(struct("arrived_at", *RECORD_KEY)).alias("first")
    return sightings.groupBy("word").agg(earliest_record).select("word", "first.*")


def _sessions(spans: DataFrame) -> DataFrame:
    return merge_spans(
        spans, ["topic", "msg_key"], SESSION_GAP_MS * 1000, ["records", "words"]
    )


KEYWORD_HITS = TableSpec(
    "keyword_hits",
    "topic STRING, batch_time_ms BIGINT, messages BIGINT, hits BIGINT",
    sum_by_key(*BATCH_KEY),
)
NEW_WORDS = TableSpec(
    "new_words",
    "word STRING, arrived_at TIMESTAMP, topic STRING, partition_id BIGINT, msg_offset BIGINT",
    _get_earliest_records,
)
# `start` and `end` are in epoch microseconds.
SESSIONS = TableSpec(
    "sessions",
    "topic STRING, msg_key STRING, start BIGINT, end BIGINT, records BIGINT, words BIGINT",
    _sessions,
)
HEAVY_WORDS = TableSpec("heavy_words", "word STRING, counter BIGINT, slack BIGINT")


class KeywordAlertsJob(StreamJob):
    """Counts the messages in each batch that contain a keyword, ignoring ASCII case."""

    def __init__(
        self, spark: SparkSession, output: str, keyword: str = DEFAULT_KEYWORD
    ):
        super().__init__(spark, output, "keyword_alerts")
        self._hits = self.keep(KEYWORD_HITS)
        self._keyword = keyword

    def prepare(self, records_df: DataFrame) -> DataFrame:
        is_hit = contains_ignoring_ascii_case(col("msg_value"), self._keyword)
        return with_batch_time(records_df).select(*BATCH_KEY, is_hit.alias("is_hit"))

    def apply(self, micro_batch_df: DataFrame, token: str) -> None:
        agg_exprs = count("is_hit").alias("messages"), count_if("is_hit").alias("hits")
        self._hits.append(micro_batch_df.groupBy(*BATCH_KEY).agg(*agg_exprs), token)

    def alerts(self, min_hits: int = 3, one_in: int = 3) -> DataFrame:
        """Return batches with at least `min_hits` hits and a hit rate of at least 1 / `one_in`.

        Alerts are computed from a batch's stored totals, so each batch appears at most once and is
        evaluated on all of its records received so far.
        """
        spikes_df = self._hits.read().filter(
            (col("hits") >= min_hits) & (col("hits") * one_in >= col("messages"))
        )
        return spikes_df.withColumn("hit_share", try_divide("hits", "messages"))


class NewWordsJob(StreamJob):
    """Tracks the earliest record for each word missing from `known_words_df`, in the `words` table."""

    def __init__(self, spark: SparkSession, output: str, known_words_df: DataFrame):
        super().__init__(spark, output, "new_words")
        self.words = self.keep(NEW_WORDS)
        self._known = Lookup.of(known_words_df)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return records_df.select(*RECORD_KEY, "arrived_at", "msg_value")

    def apply(self, micro_batch_df: DataFrame, token: str) -> None:
        # Chunk the input because each task sorts all of its word occurrences to find the earliest ones.
        occurrences_df = split_into_chunks(micro_batch_df, "msg_value").withColumn(
            "word", explode(words(col("msg_value")))
        )
        # Most occurrences are of known words, so drop them first if a broadcast join can do it without a shuffle.
        if self._known.can_broadcast:
            new_words_df = _get_earliest_records(
                self._known.join(occurrences_df, ["word"], "anti")
            )
        else:
            new_words_df = _get_earliest_records(occurrences_df).join(
                self._known.rows, "word", "anti"
            )
        self.words.append(new_words_df, token)


class SessionsJob(StreamJob):
    """Sessionizes messages by topic and key, splitting on inactivity gaps in `created_at`.

    Spark's `session_window` requires a watermark and would drop late records. Here an arbitrarily
    late record can still extend a stored session or merge two.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output, "sessions")
        self._sessions = self.keep(SESSIONS)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return records_df.dropna(subset=["msg_key", "created_at"]).select(
            "topic",
            "msg_key",
            unix_micros("created_at").alias("start"),
            unix_micros("created_at").alias("end"),
            lit(1).alias("records"),
            coalesce(array_size(words(col("msg_value"))), lit(0)).alias("words"),
        )

    def apply(self, micro_batch_df: DataFrame, token: str) -> None:
        self._sessions.append(_sessions(micro_batch_df), token)

    def sessions(self) -> DataFrame:
        """Return (topic, msg_key, start_ms, end_ms, records, words), including open sessions."""
        bound_exprs = [
            f"unix_millis(timestamp_micros({bound})) AS {bound}_ms"
            for bound in ("start", "end")
        ]
        return self._sessions.read().selectExpr(
            "topic", "msg_key", *bound_exprs, "records", "words"
        )


class HeavyHittersJob(StreamJob):
    """Finds words with a relative frequency of at least 1 / `one_in`, storing only a bounded Misra-Gries `summary`."""

    def __init__(self, spark: SparkSession, output: str, one_in: int = 1000):
        super().__init__(spark, output, "heavy_words")
        self.summary = self.keep(HEAVY_WORDS)
        self._sketch = MisraGriesSummary(one_in)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return records_df.select("msg_value")

    def apply(self, micro_batch_df: DataFrame, token: str) -> None:
        self.summary.replace(
            self._sketch.absorb(
                self.summary.read(), count_words(micro_batch_df, "msg_value")
            ),
            token,
        )

    def heavy_words(self) -> DataFrame:
        """Return the heavy hitters as (word, estimate, total_words)."""
        return self._sketch.report(self.summary.read())
