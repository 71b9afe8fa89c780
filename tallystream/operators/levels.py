"""Predict a message's level from its words using multinomial naive Bayes.

The model is a DataFrame with one row per label and word rather than an in-memory matrix on a single
machine, so it is exact for any vocabulary size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count_distinct,
    explode,
    greatest,
    lit,
    ln,
    pmod,
    row_number,
    struct,
    unix_millis,
    when,
)

from tallystream.functions.clock import MINUTE_MS
from tallystream.functions.text import ANY_WORD, words
from tallystream.operators.joins import Lookup
from tallystream.operators.messages import RECORD_KEY, parse_messages
from tallystream.operators.portions import CHUNK_ID_COLUMN, Portions, sum_text_bytes
from tallystream.scratch import materialize

# Logarithms are stored as fixed-point integers, so sums don't depend on the order of addition and
# identical texts always get the same prediction.
_LOG_SCALE = 1e9


def predict_levels(records: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Return the record key, `label` and `predicted` for unlabelled and held-out JSON messages.

    Messages that arrive in every `hold_out_every`-th minute are excluded from training, so the model
    can be evaluated by comparing their `label` and `predicted` values.
    """
    holdout_period_ms = hold_out_every * MINUTE_MS
    is_held_out = pmod(unix_millis("arrived_at"), lit(holdout_period_ms)) < MINUTE_MS
    is_training = col("level").isNotNull() & ~is_held_out
    parsed = parse_messages(records, ["level", "text"]).filter(col("text").isNotNull())

    def select_messages(condition: Column) -> DataFrame:
        return (
            parsed.filter(condition)
            .selectExpr(*RECORD_KEY, "level AS label", "text")
            .distinct()
        )

    return classify(
        train_naive_bayes(select_messages(is_training)),
        select_messages(~is_training),
        [*RECORD_KEY, "label"],
    )


def train_naive_bayes(training_data: DataFrame) -> DataFrame:
    """Fit a model with Laplace (add-one) smoothing to (label, text) rows.

    A text's score for a `candidate` label is the sum of `gain` over its words and `ANY_WORD`, minus
    the label's `cost` for each in-vocabulary word. This keeps the model sparse: a word only needs
    rows for the labels it occurs with. `known` is 1 on exactly one of those rows.
    """
    counts = materialize(
        training_data.select(col("label").alias("candidate"), _explode_words())
        .groupBy("candidate", "word")
        .count()
    )
    is_word = col("word") != ANY_WORD
    vocab_size = counts.filter(is_word).agg(count_distinct("word")).scalar()

    is_first_label = (
        row_number().over(Window.partitionBy("word").orderBy("candidate")) == 1
    )
    word_weights = counts.filter(is_word).select(
        "candidate",
        "word",
        _scaled_log(col("count") + 1).alias("gain"),
        lit(0).alias("cost"),
        is_first_label.cast("int").alias("known"),
    )
    label_weights = (
        counts.groupBy("candidate")
        .agg(
            F.sum(when(~is_word, col("count"))).alias("texts"),
            F.sum("count").alias("listed"),
        )
        .select(
            "candidate",
            lit(ANY_WORD).alias("word"),
            _scaled_log(col("texts")).alias("gain"),
            _scaled_log(
                greatest(col("listed") - col("texts") + vocab_size, lit(1))
            ).alias("cost"),
            lit(0).alias("known"),
        )
    )
    return word_weights.unionByName(label_weights)


def classify(model: DataFrame, texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `keys` and `predicted` label for each `text`. The label is null if the model is empty.

    Each text is scored within a single task. If the model is too large to broadcast, each task
    receives only the model rows for the words in its chunk.
    """
    weights = Lookup.of(model)
    if weights.is_empty:
        return texts.select(*keys, lit(None).cast("string").alias("predicted"))

    texts = materialize(texts)
    partitioner = Portions.for_bytes(
        texts.sparkSession, texts.agg(sum_text_bytes("text")).first()[0] or 0
    )
    partitioned = partitioner.deal(
        texts.withColumn(CHUNK_ID_COLUMN, pmod(F.hash(*keys), lit(partitioner.count)))
    )
    occurrences = partitioned.select(CHUNK_ID_COLUMN, *keys, _explode_words())
    if weights.can_broadcast:
        weighted_words = weights.join(occurrences, ["word"])
    else:
        # Deduplicating to one row per word and chunk prevents frequent words from skewing the join.
        chunk_words = occurrences.select(CHUNK_ID_COLUMN, "word").distinct()
        weighted_words = partitioner.join(
            occurrences, chunk_words.join(weights.rows, "word"), ["word"]
        )

    known_word_count = F.sum("known").over(Window.partitionBy(CHUNK_ID_COLUMN, *keys))
    return (
        weighted_words.groupBy(CHUNK_ID_COLUMN, *keys, "candidate")
        .agg(*(F.sum(name).alias(name) for name in ("gain", "cost", "known")))
        .withColumn("loss", col("cost") * known_word_count - col("gain"))
        .groupBy(CHUNK_ID_COLUMN, *keys)
        .agg(F.min(struct("loss", "candidate"))["candidate"].alias("predicted"))
        .drop(CHUNK_ID_COLUMN)
    )


def _explode_words() -> Column:
    return explode(array_append(words(col("text")), ANY_WORD)).alias("word")


def _scaled_log(value: Column) -> Column:
    return (ln(value) * _LOG_SCALE).cast("bigint")
