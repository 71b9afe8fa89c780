"""Mine recurring message templates, such as `user <*> logged in after <*>`.

Numbers and identifiers are masked with a regex, giving each message's `shape`. Other variable tokens
are inferred from frequencies, as in the log clustering of Vaarandi (2003) and of Nagappan and Vouk
(2010): among messages with the same token count, a template's fixed tokens occur at their positions
with similar frequency, while each value of a placeholder is much rarer. Messages are never compared
pairwise.

Only whole messages and counts are shuffled. Each task counts the tokens in its chunk of the messages
and receives the global counts for only those tokens.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    md5,
    pmod,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from tallystream.functions.text import decode_utf8
from tallystream.operators.batches import with_batch_time
from tallystream.operators.columns import with_column_once
from tallystream.operators.joins import Lookup
from tallystream.operators.messages import parse_messages
from tallystream.operators.portions import CHUNK_ID_COLUMN, Portions, sum_text_bytes
from tallystream.scratch import materialize

PLACEHOLDER = "<*>"
FREE_TEXT = "<free text>"
BLANK = "<blank>"
BROKEN_JSON = "<broken JSON>"
JSON_WITHOUT_TEXT = "<JSON without text>"

# A log level prefix on a plain-text message, with or without brackets.
_LEVELS = "TRACE|DEBUG|INFO|WARN|WARNING|ERROR|FATAL"
_LEADING_LEVEL_PATTERN = rf"\A\s*+(?:\[(?:{_LEVELS})\]:?|(?:{_LEVELS}):?(?!\S))"

# A UUID, or a word containing a digit plus any following segments of a timestamp or an address.
_VARIABLE_PATTERN = (
    r"(?<!\p{Alnum})(?:\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
    r"|\p{Alpha}*+\d\p{Alnum}*+(?:[-.:]\d\p{Alnum}*+)*+)"
)
# A token becomes a placeholder if it is at least this many times rarer than the message's median token.
_PLACEHOLDER_RARITY_FACTOR = 4
_MIN_FIXED_TOKENS = 2


def count_templates(records: DataFrame, min_messages: int = 5) -> DataFrame:
    """Return (template_id, template, batch_time_ms, messages, total_messages).

    A message is the `text` field of a JSON value, or else the whole value without its log level prefix.
    Each non-null value is counted exactly once: under its template or as `BLANK`, `BROKEN_JSON` or
    `JSON_WITHOUT_TEXT` if that group has at least `min_messages` messages, otherwise as `FREE_TEXT`.
    """
    messages = parse_messages(records.filter(col("msg_value").isNotNull()), ["text"])
    raw_text = decode_utf8(col("msg_value"))
    json_error = when(col("status") == "ok", JSON_WITHOUT_TEXT).when(
        raw_text.rlike(r'\A\s*\{\s*("|\z)'), BROKEN_JSON
    )
    masked_text = mask_variables(
        coalesce("text", regexp_replace(raw_text, _LEADING_LEVEL_PATTERN, ""))
    )
    shape_counts = materialize(
        with_batch_time(messages)
        .withColumn("bucket", when(col("text").isNull(), json_error))
        .groupBy(
            "batch_time_ms",
            "bucket",
            when(col("bucket").isNull(), masked_text).otherwise("").alias("shape"),
        )
        .agg(count("*").alias("messages"))
        .withColumn("length", size(split("shape", " ")))
    )
    chunks, shape_counts = _assign_chunks(shape_counts)
    shape_id = unhex(md5("shape"))
    shapes = (
        chunks.deal(shape_counts.filter("shape <> ''"))
        .groupBy(CHUNK_ID_COLUMN, "length", "shape")
        .agg(F.sum("messages").alias("messages"))
    )
    templates = _infer_templates(
        with_column_once(shapes, "shape_id", shape_id), chunks, min_messages
    )
    fallback_label = coalesce(
        "bucket", when(col("shape") == "", BLANK).otherwise(FREE_TEXT)
    ).alias("bucket")
    labeled_counts = (
        chunks.deal(
            shape_counts.select(
                CHUNK_ID_COLUMN,
                shape_id.alias("shape_id"),
                fallback_label,
                "batch_time_ms",
                "messages",
            )
        )
        .join(templates.hint("shuffle_hash"), [CHUNK_ID_COLUMN, "shape_id"], "left")
        .withColumn("template", coalesce("template", "bucket"))
    )
    # Each window partition below has only one row per minute.
    total_messages = F.sum("messages").over(Window.partitionBy("template"))
    final_template = when(total_messages >= min_messages, col("template")).otherwise(
        FREE_TEXT
    )
    counts = _sum_messages_per_batch(
        _sum_messages_per_batch(labeled_counts).withColumn("template", final_template)
    )
    return counts.select(
        xxhash64("template").alias("template_id"),
        "*",
        total_messages.alias("total_messages"),
    )


def mask_variables(text: Column) -> Column:
    """Mask numbers and identifiers, then collapse and trim whitespace."""
    return trim(
        regexp_replace(
            regexp_replace(text, _VARIABLE_PATTERN, PLACEHOLDER), r"\s+", " "
        )
    )


def _assign_chunks(shape_counts: DataFrame) -> tuple[Portions, DataFrame]:
    """Add `CHUNK_ID_COLUMN` to each shape. Shapes of equal length share token counts, so they go in adjacent chunks."""
    # The unpartitioned window has only one row per length.
    preceding_bytes = F.sum("bytes").over(Window.orderBy("length")) - col("bytes")
    sizes = Lookup.of(
        shape_counts.groupBy("length")
        .agg(sum_text_bytes("shape").alias("bytes"))
        .withColumn("before", preceding_bytes)
    )
    total_bytes = sizes.rows.agg(F.sum("bytes")).first()[0] or 1
    chunks = Portions.for_bytes(shape_counts.sparkSession, total_bytes)
    chunk_id = (
        (col("before") + pmod(xxhash64("shape"), "bytes")) / total_bytes * chunks.count
    )
    return chunks, sizes.join(shape_counts, ["length"]).select(
        *shape_counts.columns, chunk_id.cast("int").alias(CHUNK_ID_COLUMN)
    )


def _infer_templates(
    shapes: DataFrame, chunks: Portions, min_messages: int
) -> DataFrame:
    """Infer a `template` for each shape. `shapes` must already be partitioned by chunk.

    A shape is returned only if it has at least `_MIN_FIXED_TOKENS` fixed tokens and they make up the
    majority of its unmasked tokens.
    """
    tokens = shapes.select(
        "*", posexplode(split("shape", " ")).alias("position", "token")
    )
    token_key = ["length", "position", "token"]
    # Frequent tokens don't cause skew: each window partition has at most one row per chunk.
    token_support = (
        tokens.filter(col("token") != PLACEHOLDER)
        .groupBy(CHUNK_ID_COLUMN, *token_key)
        .agg(F.sum("messages").alias("messages"))
        .repartition(chunks.count, *token_key)
        .select(
            CHUNK_ID_COLUMN,
            *token_key,
            F.sum("messages").over(Window.partitionBy(*token_key)).alias("support"),
        )
        .filter(col("support") >= min_messages)
    )
    # Each collected list holds the tokens of only one message.
    by_shape = (
        chunks.join(tokens, token_support, token_key, "left")
        .withColumn("is_word", col("token") != PLACEHOLDER)
        .withColumn("token", when(col("support").isNotNull(), col("token")))
        .groupBy(CHUNK_ID_COLUMN, "shape_id")
        .agg(
            count_if("is_word").alias("words"),
            sort_array(collect_list("support")).alias("supports"),
            collect_list(struct("position", "token", "support")).alias("tokens"),
        )
    )
    by_shape = with_column_once(
        by_shape, "median", expr("get(supports, int((size(supports) - 1) / 2))")
    )

    def is_fixed(support: Column) -> Column:
        return support * _PLACEHOLDER_RARITY_FACTOR > col("median")

    template_tokens = transform(
        sort_array("tokens"),
        lambda t: when(is_fixed(t["support"]), t["token"]).otherwise(PLACEHOLDER),
    )
    fixed_count = size(F.filter("supports", is_fixed))
    has_template = (2 * fixed_count > col("words")) & (fixed_count >= _MIN_FIXED_TOKENS)
    return by_shape.filter(has_template).select(
        CHUNK_ID_COLUMN, "shape_id", array_join(template_tokens, " ").alias("template")
    )


def _sum_messages_per_batch(df: DataFrame) -> DataFrame:
    return df.groupBy("template", "batch_time_ms").agg(
        F.sum("messages").alias("messages")
    )
