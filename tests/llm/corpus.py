"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "It's 12,345.60 — isn't it?  Yes...\r\n\tÉtÉ İstanbul ΟΔΟΣ e\u0301 \u0301x",
    "日本語のテキスト 😀😀 \u00a0 \u2003x \x1c\x85 \ufeff\x00 end  \n",
    "<|endoftext|> and <|startoftext|>",
    "=" * 700 + " " * 300 + "ab" * 4000,
    "word, " * 30_000,
]

# Names that the operators use for internal columns and variables.
CONFLICTING_COLUMN_NAMES = (
    "id key rank doc digest group score spans line_nos lines tokens part start end value no body found numbers _salt"
).split()


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id BIGINT, text STRING"
) -> DataFrame:
    return spark.createDataFrame(spark.createDataFrame(rows, schema).toArrow())


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_df(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def prose(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )
