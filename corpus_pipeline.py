"""Prepares the `documents` table for training: from raw texts to packed sequences of tokens.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage consumes the full output of the previous one. All but the last preserve their input columns,
including any extra ones, and keep `n_chars` in sync with the text. Every stage handles nulls, empty or
very long texts and duplicate rows, and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tallystream.llm.language import calibrate, filter_known_languages, fit_profiles
from tallystream.llm.line_templates import drop_recurring_lines
from tallystream.llm.near_copies import drop_near_duplicates
from tallystream.llm.packing import pack_documents
from tallystream.llm.pii.detector import Detector
from tallystream.llm.pii.examples import generate_synthetic_examples
from tallystream.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from tallystream.llm.tables import read_corpus_table, tokenizer_file
from tallystream.scratch import stored
from tallystream.session import get_spark


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the language profiles fitted on the `lang` labels."""
    return filter_known_languages(docs, calibrate(docs, fit_profiles(docs)))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each recurring line template only in its first document, and drop documents left empty as a result."""
    return _recompute_n_chars(
        drop_recurring_lines(
            docs, keep_first=True, keep_emptied=False, count_column=None
        ).docs
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per group of near-duplicates (80% overlap in five-word shingles)."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholder tags. No rows are dropped."""
    return _recompute_n_chars(
        Detector.fit(generate_synthetic_examples(spark)).redact(docs)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences: one row per segment, with its position, token ids and their CRC-32."""
    segments = pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), end_id=END_OF_DOCUMENT
    )
    return segments.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, staging intermediate Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    for stage in cleaning_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_spark("corpus-pipeline"), arguments.tables).write.parquet(arguments.output)
