"""Helpers for reading corpus tables and locating tokenizer vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallystream.sources.tables import repartition_if_small, table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table from `tables_dir`, repartitioning it if it is too small to use all cores."""
    path = table_path(tables_dir, name)
    columns = [column.split()[0] for column in SCHEMAS[name].split(",")]
    return repartition_if_small(spark.read.parquet(path).select(*columns), path, name)


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Give the folder that holds {name}, or name it in TOKENIZER_DIR."
        )
    return Path(folder) / name
