"""Word totals over all loaded text files, updated incrementally without reprocessing earlier files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallystream.operators.file_words import word_totals
from tallystream.operators.joins import Lookup
from tallystream.sinks.table import TableSpec


def _merge(rows: DataFrame) -> DataFrame:
    return rows.groupBy("file_path", "word").agg(
        F.sum("count").alias("count"),
        F.sum("files").alias("files"),
        F.max("last_seen_ms").alias("last_seen_ms"),
    )


# Each row records either a loaded file or a word's totals. Sharing a table commits both atomically,
# so a crash cannot leave a file counted but not marked as loaded.
_TABLE = TableSpec(
    "word_totals",
    "file_path STRING, word STRING, count BIGINT, files BIGINT, last_seen_ms BIGINT",
    _merge,
)


class WordTotals:
    """Running word totals persisted in an output directory."""

    def __init__(self, spark: SparkSession, output: str):
        self._table = _TABLE.at(spark, output)

    def load(self, files: DataFrame) -> None:
        """Add `text_files` rows to the totals, skipping paths that are already loaded."""
        if self._table.exists():
            # Join only the paths against the full load history, then anti-join the file contents against the matches.
            already_loaded = self.loaded_files().join(
                files.select("file_path"), "file_path", "semi"
            )
            files = Lookup.of(already_loaded).join(files, ["file_path"], "anti")
            if files.isEmpty():
                return
        self._table.append(
            word_totals(files).unionByName(
                files.select("file_path"), allowMissingColumns=True
            )
        )

    def loaded_files(self) -> DataFrame:
        """Return the `file_path` of every file that has been counted."""
        return self._table.read(col("file_path").isNotNull()).select("file_path")

    def totals(self) -> DataFrame:
        """Return (word, count, files, last_seen_ms)."""
        return self._table.read(col("word").isNotNull()).drop("file_path")
