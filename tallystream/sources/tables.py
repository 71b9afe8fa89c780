"""Schemas and readers for the input tables, each a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tallystream.filesystem import estimate_parquet_scan_tasks

_RECORD_SCHEMA = (
    "msg_key STRING, msg_value BINARY, topic STRING, partition_id BIGINT, msg_offset BIGINT, "
    "created_at TIMESTAMP, arrived_at TIMESTAMP"
)

SCHEMAS = {
    "topic_records": _RECORD_SCHEMA,
    "service_records": _RECORD_SCHEMA,
    "text_files": "file_path STRING, file_text STRING, modified_at TIMESTAMP",
    "documents": "doc_id BIGINT, text STRING",
    "offset_files": "file_path STRING, file_text STRING, modified_at TIMESTAMP",
    "offset_ledger": (
        "batch_time_ms BIGINT, topic STRING, partition_id BIGINT, "
        "from_offset BIGINT, until_offset BIGINT"
    ),
    "batch_reports": (
        "batch_time_ms BIGINT, topic STRING, started_at TIMESTAMP, finished_at TIMESTAMP, "
        "failure_reason STRING"
    ),
    "offset_dumps": "dump_id BIGINT, dump_text STRING",
    "store_files": "file_name STRING, file_bytes BINARY, modified_at TIMESTAMP",
    "count_writes": (
        "write_id BIGINT, batch_time_ms BIGINT, out_name STRING, word STRING, tally BIGINT"
    ),
}

# Repartition by a unique column where there is one, so that grouping by it avoids a second
# shuffle. Other tables use round-robin partitioning, which also distributes duplicate rows.
_UNIQUE_COLUMNS = {
    "text_files": ["file_path"],
    "documents": ["doc_id"],
    "offset_files": ["file_path"],
    "offset_dumps": ["dump_id"],
    "store_files": ["file_name"],
}


def table_path(tables_dir: str, table_name: str) -> str:
    """Return the path of a table in `tables_dir`."""
    return f"{tables_dir.rstrip('/')}/{table_name}.parquet"


def is_table_path(path: str) -> bool:
    """Return whether the path's extension indicates a Parquet table rather than a directory of raw files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(
    spark: SparkSession, tables_dir: str, table_name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table from `tables_dir`. Set `spread` to repartition small tables when per-row work is expensive."""
    return read_table_at(
        spark, table_path(tables_dir, table_name), table_name, spread=spread
    )


def read_table_at(
    spark: SparkSession, path: str, table_name: str, *, spread: bool = False
) -> DataFrame:
    """Read the Parquet data at `path` with the schema declared for `table_name`."""
    df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    return repartition_if_small(df, path, table_name) if spread else df


def repartition_if_small(df: DataFrame, path: str, table_name: str) -> DataFrame:
    """Repartition a table across all cores if scanning its row groups would leave at least half of the cores idle.

    Larger tables are returned unchanged: their scan is already parallel, so their text need not be shuffled.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * estimate_parquet_scan_tasks(spark, path, parallelism) <= parallelism:
        return df.repartition(parallelism, *_UNIQUE_COLUMNS.get(table_name, []))
    return df
