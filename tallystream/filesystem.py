"""Path and file utilities built on the Hadoop FileSystem API."""

from contextlib import closing

from pyspark.sql import SparkSession

# Spark's minimum file split size under the default configuration.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_empty_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing directory is empty."""
    fs, hadoop_path = _resolve(spark, path)
    return not fs.listStatusIterator(hadoop_path).hasNext()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_if_absent(spark: SparkSession, path: str, text: str) -> str:
    """Write a small text file if it is missing or empty, and return the file's contents."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path) or fs.getFileStatus(hadoop_path).getLen() == 0:
        with closing(fs.create(hadoop_path, True)) as file:
            file.write(text.encode())
        return text
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def estimate_parquet_scan_tasks(spark: SparkSession, path: str, max_tasks: int) -> int:
    """Estimate the number of non-empty scan tasks for a Parquet file or directory, capped at `max_tasks`."""
    fs, hadoop_path = _resolve(spark, path)
    statuses = fs.listFiles(hadoop_path, True)
    num_tasks = 0
    while num_tasks < max_tasks and statuses.hasNext():
        status = statuses.next()
        if status.getPath().getName().endswith(".parquet"):
            num_splits = -(-status.getLen() // _MIN_SPLIT_BYTES)
            num_tasks += (
                num_splits
                if num_splits <= 1
                else min(num_splits, _count_row_groups(spark, status))
            )
    return min(num_tasks, max_tasks)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if needed and return its fully qualified path, which resolves the same way on every node."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the application exits. The path must not already exist."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _count_row_groups(spark: SparkSession, status) -> int:
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromStatus(
        status, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()
