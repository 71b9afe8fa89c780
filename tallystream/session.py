"""Spark session setup and library-specific configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.tallystream.broadcastBytes"
ROWS_PER_KEY = "spark.tallystream.rowsPerKey"
PORTION_BYTES = "spark.tallystream.portionBytes"

_DEFAULT_LIMITS = {
    BROADCAST_BYTES: 64 * 1024 * 1024,
    ROWS_PER_KEY: 500_000,
    PORTION_BYTES: 16 * 1024 * 1024,
}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs milliseconds per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark(
    app_name: str = "tallystream", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with the library's defaults overridden by `conf`."""
    spark_conf = SparkConf().setAll(list({**_SESSION_DEFAULTS, **(conf or {})}.items()))
    return SparkSession.builder.appName(app_name).config(conf=spark_conf).getOrCreate()


def limit(spark: SparkSession, key: str) -> int:
    """Return the session's value for `BROADCAST_BYTES`, `ROWS_PER_KEY` or `PORTION_BYTES`."""
    return int(spark.conf.get(key, str(_DEFAULT_LIMITS[key])))


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings within a block and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
