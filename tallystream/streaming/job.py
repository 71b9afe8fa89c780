"""Base class and shared helpers for streaming jobs: query execution and deduplication."""

import json
import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from tallystream.filesystem import list_names, write_if_absent
from tallystream.sinks.table import Table, TableSpec

logger = logging.getLogger(__name__)

_SIMULATED_STOP_MESSAGE = "Rehearsed stop before Spark's commit"
_MAX_LISTED_VALUES = 1000


class CatchUpTimeoutError(RuntimeError):
    """Raised when a catch-up run reaches its time limit before processing all available records."""


@dataclass(frozen=True)
class Schedule:
    """Trigger interval and time limit for a streaming job.

    Without `interval_s`, the job processes all available data and stops. `run_limit_s` caps the run
    time; an interrupted micro-batch is replayed on the next run. A catch-up run that reaches the
    limit raises `CatchUpTimeoutError`.
    """

    interval_s: float | None = None
    run_limit_s: float | None = None


CATCH_UP = Schedule()
LIVE = Schedule(interval_s=60, run_limit_s=3600)


def run_query(
    writer: DataStreamWriter, checkpoint_path: str, schedule: Schedule
) -> None:
    """Start a streaming query and await termination, propagating any query failure."""
    if schedule.interval_s is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{round(schedule.interval_s * 1000)} milliseconds"
        )
    query = writer.option("checkpointLocation", checkpoint_path).start()
    try:
        has_terminated = query.awaitTermination(schedule.run_limit_s)
    finally:
        query.stop()
    if (
        schedule.interval_s is None
        and schedule.run_limit_s is not None
        and not has_terminated
    ):
        raise CatchUpTimeoutError(
            f"Not caught up after {schedule.run_limit_s} s; run the job again to carry on."
        )


def validate_checkpoint_options(
    spark: SparkSession, checkpoint_path: str, **options: str | int | bool | None
) -> None:
    """Save a job's options next to its checkpoint on the first run, and raise if a later run changes them."""
    saved_options = json.loads(
        write_if_absent(spark, f"{checkpoint_path}_options.json", json.dumps(options))
    )
    if saved_options != options:
        raise ValueError(
            f"{checkpoint_path} was begun with {saved_options}, not {options}; use a new output folder."
        )


class StreamJob(ABC):
    """Base class for jobs that apply each micro-batch to tables in an output directory.

    The checkpoint is stored in the same directory, so it is retained, moved or deleted with the tables,
    and a new job instance resumes where the previous one stopped. After a failure, Spark replays the
    micro-batch with the same idempotency token and the tables skip writes that are already committed.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str, name: str):
        self.spark = spark
        self.checkpoint = f"{output.rstrip('/')}/{name}_checkpoint"
        self._output = output
        self._tables: list[Table] = []
        self._stops_early = False

    def keep(self, spec: TableSpec) -> Table:
        """Open a table in the output directory and register it as an output of this job."""
        self._tables.append(spec.at(self.spark, self._output))
        return self._tables[-1]

    def tied_to(self, **options: str | int | bool | None) -> Self:
        """Pin the options that affect the job's results, such as its topic, so later runs cannot change them."""
        validate_checkpoint_options(self.spark, self.checkpoint, **options)
        return self

    def prepare(self, records_df: DataFrame) -> DataFrame:
        """Transform the stream. Only filters and projections applied here are pushed down to the source."""
        return records_df

    @abstractmethod
    def apply(self, micro_batch_df: DataFrame, token: str) -> None:
        """Write one micro-batch's results, passing the idempotency `token` to every write that must not be repeated."""

    def has_deliveries(self) -> bool:
        """Return whether any micro-batch has written to the job's output tables."""
        return any(table.exists() for table in self._tables)

    def run(self, records_df: DataFrame, schedule: Schedule = CATCH_UP) -> Self:
        """Consume a stream of `topic_records`, and return the job so that its tables can be read."""
        if not list_names(self.spark, self.checkpoint) and self.has_deliveries():
            # Micro-batch IDs would restart at 0, so new writes would be skipped as already committed.
            raise RuntimeError(
                f"{self.checkpoint} is missing but the job's tables are not; use a new output folder."
            )
        writer = (
            self.prepare(records_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._deliver)
        )
        with ExitStack() as stack:
            for table in self._tables:
                stack.enter_context(table.as_only_writer())
            run_query(writer, self.checkpoint, schedule)
        return self

    def rehearse_stop(self, records_df: DataFrame) -> None:
        """Write one micro-batch and simulate a crash before Spark commits it, to verify that replay is idempotent."""
        self._stops_early = True
        try:
            self.run(records_df)
        except StreamingQueryException as error:
            if _SIMULATED_STOP_MESSAGE not in str(error):
                raise
        finally:
            self._stops_early = False

    def _deliver(self, micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        start_time = time.monotonic()
        self.apply(micro_batch_df, f"delivery-{micro_batch_id}")
        if self._stops_early:
            raise RuntimeError(_SIMULATED_STOP_MESSAGE)
        logger.info(
            "%s applied delivery %d in %.1f s.",
            type(self).__name__,
            micro_batch_id,
            time.monotonic() - start_time,
        )


def deduplicate_against_seen(
    micro_batch_df: DataFrame,
    seen_tables: Sequence[Table],
    keys: list[str],
    build_scan_filter: Callable[[DataFrame], Column],
) -> DataFrame:
    """Deduplicate a micro-batch on `keys` and drop rows whose keys already exist in `seen_tables`.

    `build_scan_filter` must return a predicate that matches every duplicate of an incoming row. The scan
    prunes all other stored rows, so old keys never need to expire. Unlike a streaming `dropDuplicates`,
    this also combines duplicates map-side, before the shuffle.
    """
    new_df = micro_batch_df.dropDuplicates(keys)
    seen_tables = [table for table in seen_tables if table.exists()]
    if not seen_tables:
        return new_df
    scan_filter = build_scan_filter(micro_batch_df)
    for table in seen_tables:
        new_df = new_df.join(table.read(scan_filter).select(*keys), keys, "anti")
    return new_df


def in_span_of(rows: DataFrame, stamp: str) -> Column:
    """Build a BETWEEN predicate from the min and max of the timestamp column `stamp`, which must be non-null."""
    bounds = rows.agg(unix_micros(F.min(stamp)), unix_micros(F.max(stamp))).first()
    return col(stamp).between(
        *(timestamp_micros(lit(micros).cast("bigint")) for micros in bounds)
    )


def among_values_of(rows: DataFrame, column: str) -> Column:
    """Build an IN predicate from a non-null column's distinct values, or match all rows if there are too many."""
    values = [
        value
        for (value,) in rows.select(column).distinct().take(_MAX_LISTED_VALUES + 1)
    ]
    return col(column).isin(values) if len(values) <= _MAX_LISTED_VALUES else lit(True)
