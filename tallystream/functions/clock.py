"""Epoch-aligned intervals, computed with integer arithmetic so results are independent of time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, unix_millis

MINUTE_MS = 60_000
BATCH_INTERVAL_MS = MINUTE_MS


def floor_to(value: Column, step: int) -> Column:
    """Round `value` down to a multiple of `step`. Negative values round toward negative infinity."""
    return value - pmod(value, lit(step))


def interval_start_ms(timestamp: Column, interval_ms: int) -> Column:
    """Return the start of the interval containing `timestamp`, in epoch milliseconds."""
    return floor_to(unix_millis(timestamp), interval_ms)


def batch_time_ms(arrived_at: Column) -> Column:
    """Return a record's batch time: the first minute boundary strictly after its arrival."""
    return interval_start_ms(arrived_at, BATCH_INTERVAL_MS) + BATCH_INTERVAL_MS
