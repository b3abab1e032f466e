"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return F.call_function(
        "div", timestamp - F.expr(_EPOCH), F.expr("INTERVAL 1 MICROSECOND")
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the start of the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))
