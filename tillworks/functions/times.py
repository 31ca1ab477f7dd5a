"""Arithmetic on the shop's wall-clock timestamps, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, timestamp_seconds


def time_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal; a plain literal would be interpreted in the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_seconds(timestamp: Column) -> Column:
    """Return wall-clock seconds since 1970-01-01, with microsecond precision."""
    return (timestamp - time_literal(datetime(1970, 1, 1))).cast("decimal(18,6)")


def to_utc_instant(timestamp: Column) -> Column:
    """Interpret a wall-clock timestamp as UTC for use in watermarks, which do not support `timestamp_ntz`."""
    return timestamp_seconds(epoch_seconds(timestamp))
