"""Sessionize events by key, without sorting a hot key's events in a single task."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, lit, when

from tillworks.functions.times import epoch_seconds


def with_session_start(
    events: DataFrame, key_col: str, time_col: str, max_gap: timedelta
) -> DataFrame:
    """Add `session_start` to each event.

    A session ends when the gap to the next event exceeds `max_gap`. Events within a time bucket
    of that length always share a session, so only buckets are sorted. The number of buckets per
    key is bounded by the time range rather than the event count.
    """
    events = events.withColumn(
        "_slot", floor(epoch_seconds(col(time_col)) / int(max_gap.total_seconds()))
    )
    window = Window.partitionBy(key_col).orderBy("_slot")
    is_same_session = col("_first") <= lag("_last").over(window) + lit(max_gap)
    buckets = (
        events.groupBy(key_col, "_slot")
        .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
        .withColumn("_opens", when(is_same_session, None).otherwise(col("_first")))
        .withColumn("session_start", F.max("_opens").over(window))
    )
    return events.join(
        buckets.select(key_col, "_slot", "session_start"), [key_col, "_slot"]
    ).drop("_slot")
