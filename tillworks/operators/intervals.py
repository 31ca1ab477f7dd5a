"""Resolve overlapping date ranges with a sweep line over their endpoints instead of pairwise comparison.

Dates are converted to epoch days, so open-ended ranges such as 'until 9999-12-31' need no special handling.
Each key has at most one endpoint per day, regardless of how many ranges it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lead, lit, struct, unix_date


def _compute_depth_changes(ranges: DataFrame, key_col: str) -> DataFrame:
    """Return the net `change` and resulting overlap `depth` for each `day` that starts or directly follows a range."""
    start_day = unix_date("start_date")
    end_day = unix_date("end_date")
    start_event = struct(start_day.alias("day"), lit(1).alias("change"))
    end_event = struct((end_day + 1).alias("day"), lit(-1).alias("change"))
    events = ranges.filter(start_day <= end_day).select(
        key_col, inline(array(start_event, end_event))
    )
    changes = events.groupBy(key_col, "day").agg(F.sum("change").alias("change"))
    return changes.withColumn(
        "depth", F.sum("change").over(Window.partitionBy(key_col).orderBy("day"))
    )


def _build_segments(changes: DataFrame, key_col: str) -> DataFrame:
    last_day = lead("day").over(Window.partitionBy(key_col).orderBy("day")) - 1
    segments = changes.select(
        key_col, col("day").alias("first_day"), last_day.alias("last_day"), "depth"
    )
    return segments.filter(col("depth") > 0)


def compute_coverage(ranges: DataFrame, key_col: str) -> DataFrame:
    """Split `start_date`..`end_date` ranges into disjoint (first_day, last_day) segments with their overlap `depth`.

    Both bounds are inclusive. Reversed ranges and ranges with a null bound are ignored.
    """
    return _build_segments(_compute_depth_changes(ranges, key_col), key_col)


def merge_ranges(ranges: DataFrame, key_col: str) -> DataFrame:
    """Merge overlapping and adjacent ranges into maximal (first_day, last_day) intervals."""
    is_boundary = (col("depth") == 0) | (col("depth") == col("change"))
    return _build_segments(
        _compute_depth_changes(ranges, key_col).filter(is_boundary), key_col
    ).drop("depth")
