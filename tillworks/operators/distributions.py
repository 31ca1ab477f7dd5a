"""Exact ranks of numeric values within very large groups, without a single-task sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p, signum

BUCKETS_PER_LOG_UNIT = 1000


def compute_value_ranks(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return the `ties`, `below` and `group_rows` row counts for each distinct (group, value). Expects no nulls.

    Equal values are aggregated before sorting. Distinct values are then sorted within buckets
    0.1% wide, so only the bucket totals, thousands per group, are sorted in a single task.
    """
    numeric_value = col(value_col).cast("double")
    bucket = floor(
        signum(numeric_value) * log1p(F.abs(numeric_value)) * BUCKETS_PER_LOG_UNIT
    )
    value_counts = (
        df.groupBy(group_col, value_col)
        .agg(count("*").alias("ties"))
        .withColumn("_band", bucket)
    )
    group_window = Window.partitionBy(group_col)
    bucket_offsets = (
        value_counts.groupBy(group_col, "_band")
        .agg(F.sum("ties").alias("_rows"))
        .select(
            group_col,
            "_band",
            (F.sum("_rows").over(group_window.orderBy("_band")) - col("_rows")).alias(
                "_below_band"
            ),
            F.sum("_rows").over(group_window).alias("group_rows"),
        )
    )
    offset_in_bucket = F.sum("ties").over(
        Window.partitionBy(group_col, "_band").orderBy(value_col)
    ) - col("ties")
    return value_counts.join(bucket_offsets, [group_col, "_band"]).select(
        group_col,
        value_col,
        "ties",
        (col("_below_band") + offset_in_bucket).alias("below"),
        "group_rows",
    )
