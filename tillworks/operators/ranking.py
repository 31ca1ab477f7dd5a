"""Assign row numbers within each group, without sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lead,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tillworks.operators.skew import HotKeys
from tillworks.sources.scratch import materialize


def with_row_number(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    output_col: str,
    hot_keys: HotKeys,
    look_ahead: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per `group_col` as `output_col`, ascending by `order_cols` with nulls last.

    `group_col` must not be null, and `order_cols` must uniquely identify rows within a group. For each
    column in `look_ahead`, also add `next_<column>` with its value from the group's next row.
    """
    sort_exprs = [col(column).asc_nulls_last() for column in order_cols]
    if group_col not in hot_keys.pieces:
        return _row_number_by_window(df, group_col, sort_exprs, output_col, look_ahead)
    regular_df, hot_df = hot_keys.split(materialize(df), group_col)
    hot_df = _row_number_across_partitions(hot_df, group_col, sort_exprs, output_col)
    if look_ahead:
        next_rows = hot_df.select(
            group_col,
            (col(output_col) - 1).alias(output_col),
            *(col(column).alias(f"next_{column}") for column in look_ahead),
        )
        hot_df = hot_df.join(next_rows, [group_col, output_col], "left")
    return _row_number_by_window(
        regular_df, group_col, sort_exprs, output_col, look_ahead
    ).unionByName(hot_df)


def _row_number_by_window(
    df: DataFrame,
    group_col: str,
    sort_exprs: list[Column],
    output_col: str,
    look_ahead: Sequence[str],
) -> DataFrame:
    """Number rows with a window function, for groups known to fit in a single task."""
    window = Window.partitionBy(group_col).orderBy(*sort_exprs)
    return df.select(
        "*",
        row_number().over(window).cast("bigint").alias(output_col),
        *(lead(column).over(window).alias(f"next_{column}") for column in look_ahead),
    )


def _row_number_across_partitions(
    df: DataFrame, group_col: str, sort_exprs: list[Column], output_col: str
) -> DataFrame:
    """Number a few large groups by range partitioning them and adding a partition offset to each row's position."""
    # Range bounds are resampled on every evaluation, so materialize to keep the partitions stable.
    partitioned = materialize(
        df.repartitionByRange(group_col, *sort_exprs)
        .sortWithinPartitions(group_col, *sort_exprs)
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    offset_window = Window.partitionBy(group_col).orderBy("_slice")
    rows_before = F.sum("_rows").over(offset_window) - col("_rows")
    # Sorted groups span contiguous partitions, so there are fewer offsets than groups plus partitions.
    offsets = (
        partitioned.groupBy(group_col, "_slice")
        .agg(count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(group_col, "_slice", (rows_before - col("_first") + 1).alias("_shift"))
    )
    return partitioned.join(broadcast(offsets), [group_col, "_slice"]).select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )
