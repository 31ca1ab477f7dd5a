"""Hot key detection and salted joins for skewed data.

One wholesale account can have a third of all order lines. Adaptive query execution (AQE) cannot
split that partition when the other side of the join is an aggregate on the same key, or when a
second join reuses the partitioning. Both are common here, so hot keys are salted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tillworks.operators.sizing import input_bytes
from tillworks.session import SHUFFLE_PARTITIONS_KEY

ROWS_PER_SALT_KEY = "spark.tillworks.pieceRows"
DEFAULT_ROWS_PER_SALT = 50_000
PARTITION_ROWS_KEY = "spark.tillworks.partitionRows"
DEFAULT_PARTITION_ROWS = 250_000
# Input smaller than this many bytes times the rows per salt takes only seconds, even in a single task.
SMALL_INPUT_BYTES_PER_ROW = 256
SAMPLES_PER_SALT = 32
SALTS_PER_PARTITION = 4
MAX_SALTS = 65_536
# These distinguish a key's order lines, and line-level jobs already read them. Other rows are salted by all columns.
LINE_COLUMNS = ("parent_order_id", "sku_id", "kyid", "payment_confirm_time")


def _get_rows_per_salt(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_SALT_KEY, str(DEFAULT_ROWS_PER_SALT)))


def _is_small_input(df: DataFrame) -> bool:
    """Return whether the input to `df` is small enough that no key can overload a task."""
    return (
        input_bytes(df)
        <= _get_rows_per_salt(df.sparkSession) * SMALL_INPUT_BYTES_PER_ROW
    )


def _partitions_for(spark: SparkSession, row_count: float) -> int:
    rows_per_partition = int(
        spark.conf.get(PARTITION_ROWS_KEY, str(DEFAULT_PARTITION_ROWS))
    )
    return max(
        math.ceil(row_count / rows_per_partition), spark.sparkContext.defaultParallelism
    )


def _get_salt_columns(df: DataFrame) -> tuple[str, ...]:
    has_line_keys = {"parent_order_id", "sku_id"} <= set(df.columns)
    return tuple(
        column for column in df.columns if column in LINE_COLUMNS or not has_line_keys
    )


@dataclass(frozen=True)
class HotKeys:
    """Skew statistics for a DataFrame. `pieces` maps each skewed column to its hot keys and their salt counts.

    The statistics come from a sample and affect only load balancing, never a job's result.
    `varied` lists the columns whose sampled hot keys were well distributed by a hash of `salt_columns`.
    `partitions` is the number of bounded-size partitions needed, or 0 if the input was too small to sample.
    """

    pieces: dict[str, DataFrame]
    salt_columns: tuple[str, ...] = ()
    varied: tuple[str, ...] = ()
    partitions: int = 0

    @classmethod
    def find(cls, df: DataFrame, *columns: str) -> HotKeys:
        """Detect hot keys in several columns with a single scan of `df`.

        A key is hot if it needs more than one salt bucket, and a bucket holds at least 1/MAX_SALTS
        of the rows. This bounds the number of hot keys, so they are safe to broadcast.
        """
        if _is_small_input(df):
            return cls({})
        spark = df.sparkSession
        fraction = min(1.0, SAMPLES_PER_SALT / _get_rows_per_salt(spark))
        salt_limit = min(
            MAX_SALTS, SALTS_PER_PARTITION * int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
        )
        salt_columns = _get_salt_columns(df)
        sample = (
            df.sample(fraction, seed=0)
            .select(*columns, xxhash64(*salt_columns).alias("_row"))
            .persist()
        )
        try:
            sample_count = sample.count()
            sampled_rows_per_salt = max(
                fraction * _get_rows_per_salt(spark), sample_count / salt_limit
            )
            hot_keys_by_column, well_distributed_cols = {}, []
            for column in columns:
                hash_counts_by_key = (
                    sample.groupBy(column, "_row")
                    .agg(count("*").alias("_copies"))
                    .groupBy(column)
                )
                num_salts = (
                    ceil(F.sum("_copies") / sampled_rows_per_salt)
                    .cast("int")
                    .alias("_pieces")
                )
                hot_keys = hash_counts_by_key.agg(
                    num_salts, F.max("_copies").alias("_copies")
                ).filter(col("_pieces") > 1)
                arrow_table = hot_keys.toArrow()
                if arrow_table.num_rows:
                    hot_keys_by_column[column] = broadcast(
                        spark.createDataFrame(arrow_table, hot_keys.schema).drop(
                            "_copies"
                        )
                    )
                    well_distributed_cols += [column] * (
                        max(arrow_table["_copies"].to_pylist()) <= sampled_rows_per_salt
                    )
            return cls(
                hot_keys_by_column,
                salt_columns,
                tuple(well_distributed_cols),
                _partitions_for(spark, sample_count / fraction),
            )
        finally:
            sample.unpersist()

    def split(self, df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
        """Split `df` on `column` into (rows with regular keys, rows with hot keys)."""
        hot_keys = self.pieces[column].select(col(column).alias("_hot"))
        is_hot = col(column).eqNullSafe(col("_hot"))
        return df.join(hot_keys, is_hot, "left_anti"), df.join(
            hot_keys, is_hot, "left_semi"
        )

    def cluster(self, df: DataFrame, column: str) -> DataFrame:
        """Repartition by `column`, so that a finer-grained aggregation and a join on it share one shuffle.

        If the column has hot keys, return `df` unchanged so that it is aggregated map-side before any shuffle.
        """
        return df if column in self.pieces else df.repartition(column)

    def bounded_clusters(
        self, df: DataFrame, column: str, at_least: int = 0
    ) -> list[DataFrame]:
        """Repartition like `cluster`, for chained aggregations whose hash tables share one task's memory.

        The partition count grows with the input to bound partition size, and AQE does not coalesce the partitions.
        Any rows with hot keys are returned as a second DataFrame, to be aggregated map-side before any shuffle.
        """
        regular_df, *hot_dfs = (
            self.split(df, column) if column in self.pieces else (df,)
        )
        num_partitions = max(self.partitions, at_least)
        return [
            (
                regular_df.repartition(num_partitions, column)
                if num_partitions
                else regular_df.repartition(column)
            ),
            *hot_dfs,
        ]

    def salted(self, df: DataFrame, column: str) -> DataFrame:
        """Add `_salt`, which distributes each hot key's rows across its salt buckets.

        The salt is a hash of the row, so it is independent of file layout, is deterministic across task
        retries, and allows predicate pushdown. The input partition ID is included only when rows may be
        exact duplicates; this separates them but blocks pushdown.
        """
        if column in self.varied and set(self.salt_columns) <= set(df.columns):
            row_hash = xxhash64(*self.salt_columns)
        else:
            row_hash = xxhash64(spark_partition_id(), *_get_salt_columns(df))
        salt = pmod(row_hash, col("_pieces")).cast("int")
        return self._with_pieces(df, column).withColumn("_salt", salt).drop("_pieces")

    def copied(self, lookup: DataFrame, column: str) -> DataFrame:
        """Replicate each lookup row once for every possible `_salt` of its key."""
        all_salts = explode(sequence(lit(0), col("_pieces") - 1))
        return (
            self._with_pieces(lookup.dropna(subset=column), column)
            .withColumn("_salt", all_salts)
            .drop("_pieces")
        )

    def join(
        self, df: DataFrame, *lookups: DataFrame, on: str, how: str = "left"
    ) -> DataFrame:
        """Join each lookup to `df`, salting hot keys and shuffling `df` only once.

        `how` may be left, inner, left_semi or left_anti.
        """
        join_keys = [on]
        if on in self.pieces:
            df, lookups, join_keys = (
                self.salted(df, on),
                [self.copied(lookup, on) for lookup in lookups],
                [on, "_salt"],
            )
        for lookup in lookups:
            df = df.join(lookup, join_keys, how)
        return df.drop("_salt")

    def _with_pieces(self, df: DataFrame, column: str) -> DataFrame:
        hot_keys = self.pieces[column].withColumnRenamed(column, "_hot")
        joined = df.join(hot_keys, col(column).eqNullSafe(col("_hot")), "left")
        return joined.drop("_hot").fillna({"_pieces": 1})


# For data already aggregated to a bounded number of rows per key.
NO_HOT_KEYS = HotKeys({})


def skew_join(
    df: DataFrame, *lookups: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Detect hot keys and salt them in the join. `df` is read twice, so it should be a plain scan or materialized."""
    return HotKeys.find(df, on).join(df, *lookups, on=on, how=how)
