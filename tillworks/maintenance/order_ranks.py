"""Incrementally update lifetime order ranks from newly loaded lines, without rereading historical lines.

The table stores every paid order. The cutoff is applied at read time, so it can change between runs;
later orders never affect the ranks of earlier ones.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from tillworks.functions.filters import is_before
from tillworks.operators.sizing import broadcast_if_small
from tillworks.operators.skew import HotKeys
from tillworks.plans import history
from tillworks.plans.lines import live_history_lines
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.incremental import IncrementalTable
from tillworks.sources.loads import sync_changed_days
from tillworks.sources.scratch import materialize
from tillworks.sources.sinks import resolve_output_location
from tillworks.sources.warehouse import read_table

ORDER_KEYS = ("kyid", "parent_order_id")
# `previous_time` and `previous_rank` are the order's values before batch number `batch` was applied.
SCHEMA = """kyid string, parent_order_id string, porder_time timestamp_ntz, rnk_in_life bigint,
    previous_time timestamp_ntz, previous_rank bigint, batch int"""


def rank_table(spark: SparkSession, path: str) -> IncrementalTable:
    """Return the incremental rank table, deduplicated to each order's row from its latest batch."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        latest_values = (
            max_by(column, "batch").alias(column)
            for column in df.columns
            if column not in ORDER_KEYS
        )
        return df.groupBy(*ORDER_KEYS).agg(*latest_values)

    return IncrementalTable(spark, path, SCHEMA, get_latest_records)


def rank_changes(
    table: IncrementalTable, order_line: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the orders that a batch of lines inserts, or whose time or rank it changes.

    A late-arriving order can fall between existing orders and shift their ranks.
    """
    incoming = materialize(
        history.shopper_orders(live_history_lines(order_line, settings))
    )
    existing = table.changes()
    hot_keys = HotKeys.find(
        existing.select(*ORDER_KEYS).union(incoming.select(*ORDER_KEYS)), "kyid"
    )
    orders = (
        hot_keys.join(
            existing,
            broadcast_if_small(incoming.select("kyid").distinct()),
            on="kyid",
            how="left_semi",
        )
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy(*ORDER_KEYS)
        .agg(
            F.min("porder_time").alias("porder_time"),
            max_by("porder_time", "batch").alias("previous_time"),
            max_by("rnk_in_life", "batch").alias("previous_rank"),
        )
    )
    ranked = history.rank_orders(orders, hot_keys)
    changed = ranked.filter(
        "NOT (porder_time <=> previous_time AND rnk_in_life <=> previous_rank)"
    )
    return changed.withColumn("batch", lit(len(table.batches())))


def merged_ranks(table: IncrementalTable, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the ranks of orders paid before the cutoff, with the rank before the latest batch and the change type."""
    in_latest_batch = col("batch") == len(table.batches()) - 1
    old_time = when(in_latest_batch, col("previous_time")).otherwise(col("porder_time"))
    old_rank = when(in_latest_batch, col("previous_rank")).otherwise(col("rnk_in_life"))
    was_before_cutoff = old_time < lit(settings.cutoff)
    has_changed = (col("porder_time") != old_time) | (col("rnk_in_life") != old_rank)
    orders = table.read().filter(is_before("porder_time", settings.cutoff))
    return orders.select(
        "kyid",
        "parent_order_id",
        "porder_time",
        "rnk_in_life",
        when(was_before_cutoff, old_rank).alias("previous_rank"),
        when(was_before_cutoff & has_changed, "updated")
        .when(was_before_cutoff, "unchanged")
        .otherwise("inserted")
        .alias("change_type"),
    )


def order_rank_incremental_merge(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Merge lines loaded since the last run into the stored ranks, and report what changed.

    A new table is first backfilled with the lines loaded before the start of this year.
    """
    table = rank_table(spark, resolve_output_location(spark, source, target, "ranks"))
    compute_changes = partial(rank_changes, table, settings=settings)
    sync_changed_days(
        table,
        read_table(spark, source, "order_line"),
        [settings.this_year.days.start],
        compute_changes,
    )
    return merged_ranks(table, settings)
