"""Maintain an incremental table of sales per payment date, restating past days for late-arriving lines.

The table stores every day with sales. The cutoff is applied at read time, so it can change between runs.
Each day's sales are broken down by load day, so a load day can be reprocessed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillworks.functions.filters import is_before
from tillworks.functions.measures import sum_sales, total
from tillworks.plans.lines import live_sales_lines
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.incremental import IncrementalTable, epoch_day
from tillworks.sources.loads import sync_changed_days
from tillworks.sources.sinks import resolve_output_location
from tillworks.sources.warehouse import read_table

DAY = "payment_confirm_date"
# Each row is the delta that batch number `batch` applied to one payment date and load day.
SCHEMA = f"{DAY} date, load_day int, sales decimal(28,2), lines bigint, batch int"


def sales_table(spark: SparkSession, path: str) -> IncrementalTable:
    return IncrementalTable(spark, path, SCHEMA)


def restatements(
    table: IncrementalTable, order_line: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the non-zero deltas between the stored table and `order_line`, which must contain complete load days."""
    lines = live_sales_lines(order_line, settings).withColumn(
        "load_day", epoch_day("load_time")
    )
    incoming_totals = lines.groupBy(DAY, "load_day").agg(
        sum_sales().alias("sales"), count("*").alias("lines")
    )
    negated_totals = table.read().select(
        DAY, "load_day", -col("sales"), -col("lines"), lit(False)
    )
    return (
        incoming_totals.withColumn("offered", lit(True))
        .union(negated_totals)
        .withColumn("offered", F.max("offered").over(Window.partitionBy("load_day")))
        .filter("offered")
        .groupBy(DAY, "load_day")
        .agg(
            sum_sales("sales").alias("sales"),
            total("lines").alias("lines"),
            lit(len(table.batches())).alias("batch"),
        )
        .filter("lines != 0 OR sales != 0")
    )


def restated_sales(table: IncrementalTable, settings: Settings = DEFAULTS) -> DataFrame:
    """Return daily sales before the cutoff, with each day's total before the latest batch and how that batch changed it."""
    in_latest_batch = col("batch") == len(table.batches()) - 1
    existed_before = total("lines", ~in_latest_batch) > 0
    by_day = table.read().filter(is_before(DAY, settings.cutoff)).groupBy(DAY)
    return by_day.agg(
        when(existed_before, sum_sales("sales", ~in_latest_batch)).alias(
            "previous_sales"
        ),
        sum_sales("sales").alias("total_sales"),
        total("lines", in_latest_batch).alias("added_lines"),
        when(~existed_before, "new")
        .when(F.max(in_latest_batch), "restated")
        .otherwise("unchanged")
        .alias("change_type"),
    )


def daily_sales_restatement(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Merge lines loaded since the last run into the stored daily sales, and report which days were restated.

    A new table is first backfilled with the lines loaded before the start of this year.
    """
    table = sales_table(
        spark, resolve_output_location(spark, source, target, "daily-sales")
    )
    compute_changes = partial(restatements, table, settings=settings)
    sync_changed_days(
        table,
        read_table(spark, source, "order_line"),
        [settings.this_year.days.start],
        compute_changes,
    )
    return restated_sales(table, settings)
