"""Reconcile reported figures against the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tillworks.functions.filters import (
    SOURCE_GIFT_FLAG,
    build_member_filters,
    build_sale_filters,
)
from tillworks.functions.measures import sum_sales
from tillworks.plans.video import B2B_FEED, MAIN_FEED, payments
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.warehouse import read_table, read_tables


def sales_filter_waterfall(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group raw order lines by the first member sales filter they fail, or 'kept' if they pass all.

    `passes_is_gwp` splits each outcome by the source gift flag, to show where it disagrees with the price-based one.
    """
    filters = build_sale_filters(settings, settings.cutoff) | build_member_filters()
    outcome = coalesce(
        *(
            when(~condition.eqNullSafe(True), name)
            for name, condition in filters.items()
        ),
        lit("kept"),
    )
    return (
        read_table(spark, source, "order_line")
        .groupBy(
            outcome.alias("outcome"),
            col(SOURCE_GIFT_FLAG).eqNullSafe("N").alias("passes_is_gwp"),
        )
        .agg(count("*").alias("line_count"), sum_sales().alias("total_amount"))
    )


def video_source_reconciliation(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile bookings with payments per video-shop order: missing on either side, date mismatch, or matched."""
    tables = read_tables(spark, source, "dy_line", "order_line", "order_line_b2b")
    bookings_df = tables.dy_line.select("parent_order_id", "date_id")
    combined_df = bookings_df.unionByName(
        payments(tables, settings, paid_before=None), allowMissingColumns=True
    )
    orders_df = combined_df.groupBy("parent_order_id").agg(
        count_if(col("feed").isNull()).alias("booked_lines"),
        count_if(col("feed") == MAIN_FEED).alias("main_lines"),
        count_if(col("feed") == B2B_FEED).alias("b2b_lines"),
        F.min("date_id").alias("booked_date"),
        F.min("payment_confirm_time").cast("date").alias("paid_date"),
    )
    status = (
        when(col("booked_lines") == 0, "not_booked")
        .when(col("paid_date").isNull(), "no_payment")
        .when(col("paid_date") == col("booked_date"), "matched")
        .otherwise("date_differs")
    )
    return orders_df.withColumn("status", status)
