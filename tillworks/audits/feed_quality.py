"""Data quality audits for input issues that silently affect the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, greatest, lit, trim, when, year

from tillworks.functions.identifiers import strip_commas
from tillworks.functions.measures import safe_divide, sum_sales, total
from tillworks.operators import lookups
from tillworks.operators.skew import skew_join
from tillworks.plans.lines import sales_lines
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.warehouse import read_table, read_tables

# Inclusive lower bound of each delay bucket, in days from payment to warehouse load.
DELAY_BUCKET_BOUNDS = (0, 1, 2, 4, 8, 31, 91, 366)


def calendar_gap_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find sales dates missing from the retail calendar. Sales on these dates are excluded from the reports."""
    tables = read_tables(spark, source, "order_line", "retail_calendar")
    lines_by_day = sales_lines(tables.order_line, settings).groupBy(
        "payment_confirm_date"
    )
    daily_totals = lines_by_day.agg(
        count("*").alias("line_count"), sum_sales().alias("unreported_sales")
    )
    return lookups.with_retail_period(
        daily_totals, tables.retail_calendar, how="left_anti"
    )


def resent_line_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of reported sales from duplicate lines resent by the source, per retail month."""
    tables = read_tables(spark, source, "order_line", "retail_calendar")
    lines = sales_lines(tables.order_line, settings).drop("load_time")
    copy_count = col("copies")
    amount = col("order_rrp_amount")
    return (
        lookups.on_calendar_days(
            lines.groupBy(lines.columns).agg(count("*").alias("copies")),
            tables.retail_calendar,
        )
        .groupBy("trans_year", "trans_month")
        .agg(
            total(copy_count).alias("line_count"),
            total(copy_count - 1).alias("resent_lines"),
            sum_sales(copy_count * amount).alias("total_sales"),
            sum_sales((copy_count - 1) * amount).alias("resent_sales"),
        )
        .withColumn("resent_share", safe_divide("resent_sales", "total_sales"))
    )


def late_arrival_profile(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bucket sales by ingestion delay in days, to show how long to wait before reporting a period.

    `arrived_share` is the cumulative share of a year's sales loaded by the end of each delay bucket.
    """
    delay_days = datediff(col("load_time").cast("date"), "payment_confirm_date")
    delay_bucket = greatest(
        lit(0), *(when(delay_days >= bound, bound) for bound in DELAY_BUCKET_BOUNDS)
    )
    year_window = Window.partitionBy("payment_year")
    cumulative_sales = F.sum("total_sales").over(year_window.orderBy("delay_from_days"))
    return (
        sales_lines(read_table(spark, source, "order_line"), settings)
        .groupBy(
            year("payment_confirm_date").alias("payment_year"),
            delay_bucket.alias("delay_from_days"),
        )
        .agg(count("*").alias("line_count"), sum_sales().alias("total_sales"))
        .withColumn(
            "arrived_share",
            safe_divide(cumulative_sales, F.sum("total_sales").over(year_window)),
        )
    )


def scalper_list_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return unmatched order IDs from the manually maintained scalper list, with the likely cause.

    These entries match no order, so they do not flag any account.
    """
    tables = read_tables(spark, source, "order_line", "scalper_order")
    order_id = col("platform_order_id")
    list_entries = (
        tables.scalper_order.groupBy("tmall_order_id")
        .agg(count("*").alias("cell_count"))
        .withColumn("platform_order_id", strip_commas(col("tmall_order_id")))
    )
    matched_ids = skew_join(
        tables.order_line.select(order_id),
        list_entries,
        on="platform_order_id",
        how="left_semi",
    ).distinct()
    mismatch_reason = (
        when(order_id.isNull() | (trim(order_id) == ""), "blank")
        .when(order_id != trim(order_id), "padded")
        .when(order_id.rlike(r"[0-9][Ee]\+?[0-9]"), "exponent_form")
        .when(order_id.rlike("[0-9]{6}[^0-9]+[0-9]{6}"), "several_ids")
        .otherwise("unknown_order")
    )
    unmatched_entries = list_entries.join(matched_ids, "platform_order_id", "left_anti")
    return unmatched_entries.select(
        "tmall_order_id", mismatch_reason.alias("problem"), "cell_count"
    )
