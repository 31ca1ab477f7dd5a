"""The video shop member table: current-year member order lines, with marketplace-style labels.

Booked lines have a date but no timestamp, so lifetime order ranks use payment times from the two
order feeds. Orders missing from both feeds rank after the member's orders with a payment time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from tillworks.functions import labels
from tillworks.functions.filters import is_video_payment, is_in_ranges
from tillworks.operators import lookups
from tillworks.operators.skew import HotKeys
from tillworks.plans import history
from tillworks.plans.lines import video_member_lines
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.sinks import resolve_output_location, overwrite_table
from tillworks.sources.warehouse import Tables, read_tables

SOURCES = (
    "dy_line",
    "order_line",
    "order_line_b2b",
    "product",
    "retail_calendar",
    "sku_list",
)
COLUMNS = (
    "kyid",
    "payment_confirm_date",
    "trans_year",
    "trans_month",
    "parent_order_id",
    "rnk_in_life",
    "piece_cnt",
    "order_rrp_amount",
    "sku_id",
    "cn_line",
    "sku_name",
    "adult_sku_flag",
    "focus_sku_flag",
    "rsp",
    "rsp_tier",
    "trans_period_ytd",
    "belong_date_ext",
    "reg_year",
    "reg_month",
    "life_stage_fy",
    "life_stage_ytd",
    "novelty_flag_2024_ytd",
)
MAIN_FEED, B2B_FEED = "main", "b2b"


def payments(tables: Tables, settings: Settings, paid_before: date | None) -> DataFrame:
    """Return (parent_order_id, payment_confirm_time, feed) for each video shop payment row in either feed."""

    def select_payments(df: DataFrame, feed: str) -> DataFrame:
        payments_df = df.filter(is_video_payment(settings, paid_before))
        return payments_df.select(
            "parent_order_id", "payment_confirm_time", lit(feed).alias("feed")
        )

    return select_payments(tables.order_line, MAIN_FEED).unionByName(
        select_payments(tables.order_line_b2b, B2B_FEED)
    )


def first_payments(tables: Tables, settings: Settings) -> DataFrame:
    """Return the earliest payment time across both feeds for each order paid before the run date."""
    payments_df = payments(tables, settings, settings.run_date)
    return payments_df.groupBy("parent_order_id").agg(
        F.min("payment_confirm_time").alias("payment_confirm_time")
    )


def order_ranks(tables: Tables, settings: Settings, hot_keys: HotKeys) -> DataFrame:
    """Return (kyid, parent_order_id, porder_time, rnk_in_life), ranked over all history before the cutoff."""
    orders = (
        video_member_lines(tables.dy_line, settings)
        .select("kyid", "parent_order_id")
        .distinct()
    )
    payment_times = first_payments(tables, settings).withColumnRenamed(
        "payment_confirm_time", "porder_time"
    )
    return history.rank_orders(
        hot_keys.join(orders, payment_times, on="parent_order_id"), hot_keys
    )


def this_years_lines(dy_line: DataFrame, settings: Settings) -> DataFrame:
    lines = video_member_lines(dy_line, settings)
    return lines.filter(
        F.col("payment_confirm_date") >= lit(settings.this_year.days.start)
    )


def with_life_stages(
    lines: DataFrame, tables: Tables, settings: Settings, hot_keys: HotKeys
) -> DataFrame:
    """Add retail periods and both lifecycle stage columns, using the registration date on each line."""
    calendar = tables.retail_calendar
    cohorts = history.years_per_shopper(
        video_member_lines(tables.dy_line, settings), calendar
    )
    lines = lookups.with_retail_period(
        hot_keys.join(lines, cohorts, on="kyid"), calendar
    )
    lines = lookups.with_retail_period(lines, calendar, "belong_date_ext", "reg")
    return lines.withColumns(labels.life_stages(F.col("shopping_years"))).drop(
        "shopping_years"
    )


def with_product_labels(
    lines: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Add product attributes, SKU list flags, price tier and the new-product flag. Launch dates are per store."""
    launch_cols = {
        settings.brand_store: "douyin_brand_launch_date",
        settings.family_store: "douyin_family_launch_date",
    }
    launch_date = coalesce(
        *(
            when(F.col("eff_shopid") == store, F.col(col))
            for store, col in launch_cols.items()
        )
    )
    lines = lookups.with_product(
        lines, tables.product, "cn_line", "sku_name", "rsp", *launch_cols.values()
    )
    return lookups.with_list_flags(lines, tables.sku_list).withColumns(
        {
            "rsp_tier": labels.price_tier(
                F.col("rsp"), F.col("adult_sku_flag") == "y", settings
            ),
            "novelty_flag_2024_ytd": labels.to_yes_no_flag(
                is_in_ranges(launch_date, settings.launch_window)
            ),
        }
    )


def member_table(tables: Tables, settings: Settings) -> DataFrame:
    """Return `COLUMNS` for current-year member lines, with one row per line and combination of lookup matches."""
    hot_keys = HotKeys.find(
        video_member_lines(tables.dy_line, settings), "kyid", "parent_order_id"
    )
    lines = with_life_stages(
        this_years_lines(tables.dy_line, settings), tables, settings, hot_keys
    )
    # The order ID is the only join key, so lines of an order shared by two members fan out to both ranks.
    ranks = order_ranks(tables, settings, hot_keys).select(
        "parent_order_id", "rnk_in_life"
    )
    lines = with_product_labels(
        hot_keys.join(lines, ranks, on="parent_order_id"), tables, settings
    )
    period = labels.year_to_date_period(
        F.col("payment_confirm_date"), F.col("trans_year"), [settings.this_year]
    )
    return lines.withColumn("trans_period_ytd", period).select(*COLUMNS)


def video_member_table_build(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the video shop member table, overwrite `target` and return the written table."""
    members_df = member_table(read_tables(spark, source, *SOURCES), settings)
    return overwrite_table(
        members_df, resolve_output_location(spark, source, target, "video-members")
    )


def video_shopper_years(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the retail years in which each video shop member purchased, which define the 'retained' cohort."""
    tables = read_tables(spark, source, "dy_line", "retail_calendar")
    purchase_years = history.shopper_years(
        video_member_lines(tables.dy_line, settings), tables.retail_calendar
    )
    return purchase_years.withColumnRenamed("kyid", "eff_member_detail_id")


def video_order_payment_time(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each video shop order's earliest payment time across the two order feeds."""
    return first_payments(
        read_tables(spark, source, "order_line", "order_line_b2b"), settings
    )


def video_order_rank(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each video shop member's orders by ascending payment time, nulls last."""
    tables = read_tables(spark, source, "dy_line", "order_line", "order_line_b2b")
    hot_keys = HotKeys.find(
        video_member_lines(tables.dy_line, settings), "kyid", "parent_order_id"
    )
    return order_ranks(tables, settings, hot_keys).select(
        F.col("kyid").alias("eff_member_detail_id"),
        "parent_order_id",
        "porder_time",
        "rnk_in_life",
    )


def video_product_labels(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return current-year video shop member lines with price tier and adult, focus and new-product flags."""
    tables = read_tables(spark, source, "dy_line", "product", "sku_list")
    return with_product_labels(
        this_years_lines(tables.dy_line, settings), tables, settings
    ).select(
        "parent_order_id",
        "kyid",
        "payment_confirm_date",
        "sku_id",
        "eff_shopid",
        "adult_sku_flag",
        "focus_sku_flag",
        "rsp",
        "rsp_tier",
        "novelty_flag_2024_ytd",
    )


def video_life_stages(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return current-year video shop member lines with the member's lifecycle stage (new, retained or other)."""
    tables = read_tables(spark, source, "dy_line", "retail_calendar")
    lines = this_years_lines(tables.dy_line, settings)
    return with_life_stages(
        lines, tables, settings, HotKeys.find(lines, "kyid")
    ).select(
        "parent_order_id",
        "kyid",
        "payment_confirm_date",
        "sku_id",
        "belong_date_ext",
        "trans_year",
        "trans_month",
        "reg_year",
        "reg_month",
        "life_stage_fy",
        "life_stage_ytd",
    )
