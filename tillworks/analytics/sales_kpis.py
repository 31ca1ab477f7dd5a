"""Sales, shopper and order KPIs by customer segment, location, channel and period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor, lit, when

from tillworks.functions.filters import (
    is_before,
    is_member_purchase,
    is_video_member_purchase,
    is_in_ranges,
)
from tillworks.functions.measures import MONEY_TOTAL_TYPE, safe_divide, sum_sales, total
from tillworks.operators import lookups
from tillworks.operators.skew import NO_HOT_KEYS, HotKeys
from tillworks.plans.city_sales import order_cities
from tillworks.plans.lines import member_lines, sales_lines, video_member_lines
from tillworks.plans.marketplace import with_life_stages
from tillworks.plans.members import with_demographics
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.warehouse import read_tables

RETAIL_MONTH_COLUMNS = ("trans_year", "trans_month")


def _count_shoppers_and_orders() -> list[Column]:
    return [
        count_distinct("kyid").alias("shoppers"),
        count_distinct("parent_order_id").alias("order_count"),
    ]


def life_stage_kpis(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute shoppers, orders, units, sales and average order value per retail year and member life stage."""
    tables = read_tables(spark, source, "order_line", "member_bind", "retail_calendar")
    lines = lookups.on_calendar_days(
        member_lines(tables.order_line, settings), tables.retail_calendar
    )
    return (
        with_life_stages(
            lines, tables, settings, HotKeys.find(tables.order_line, "kyid")
        )
        .groupBy("trans_year", "life_stage_fy")
        .agg(
            *_count_shoppers_and_orders(),
            total("piece_cnt").alias("pieces"),
            sum_sales().alias("total_sales"),
        )
        .withColumn("sales_per_order", safe_divide("total_sales", "order_count"))
    )


def ytd_life_stage_growth(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare member sales across the two latest year-to-date (YTD) windows, by YTD life stage."""
    if len(settings.ytd_windows) < 2:
        raise ValueError("growth needs two year-to-date windows")
    tables = read_tables(spark, source, "order_line", "member_bind", "retail_calendar")
    latest_windows = sorted(settings.ytd_windows, key=lambda window: window.year)[-2:]
    date_ranges = {f"sales_{window.year}": window.days for window in latest_windows}
    paid_at = col("payment_confirm_time")
    lines = member_lines(tables.order_line, settings).filter(
        is_in_ranges(paid_at, *date_ranges.values())
    )
    shopper_months = (
        lookups.on_calendar_days(lines, tables.retail_calendar)
        .groupBy("kyid", *RETAIL_MONTH_COLUMNS)
        .agg(
            *(
                sum_sales(where=is_in_ranges(paid_at, date_range)).alias(name)
                for name, date_range in date_ranges.items()
            )
        )
    )
    prior_sales_col, current_sales_col = date_ranges
    return (
        with_life_stages(shopper_months, tables, settings, NO_HOT_KEYS)
        .groupBy("life_stage_ytd")
        .agg(*(sum_sales(name).alias(name) for name in date_ranges))
        .withColumn("growth", safe_divide(current_sales_col, prior_sales_col) - 1)
    )


def city_tier_kpis(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate member shoppers, orders and sales by retail year and delivery city tier."""
    tables = read_tables(
        spark, source, "order_line", "order_head", "city_list", "retail_calendar"
    )
    lines = lookups.on_calendar_days(
        member_lines(tables.order_line, settings), tables.retail_calendar
    )
    hot_keys = HotKeys.find(tables.order_line, "parent_order_id")
    lines = hot_keys.join(
        lines, order_cities(tables.order_head, settings), on="parent_order_id"
    )
    return (
        lookups.with_city_tier(lines, tables.city_list)
        .groupBy("trans_year", "delivery_city_tier")
        .agg(*_count_shoppers_and_orders(), sum_sales().alias("total_sales"))
        .withColumn("sales_per_shopper", safe_divide("total_sales", "shoppers"))
    )


def demographic_sales_cube(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a cube of member shoppers and sales by gender, age band and parental status; 'all' marks a subtotal."""
    tables = read_tables(spark, source, "order_line", "crm_member", "birthday_history")
    buyers = (
        member_lines(tables.order_line, settings)
        .groupBy("kyid", "member_detail_id")
        .agg(sum_sales().alias("spend"))
    )
    age_band = (floor(col("age") / 10) * 10).cast("string")
    dimensions = ["gender", "age_band", "has_kid"]
    return (
        with_demographics(
            buyers,
            tables,
            settings,
            HotKeys.find(tables.order_line, "member_detail_id"),
        )
        .withColumn(
            "age_band",
            when(col("birthday") <= lit(settings.age_date), age_band).otherwise(
                "unknown"
            ),
        )
        .cube(*dimensions)
        .agg(
            count_distinct("kyid").alias("shoppers"),
            sum_sales("spend").alias("total_sales"),
        )
        .fillna("all", dimensions)
    )


def member_sales_share(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the member share of sales per channel and retail month."""
    tables = read_tables(spark, source, "order_line", "dy_line", "retail_calendar")

    def aggregate_daily_sales(
        channel: str, lines: DataFrame, date_col: str, is_member: Column
    ) -> DataFrame:
        lines_by_day = lines.groupBy(
            lit(channel).alias("channel"), col(date_col).alias("payment_confirm_date")
        )
        return lines_by_day.agg(
            sum_sales().alias("total_sales"),
            sum_sales(where=is_member).alias("member_sales"),
        )

    marketplace_sales = aggregate_daily_sales(
        "marketplace",
        sales_lines(tables.order_line, settings),
        "payment_confirm_date",
        is_member_purchase(),
    )
    video_sales = aggregate_daily_sales(
        "video",
        tables.dy_line.filter(is_before("date_id", settings.cutoff)),
        "date_id",
        is_video_member_purchase(),
    )
    return (
        lookups.on_calendar_days(
            marketplace_sales.unionByName(video_sales), tables.retail_calendar
        )
        .groupBy("channel", *RETAIL_MONTH_COLUMNS)
        .agg(
            sum_sales("total_sales").alias("total_sales"),
            sum_sales("member_sales").alias("member_sales"),
        )
        .withColumn("member_share", safe_divide("member_sales", "total_sales"))
    )


def video_store_kpis(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate member shoppers, orders and sales by video store and retail month.

    `new_shoppers` and `new_sales` cover members who registered in the same retail month.
    """
    tables = read_tables(spark, source, "dy_line", "retail_calendar")
    lines = lookups.on_calendar_days(
        video_member_lines(tables.dy_line, settings), tables.retail_calendar
    )
    is_new_member = (col("reg_year") == col("trans_year")) & (
        col("reg_month") == col("trans_month")
    )
    return (
        lookups.with_retail_period(
            lines, tables.retail_calendar, "belong_date_ext", "reg"
        )
        .groupBy("eff_shopid", *RETAIL_MONTH_COLUMNS)
        .agg(
            *_count_shoppers_and_orders(),
            sum_sales().alias("total_sales"),
            count_distinct(when(is_new_member, col("kyid"))).alias("new_shoppers"),
            sum_sales(where=is_new_member).alias("new_sales"),
        )
    )


def cross_platform_members(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per membership with its sales in each channel and its first-purchase channel."""
    tables = read_tables(spark, source, "order_line", "dy_line")

    def align_schema(lines: DataFrame, member_id_col: str, is_video: bool) -> DataFrame:
        member_id = col(member_id_col).cast("string").alias("member_id")
        return lines.select(
            member_id,
            "payment_confirm_date",
            "order_rrp_amount",
            lit(is_video).alias("is_video"),
        )

    marketplace_lines = align_schema(
        member_lines(tables.order_line, settings), "member_detail_id", is_video=False
    )
    lines = marketplace_lines.unionByName(
        align_schema(
            video_member_lines(tables.dy_line, settings), "kyid", is_video=True
        )
    )
    is_video = col("is_video")
    payment_date = col("payment_confirm_date")
    marketplace_first_date = col("marketplace_first_date")
    video_first_date = col("video_first_date")
    channel_path = (
        when(video_first_date.isNull(), "marketplace_only")
        .when(marketplace_first_date.isNull(), "video_only")
        .when(marketplace_first_date < video_first_date, "marketplace_first")
        .when(video_first_date < marketplace_first_date, "video_first")
        .otherwise("same_day")
    )
    return (
        lines.filter(col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.min(when(~is_video, payment_date)).alias("marketplace_first_date"),
            F.min(when(is_video, payment_date)).alias("video_first_date"),
            sum_sales(where=~is_video).alias("marketplace_sales"),
            sum_sales(where=is_video).alias("video_sales"),
        )
        .withColumn("channel_path", channel_path)
    )


def ytd_month_end_backfill(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute year-to-date sales, orders and members at every retail month end, with prior-year YTD sales.

    Each order and member is counted only in the first month it appears in a year. This turns the
    distinct counts into running sums and avoids duplicating lines for every later month.
    """
    tables = read_tables(spark, source, "order_line", "retail_calendar")
    lines = lookups.on_calendar_days(
        sales_lines(tables.order_line, settings), tables.retail_calendar
    )
    order_keys = ["trans_year", "parent_order_id"]
    member_keys = ["trans_year", "member"]
    monthly_increments = (
        lines.withColumns(
            {
                "member": when(is_member_purchase(), col("kyid")),
                "month": col("trans_month"),
            }
        )
        .groupingSets(
            [["trans_year", "month"], order_keys, member_keys],
            *order_keys,
            "member",
            "month",
        )
        .agg(
            F.min("trans_month").alias("trans_month"),
            F.sum("order_rrp_amount").alias("sales"),
        )
        .groupBy(*RETAIL_MONTH_COLUMNS)
        .agg(
            sum_sales("sales", col("month").isNotNull()).alias("sales"),
            count("parent_order_id").alias("orders"),
            count("member").alias("members"),
        )
    )
    ytd_window = Window.partitionBy("trans_year").orderBy("trans_month")
    prior_year_window = (
        Window.partitionBy("trans_month").orderBy("trans_year").rangeBetween(-1, -1)
    )
    return monthly_increments.select(
        *RETAIL_MONTH_COLUMNS,
        F.sum("sales").over(ytd_window).cast(MONEY_TOTAL_TYPE).alias("ytd_sales"),
        F.sum("orders").over(ytd_window).alias("ytd_orders"),
        F.sum("members").over(ytd_window).alias("ytd_members"),
    ).withColumn("prior_ytd_sales", F.max("ytd_sales").over(prior_year_window))
