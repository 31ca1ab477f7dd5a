"""Product sales analyses by price tier, novelty, city, week since launch and promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_from_unix_date,
    datediff,
    desc,
    floor,
    row_number,
    unix_date,
    when,
)

from tillworks.functions.identifiers import parse_numeric_id
from tillworks.functions.labels import price_tier
from tillworks.functions.measures import MONEY_TOTAL_TYPE, safe_divide, sum_sales, total
from tillworks.operators import lookups
from tillworks.operators.intervals import merge_ranges
from tillworks.operators.sizing import broadcast_if_small
from tillworks.operators.skew import HotKeys
from tillworks.plans.city_sales import order_cities
from tillworks.plans.lines import member_lines, sales_lines, shopper_lines
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.warehouse import Tables, read_tables


def get_first_launch_dates(product: DataFrame) -> DataFrame:
    """Return one `launch_date` per launched SKU, using the earliest if the SKU was relisted."""
    launch_dates = product.groupBy("sku_id").agg(
        F.min("cn_tm_launch_date").alias("launch_date")
    )
    return broadcast_if_small(launch_dates.filter(col("launch_date").isNotNull()))


def _aggregate_member_sales_by_sku_year(
    tables: Tables, settings: Settings
) -> DataFrame:
    lines = lookups.on_calendar_days(
        member_lines(tables.order_line, settings), tables.retail_calendar
    )
    return lines.groupBy("trans_year", "sku_id").agg(
        total("piece_cnt").alias("pieces"), sum_sales().alias("amount")
    )


def price_tier_mix(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each year's member sales by price tier for adult and children's products."""
    tables = read_tables(
        spark, source, "order_line", "product", "sku_list", "retail_calendar"
    )
    sku_sales = lookups.with_product(
        _aggregate_member_sales_by_sku_year(tables, settings), tables.product, "rsp"
    )
    tier = price_tier(col("rsp"), col("adult_sku_flag") == "y", settings)
    return (
        lookups.with_adult_flag(sku_sales, tables.sku_list, once=True)
        .groupBy("trans_year", "adult_sku_flag", tier.alias("rsp_tier"))
        .agg(total("pieces").alias("pieces"), sum_sales("amount").alias("total_sales"))
        .withColumn(
            "sales_share",
            safe_divide(
                "total_sales",
                F.sum("total_sales").over(Window.partitionBy("trans_year")),
            ),
        )
    )


def novelty_sales_share(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of each product line's member sales from SKUs launched in the same retail year."""
    tables = read_tables(spark, source, "order_line", "product", "retail_calendar")
    sku_sales = _aggregate_member_sales_by_sku_year(tables, settings)
    sku_sales = lookups.with_product(
        sku_sales, tables.product, "cn_line", "cn_tm_launch_date"
    )
    is_novelty = col("launch_year") == col("trans_year")
    return (
        lookups.with_retail_period(
            sku_sales, tables.retail_calendar, "cn_tm_launch_date", "launch"
        )
        .groupBy("trans_year", "cn_line")
        .agg(
            sum_sales("amount").alias("total_sales"),
            sum_sales("amount", is_novelty).alias("novelty_sales"),
            count_distinct(when(is_novelty, col("sku_id"))).alias("novelty_skus"),
        )
        .withColumn("novelty_share", safe_divide("novelty_sales", "total_sales"))
    )


def top_skus_per_city(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS, top: int = 10
) -> DataFrame:
    """Return the best-selling SKUs per delivery city and retail year, breaking ties by lowest SKU ID."""
    tables = read_tables(spark, source, "order_line", "order_head", "retail_calendar")
    lines = sales_lines(tables.order_line, settings).filter(col("sku_id").isNotNull())
    cities = order_cities(tables.order_head, settings).filter(
        col("delivery_city").isNotNull()
    )
    rank_window = Window.partitionBy("trans_year", "delivery_city").orderBy(
        desc("total_sales"), "sku_id"
    )
    return (
        HotKeys.find(tables.order_line, "parent_order_id")
        .join(
            lookups.on_calendar_days(lines, tables.retail_calendar),
            cities,
            on="parent_order_id",
            how="inner",
        )
        .groupBy("trans_year", "delivery_city", "sku_id")
        .agg(sum_sales().alias("total_sales"))
        .withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= top)
        .select("trans_year", "delivery_city", "sales_rank", "sku_id", "total_sales")
    )


def launch_sales_curve(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate sales and first-time buyers by SKU and week since marketplace launch; presale weeks are negative."""
    tables = read_tables(spark, source, "order_line", "product")
    lines = shopper_lines(tables.order_line, settings).join(
        get_first_launch_dates(tables.product), "sku_id"
    )
    lines = lines.withColumn(
        "launch_week",
        floor(datediff("payment_confirm_date", "launch_date") / 7).cast("int"),
    )
    weekly_sales = lines.groupBy("sku_id", "launch_week").agg(
        sum_sales().alias("total_sales")
    )
    first_purchases = lines.groupBy("sku_id", "kyid").agg(
        F.min("launch_week").alias("launch_week")
    )
    first_buyer_counts = first_purchases.groupBy("sku_id", "launch_week").agg(
        count("*").alias("first_buyers")
    )
    cumulative_window = Window.partitionBy("sku_id").orderBy("launch_week")
    return (
        weekly_sales.withColumn(
            "cumulative_sales",
            F.sum("total_sales").over(cumulative_window).cast(MONEY_TOTAL_TYPE),
        )
        .join(first_buyer_counts, ["sku_id", "launch_week"], "left")
        .fillna({"first_buyers": 0})
    )


def focus_window_uplift(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare a SKU's sales in each focus period with the preceding period of equal length.

    Overlapping and adjacent focus windows are merged into one period to avoid double counting.
    """
    tables = read_tables(spark, source, "order_line", "sku_list")
    focus_windows = tables.sku_list.filter(
        (col("list_name") == "focus") & col("sku_id").isNotNull()
    )
    daily_sales = (
        shopper_lines(tables.order_line, settings)
        .groupBy(
            col("sku_id").alias("sold_sku"),
            unix_date("payment_confirm_date").alias("day"),
        )
        .agg(sum_sales().alias("amount"))
    )
    day = col("day")
    first_day = col("first_day")
    last_day = col("last_day")
    join_condition = (col("sold_sku") == parse_numeric_id(col("sku_id"))) & day.between(
        first_day - (last_day - first_day + 1), last_day
    )
    period_cols = (
        date_from_unix_date(first_day).alias("spell_start"),
        date_from_unix_date(last_day).alias("spell_end"),
    )
    return (
        merge_ranges(focus_windows, "sku_id")
        .join(daily_sales, join_condition, "left")
        .groupBy("sku_id", *period_cols)
        .agg(
            sum_sales("amount", day >= first_day).alias("focus_sales"),
            sum_sales("amount", day < first_day).alias("before_sales"),
        )
        .withColumn("sales_ratio", safe_divide("focus_sales", "before_sales"))
    )
