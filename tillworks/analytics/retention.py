"""Member retention and repeat purchase metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    array_union,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    inline,
    lead,
    least,
    lit,
    min_by,
    percentile,
    sort_array,
    struct,
    transform,
)

from tillworks.functions.filters import is_before
from tillworks.functions.labels import month_index
from tillworks.functions.measures import safe_divide, sum_sales, total
from tillworks.operators import lookups
from tillworks.operators.skew import HotKeys, skew_join
from tillworks.plans import history
from tillworks.plans.lines import history_lines, member_lines, shopper_lines
from tillworks.plans.members import registrations
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.warehouse import read_table, read_tables

MAX_ORDER_STEP = 10
QUICK_CONVERSION_WINDOW = timedelta(days=30)
ACTIVITY_WINDOW_DAYS = (30, 365)


def recruiting_skus(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute acquired members, their repeat rate and their subsequent sales for each first-order SKU."""
    lines = history_lines(read_table(spark, source, "order_line"), settings)
    orders = history.shopper_orders(
        lines, sum_sales().alias("amount"), collect_set("sku_id").alias("skus")
    )
    shoppers = orders.groupBy("kyid").agg(
        min_by(
            struct("skus", "amount"), struct("porder_time", "parent_order_id")
        ).alias("first"),
        count("*").alias("orders"),
        sum_sales("amount").alias("amount"),
    )
    repeat_sales = col("amount") - col("first.amount")
    new_buyer_count = count("*")
    repeat_buyer_count = count_if(col("orders") > 1)
    return (
        shoppers.select(
            explode("first.skus").alias("sku_id"),
            "orders",
            repeat_sales.alias("later_sales"),
        )
        .groupBy("sku_id")
        .agg(
            new_buyer_count.alias("recruits"),
            repeat_buyer_count.alias("repeaters"),
            safe_divide(repeat_buyer_count, new_buyer_count).alias("repeat_rate"),
            sum_sales("later_sales").alias("later_sales"),
        )
    )


def repeat_purchase_ladder(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the repeat rate and median days to a member's next order, by order sequence number.

    Orders from `MAX_ORDER_STEP` onwards share the last bucket. The median is exact and is computed
    from the frequency of each gap.
    """
    order_line = read_table(spark, source, "order_line")
    orders = history.shopper_orders(history_lines(order_line, settings))
    ranked_orders = history.rank_orders(
        orders, HotKeys.find(order_line, "kyid"), look_ahead=["porder_time"]
    )
    gap_counts = ranked_orders.groupBy(
        least("rnk_in_life", lit(MAX_ORDER_STEP)).cast("int").alias("order_step"),
        datediff(
            col("next_porder_time").cast("date"), col("porder_time").cast("date")
        ).alias("gap"),
    ).agg(count("*").alias("orders"))
    order_count = total("orders")
    repeat_count = total("orders", col("gap").isNotNull())
    return gap_counts.groupBy("order_step").agg(
        order_count.alias("order_count"),
        repeat_count.alias("followed_count"),
        safe_divide(repeat_count, order_count).alias("follow_rate"),
        percentile("gap", 0.5, col("orders")).alias("median_gap_days"),
    )


def cohort_retention_matrix(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute member retention and sales by monthly cohort and retail months since first purchase."""
    tables = read_tables(spark, source, "order_line", "retail_calendar")
    lines = lookups.on_calendar_days(
        history_lines(tables.order_line, settings), tables.retail_calendar
    )
    shopper_months = lines.groupBy(
        "kyid", month_index(col("trans_year"), col("trans_month")).alias("month")
    )
    cohort = col("cohort")
    cohort_size = F.max("active_shoppers").over(
        Window.partitionBy("cohort_year", "cohort_month")
    )
    return (
        shopper_months.agg(sum_sales().alias("amount"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("kyid")))
        .groupBy(
            floor(cohort / 12).cast("int").alias("cohort_year"),
            (cohort % 12 + 1).alias("cohort_month"),
            (col("month") - cohort).alias("months_since"),
        )
        .agg(
            count("*").alias("active_shoppers"),
            sum_sales("amount").alias("total_sales"),
        )
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", safe_divide("active_shoppers", "cohort_size"))
    )


def annual_shopper_flow(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count first-time, retained, reactivated and lapsed member shoppers per retail year."""
    tables = read_tables(spark, source, "order_line", "retail_calendar")
    shoppers = history.years_per_shopper(
        history_lines(tables.order_line, settings), tables.retail_calendar
    )
    activity_patterns = shoppers.groupBy(
        sort_array("shopping_years").alias("years")
    ).agg(count("*").alias("shoppers"))
    year = col("trans_year")
    is_active = array_contains("years", year)
    was_active = array_contains("years", year - 1)
    is_first_year = year == array_min("years")
    return (
        activity_patterns.withColumn(
            "trans_year",
            explode(array_union("years", transform("years", lambda y: y + 1))),
        )
        .groupBy("trans_year")
        .agg(
            total("shoppers", is_first_year).alias("first_time"),
            total("shoppers", is_active & was_active).alias("retained"),
            total("shoppers", is_active & ~was_active & ~is_first_year).alias(
                "reactivated"
            ),
            total("shoppers", ~is_active).alias("lapsed"),
        )
        .filter(col("first_time") + col("retained") + col("reactivated") > 0)
        .withColumn(
            "retention_rate", safe_divide("retained", col("retained") + col("lapsed"))
        )
    )


def registration_conversion(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count newly registered accounts per retail month, and those that purchased before or after registering."""
    tables = read_tables(spark, source, "member_bind", "order_line", "retail_calendar")
    registered_accounts = registrations(tables.member_bind, settings).filter(
        col("kyid").isNotNull()
    )
    paid_at = col("payment_confirm_time")
    registered_at = col("tm_reg_time")
    purchase_conditions = {
        "bought_before": paid_at < registered_at,
        "bought_after": paid_at >= registered_at,
        "bought_within_30d": (paid_at >= registered_at)
        & (paid_at < registered_at + lit(QUICK_CONVERSION_WINDOW)),
    }
    buyers = (
        skew_join(
            shopper_lines(tables.order_line, settings),
            registered_accounts,
            on="kyid",
            how="inner",
        )
        .groupBy("kyid")
        .agg(
            *(
                bool_or(condition).alias(name)
                for name, condition in purchase_conditions.items()
            )
        )
    )
    accounts = registered_accounts.join(buyers, "kyid", "left")
    return (
        lookups.with_retail_period(
            accounts, tables.retail_calendar, "tm_reg_time", "reg"
        )
        .groupBy("reg_year", "reg_month")
        .agg(
            count("*").alias("registered"),
            *(count_if(name).alias(name) for name in purchase_conditions),
        )
    )


def rolling_active_members(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct members who purchased in the trailing 30 and 365 days, for every calendar day.

    Each purchase starts an active interval that ends when the window elapses or at the member's next
    purchase, whichever comes first. A running sum of daily start and end deltas gives exact distinct
    counts without exploding each purchase into 365 rows.
    """
    tables = read_tables(spark, source, "order_line", "retail_calendar")
    day = col("cur_date")
    purchases = (
        member_lines(tables.order_line, settings)
        .select("kyid", col("payment_confirm_date").alias("cur_date"))
        .distinct()
        .withColumn(
            "next_purchase", lead(day).over(Window.partitionBy("kyid").orderBy(day))
        )
        .groupBy(day, "next_purchase")
        .agg(count("*").alias("members"))
    )

    def build_delta(
        window_days: int, effective_date: Column, member_delta: Column
    ) -> Column:
        return struct(
            lit(window_days).alias("span"),
            effective_date.alias("cur_date"),
            member_delta.alias("change"),
        )

    start_deltas = [
        build_delta(window_days, day, col("members"))
        for window_days in ACTIVITY_WINDOW_DAYS
    ]
    end_deltas = [
        build_delta(
            window_days,
            least(date_add(day, window_days), "next_purchase"),
            -col("members"),
        )
        for window_days in ACTIVITY_WINDOW_DAYS
    ]
    date_spine = tables.retail_calendar.filter(
        is_before("cur_date", settings.cutoff)
    ).select(day, explode(lit(list(ACTIVITY_WINDOW_DAYS))).alias("span"))
    return (
        purchases.select(inline(array(*start_deltas, *end_deltas)))
        .groupBy("span", day)
        .agg(F.sum("change").alias("change"))
        .unionByName(date_spine, allowMissingColumns=True)
        .withColumn(
            "active", F.sum("change").over(Window.partitionBy("span").orderBy(day))
        )
        .filter(col("change").isNull())
        .groupBy(day)
        .agg(
            *(
                total("active", col("span") == window_days).alias(
                    f"active_{window_days}d"
                )
                for window_days in ACTIVITY_WINDOW_DAYS
            )
        )
    )
