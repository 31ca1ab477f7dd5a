"""Detect anomalous daily sales by product line, city and whole shop, for review before reports are published.

Expected daily sales are modelled from three components:

    trend and season    the series' rolling baseline over the surrounding weeks
    holidays            the shop-wide deviation from baseline on that day, bounded by the
                        deviations seen at the same time in other years
    launches            sales of SKUs near their launch date, which are included unadjusted

The residual is scaled by the series' own noise, which is higher for low-volume series and for
series dominated by a few large orders. Revenue is noisy enough to mask a missing data load, so
the order count is scored the same way. A duplicate load does not change that count, so orders
whose lines are all duplicated form a third signal. The strongest of the three is reported.

Where a series is too sparse for a baseline, its days are scored against its usual share of the
shop total instead, with noise pooled across all such days. Every day with sales thus gets a score.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    date_sub,
    datediff,
    dayofyear,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    log,
    max_by,
    percentile,
    percentile_approx,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    year,
)

from tillworks.analytics.products import get_first_launch_dates
from tillworks.functions.measures import MONEY_TOTAL_TYPE, coalesce_to_zero, sum_sales
from tillworks.operators import lookups
from tillworks.operators.skew import HotKeys
from tillworks.plans.city_sales import order_cities
from tillworks.plans.lines import sales_lines
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.scratch import materialize
from tillworks.sources.warehouse import Tables, read_tables

PEER_KEYS = ("signal", "dimension")
SERIES_KEYS = (*PEER_KEYS, "name")
DAY = "payment_confirm_date"
BASELINE_DAYS = 28
LAUNCH_DAYS = 28
# Minimum number of days with sales in the rolling window for a series to have its own baseline.
MIN_SELLING_DAYS = 14
# Weekday effects and promotions change shop-wide sales by up to this factor in any year.
NORMAL_VARIATION_FACTOR = 1.5
# Holidays tied to a weekday shift by a few days from year to year.
FESTIVAL_DRIFT_DAYS = 3
# 90th percentile of the absolute value of a standard normal variable.
NORMAL_ABS_P90 = 1.645
# 99.9th percentile of the standard normal distribution.
NORMAL_P999 = 3.09


def _aggregate_order_sales(tables: Tables, settings: Settings) -> DataFrame:
    """Aggregate total `sales` and non-launch `regular` sales (null if none) by order, day and series.

    `copies` is the minimum line count across the SKUs in each group.
    """
    lines = sales_lines(tables.order_line, settings).join(
        get_first_launch_dates(tables.product), "sku_id", "left"
    )
    product_lines = tables.product.groupBy("sku_id").agg(F.min("cn_line").alias("name"))
    is_regular = ~(F.abs(datediff(DAY, "launch_date")) <= LAUNCH_DAYS).eqNullSafe(True)
    regular_sales = F.sum(when(is_regular, col("order_rrp_amount"))).cast("double")
    agg_exprs = (
        sum_sales("sales").alias("sales"),
        F.sum("regular").alias("regular"),
        F.min("copies").alias("copies"),
    )
    hot_keys = HotKeys.find(tables.order_line, "parent_order_id")
    product_line_dfs = [
        df.groupBy("parent_order_id", DAY, "name", "sku_id")
        .agg(
            sum_sales().alias("sales"),
            regular_sales.alias("regular"),
            F.count("*").alias("copies"),
        )
        .groupBy("parent_order_id", DAY, "name")
        .agg(*agg_exprs)
        for df in hot_keys.bounded_clusters(
            lookups.with_product(lines, product_lines, "name"), "parent_order_id"
        )
    ]
    order_totals = reduce(
        DataFrame.union,
        (df.groupBy("parent_order_id", DAY).agg(*agg_exprs) for df in product_line_dfs),
    )
    cities = order_cities(
        tables.order_head, settings, hot_keys.partitions
    ).withColumnRenamed("delivery_city", "name")
    dimension_dfs = {
        "shop": order_totals.withColumn("name", lit("all")),
        "product_line": reduce(DataFrame.union, product_line_dfs),
        "city": order_totals.join(cities, "parent_order_id", "left"),
    }
    labelled_dfs = (
        df.withColumn("dimension", lit(dimension))
        for dimension, df in dimension_dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs).fillna({"name": "unknown"})


def daily_series(tables: Tables, settings: Settings) -> DataFrame:
    """Return total `sales`, the signal's `regular` value and its sum of per-order `squares` by series and day."""

    def build_signal(name: str, value: Column, sum_of_squares: Column) -> Column:
        return struct(
            lit(name).alias("signal"),
            value.alias("regular"),
            sum_of_squares.alias("squares"),
        )

    orders = F.count("regular").cast("double")
    signals = array(
        build_signal("sales", F.sum("regular"), F.sum(F.pow("regular", 2))),
        build_signal("orders", orders, orders),
    )
    counts = (
        F.count("*").alias("orders"),
        count_if(col("copies") > 1).alias("repeated"),
    )
    daily_df = _aggregate_order_sales(tables, settings).groupBy(
        "dimension", "name", DAY
    )
    daily_df = daily_df.agg(
        sum_sales("sales").alias("sales"), *counts, signals.alias("both")
    )
    return (
        daily_df.select("*", inline("both"))
        .drop("both")
        .fillna(0.0, ["regular", "squares"])
    )


def _fill_missing_days(daily_df: DataFrame, cutoff: date) -> DataFrame:
    """Zero-fill missing dates before the cutoff, keeping only series that are ever dense enough for a baseline."""
    nth_selling_day = lead(DAY, MIN_SELLING_DAYS - 1).over(
        Window.partitionBy(*SERIES_KEYS).orderBy(DAY)
    )
    date_spine = (
        daily_df.withColumn("stretch", datediff(nth_selling_day, DAY))
        .groupBy(*SERIES_KEYS)
        .agg(F.min(DAY).alias("first"), F.min("stretch").alias("stretch"))
        .filter(col("stretch") <= 2 * BASELINE_DAYS)
        .select(
            *SERIES_KEYS,
            explode(sequence("first", date_sub(lit(cutoff), 1))).alias(DAY),
        )
    )
    return date_spine.join(daily_df, [*SERIES_KEYS, DAY], "left").fillna(
        0.0, ["regular", "squares"]
    )


def _with_baseline(daily_df: DataFrame) -> DataFrame:
    """Add the centred rolling mean `level` and the typical `order_size`, both excluding the window maximum."""
    rolling_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(DAY)
        .rowsBetween(-BASELINE_DAYS, BASELINE_DAYS)
    )

    def trimmed_sum(column: str) -> Column:
        return F.sum(column).over(rolling_window) - F.max(column).over(rolling_window)

    return daily_df.withColumns(
        {
            "level": try_divide(
                trimmed_sum("regular"), F.count("*").over(rolling_window) - 1
            ),
            "order_size": try_divide(trimmed_sum("squares"), trimmed_sum("regular")),
            "selling_days": count_if(col("regular") > 0).over(rolling_window),
        }
    ).filter(
        (col("selling_days") >= MIN_SELLING_DAYS)
        & (col("level") > 0)
        & (col("order_size") > 0)
    )


def _compute_shop_factors(baseline_df: DataFrame) -> DataFrame:
    """Compute the shop-wide `factor` that scales the baseline, for each peer group and day."""
    # Exclude the series furthest from its baseline, unless it is the only one, so a spike is not read as a holiday.
    outlier = max_by(struct("regular", "level"), F.abs(col("regular") - col("level")))
    shop_level = F.sum("level") - outlier.level
    uplift = coalesce(
        try_divide(F.sum("regular") - outlier.regular, shop_level),
        outlier.regular / outlier.level,
    )
    factors = baseline_df.groupBy(*PEER_KEYS, DAY).agg(
        uplift.alias("rise"), shop_level.alias("shop_level")
    )
    day_of_year_window = Window.partitionBy(*PEER_KEYS).orderBy(dayofyear(DAY))
    seasonal_uplifts = collect_list(struct(DAY, "rise")).over(
        day_of_year_window.rangeBetween(-FESTIVAL_DRIFT_DAYS, FESTIVAL_DRIFT_DAYS)
    )
    other_years = F.filter("same_time", lambda day: year(day[DAY]) != year(DAY))["rise"]
    upper_bound = when(
        size(other_years) > 0,
        greatest(array_max(other_years), lit(1.0)) * NORMAL_VARIATION_FACTOR,
    )
    lower_bound = least(array_max(other_years), lit(1.0)) / NORMAL_VARIATION_FACTOR
    factor = greatest(least("rise", upper_bound), lower_bound, lit(0.0))
    return factors.withColumn("same_time", seasonal_uplifts).select(
        *PEER_KEYS, DAY, "shop_level", factor.alias("factor")
    )


def _anscombe_transform(count: Column) -> Column:
    """Apply the Anscombe transform, which stabilises the variance of a count at about 1."""
    return 2 * sqrt(greatest(count, lit(0.0)) + 3 / 8)


def _score_against_baseline(daily_df: DataFrame, cutoff: date) -> DataFrame:
    """Add the `expected` regular value and a `score` in standard deviations to each day that has a baseline."""
    baseline_df = materialize(_with_baseline(_fill_missing_days(daily_df, cutoff)))

    def stabilise_variance(column: str) -> Column:
        return _anscombe_transform(col(column) / col("order_size"))

    # The factor is itself a noisy estimate, which matters for a series that makes up a large share of the shop.
    factor_variance = coalesce(try_divide("level", "shop_level"), lit(0.0))
    noise_std = (
        percentile(F.abs("residual"), 0.9).over(Window.partitionBy(*SERIES_KEYS))
        / NORMAL_ABS_P90
    )
    return (
        baseline_df.join(_compute_shop_factors(baseline_df), [*PEER_KEYS, DAY])
        .withColumn("expected", col("level") * col("factor"))
        .withColumn(
            "residual",
            (stabilise_variance("regular") - stabilise_variance("expected"))
            / sqrt(1 + factor_variance),
        )
        .withColumn("score", col("residual") / greatest(noise_std, lit(1.0)))
    )


def _score_against_shop_share(
    daily_df: DataFrame, baseline_scores: DataFrame
) -> DataFrame:
    """Score days with no baseline against their shop share. Sales use a log scale, as sums of few orders are noisy."""
    regular = greatest("regular", lit(0.0))
    shop_days = daily_df.groupBy(*PEER_KEYS, DAY).agg(
        F.sum(regular).alias("shop_day"), F.sum("orders").alias("shop_orders")
    )
    shop_total, shop_orders = (
        F.sum(column).over(Window.partitionBy(*PEER_KEYS))
        for column in ("shop_day", "shop_orders")
    )
    shop_days = shop_days.select(
        *PEER_KEYS,
        DAY,
        "shop_day",
        shop_total.alias("shop"),
        (shop_total / shop_orders).alias("mean_order"),
    )
    share = try_divide(col("series") - regular, col("shop") - col("shop_day"))
    sales_residual = log(
        greatest(try_divide(regular, col("expected") + col("mean_order")), lit(1.0))
    )
    orders_residual = _anscombe_transform(regular) - _anscombe_transform(
        col("expected")
    )
    sparse_df = materialize(
        daily_df.withColumn(
            "series", F.sum(regular).over(Window.partitionBy(*SERIES_KEYS))
        )
        .join(baseline_scores, [*SERIES_KEYS, DAY], "left_anti")
        .join(shop_days, [*PEER_KEYS, DAY])
        .withColumn("expected", coalesce(share * col("shop_day"), regular))
        .withColumn(
            "residual",
            when(col("signal") == "orders", orders_residual).otherwise(sales_residual),
        )
    )
    pooled_noise = sparse_df.groupBy(*PEER_KEYS).agg(
        (percentile_approx("residual", 0.999) / NORMAL_P999).alias("noise")
    )
    score = col("residual") / greatest("noise", lit(1.0))
    return sparse_df.join(broadcast(pooled_noise), [*PEER_KEYS]).withColumn(
        "score", score
    )


def _score_repeated_orders(daily_df: DataFrame) -> DataFrame:
    """Score how far each day's duplicate order count exceeds that implied by the overall duplicate rate."""
    daily_orders = daily_df.filter(col("signal") == "orders")
    duplicate_rates = daily_orders.groupBy("dimension").agg(
        (F.sum("repeated") / F.sum("orders")).alias("share")
    )
    excess = _anscombe_transform(col("repeated")) - _anscombe_transform(
        col("share") * col("orders")
    )
    score_columns = {
        "signal": lit("repeats"),
        "expected": lit(None),
        "score": greatest(excess, lit(0.0)),
    }
    return daily_orders.join(broadcast(duplicate_rates), "dimension").withColumns(
        score_columns
    )


def score_days(daily_df: DataFrame, cutoff: date) -> DataFrame:
    """Return the `expected` value, anomaly `score` and scoring `basis` for each signal and day."""
    columns = (*SERIES_KEYS, DAY, "sales", "regular", "expected", "score")
    baseline_scores = materialize(
        _score_against_baseline(daily_df, cutoff).select(
            *columns, lit("own_level").alias("basis")
        )
    )
    pooled_scores = (
        _score_against_shop_share(daily_df, baseline_scores),
        _score_repeated_orders(daily_df),
    )
    return reduce(
        DataFrame.union,
        (df.select(*columns, lit("shop_share")) for df in pooled_scores),
        baseline_scores,
    )


def sales_anomaly_alerts(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    threshold: float = 4.5,
) -> DataFrame:
    """Return days when a product line, city or the shop is at least `threshold` standard deviations from expected."""
    tables = read_tables(
        spark, source, "order_line", "order_head", "product", "retail_calendar"
    )
    actual_sales = coalesce_to_zero("sales")
    expected_sales = when(
        col("signal") == "sales", actual_sales - col("regular") + col("expected")
    )
    strongest = max_by(struct("signal", "basis", "score"), F.abs("score"))
    alerts = (
        score_days(materialize(daily_series(tables, settings)), settings.cutoff)
        .groupBy("dimension", "name", DAY)
        .agg(
            F.max(actual_sales).alias("sales"),
            F.max(expected_sales).cast(MONEY_TOTAL_TYPE).alias("expected_sales"),
            when(strongest.score > 0, "spike").otherwise("drop").alias("direction"),
            strongest.signal.alias("signal"),
            strongest.basis.alias("basis"),
            F.round(strongest.score, 2).alias("score"),
        )
        .filter(F.abs("score") >= threshold)
    )
    return lookups.with_retail_period(alerts, tables.retail_calendar)
