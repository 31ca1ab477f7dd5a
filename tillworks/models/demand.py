"""Weekly demand forecasts and price elasticity per SKU.

Order lines are first aggregated by SKU and week, so the row count depends only on the assortment and the calendar.
"""

from __future__ import annotations

from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    min_by,
    posexplode,
    regr_intercept,
    regr_slope,
    struct,
    trunc,
    when,
)

from tillworks.analytics.products import get_first_launch_dates
from tillworks.functions.measures import safe_divide, total
from tillworks.plans.lines import sales_lines
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.scratch import materialize
from tillworks.sources.warehouse import read_table, read_tables

HALF_LIVES_IN_WEEKS = (2, 4, 6, 9, 14, 26)
BASELINE_WEEKS = 8
WEEKS_PER_YEAR = 52
# Last year's seasonality may scale the forecast up or down by at most this factor.
MAX_SEASONAL_FACTOR = 2.0

MIN_PRICED_WEEKS = 8
MIN_PRICE_RANGE_PERCENT = 1
EPSILON = 1e-9


def _forecast_assortment(history: DataFrame, weeks: int) -> list[float]:
    """Forecast total weekly units across all SKUs sold so far. Weeks in `history` have negative indices.

    The recent baseline is scaled by the change that last year's existing assortment saw over the same
    weeks. This captures both seasonality and cannibalisation by later launches.
    """
    is_established = F.min("week").over(Window.partitionBy("sku_id")) < -WEEKS_PER_YEAR
    totals = (
        history.withColumn("is_established", is_established)
        .groupBy("week")
        .agg(
            total("pieces").alias("all"),
            total("pieces", col("is_established")).alias("established"),
        )
    )
    by_week = {row.week: row for row in totals.collect()}

    def get_weekly_units(column: str, start: int, count: int) -> list[int]:
        return [
            max(by_week[week][column], 0) if week in by_week else 0
            for week in range(start, start + count)
        ]

    baseline = fmean(get_weekly_units("all", -BASELINE_WEEKS, BASELINE_WEEKS))
    prior_year = get_weekly_units(
        "all", -BASELINE_WEEKS - WEEKS_PER_YEAR, BASELINE_WEEKS
    )
    if not all(prior_year):
        return [baseline] * weeks
    factors = (
        fmean(get_weekly_units("established", week - WEEKS_PER_YEAR - 1, 3))
        / fmean(prior_year)
        for week in range(weeks)
    )
    return [
        baseline * min(max(factor, 1 / MAX_SEASONAL_FACTOR), MAX_SEASONAL_FACTOR)
        for factor in factors
    ]


def _smoothed_share(origin: int, half_life: int) -> Column:
    """Return a SKU's exponentially weighted share of total units over its weeks on sale before `origin`."""
    decay = 0.5 ** (1 / half_life)
    week = col("week")
    weighted_sum = F.sum(
        when(week < origin, col("share") * F.pow(decay, origin - 1 - week))
    )
    # Average over at least one half-life, since a new SKU's first week is a poor predictor.
    weeks_on_sale = greatest(
        origin - least(F.min(week), F.min("launch_week")), lit(half_life)
    )
    return greatest(
        weighted_sum * (1 - decay) / (1 - F.pow(decay, weeks_on_sale)), lit(0.0)
    )


def _select_half_life(history: DataFrame, weeks: int) -> int:
    """Select the half-life with the lowest absolute share error in a backtest on the last `weeks` weeks."""
    actual = (
        coalesce(F.sum(when(col("week") >= -weeks, col("share"))), lit(0.0)) / weeks
    )
    errors = {
        f"error_{half_life}": F.abs(_smoothed_share(-weeks, half_life) - actual)
        for half_life in HALF_LIVES_IN_WEEKS
    }
    sku_errors = history.groupBy("sku_id").agg(
        *(error.alias(name) for name, error in errors.items())
    )
    total_errors = sku_errors.agg(*(total(name) for name in errors)).first()
    return min(zip(total_errors, HALF_LIVES_IN_WEEKS))[1]


def weekly_demand_forecast(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS, weeks: int = 7
) -> DataFrame:
    """Forecast each SKU's units for the first weeks of this year from earlier sales, alongside actuals.

    The top-down forecast captures trend and seasonality in the total, then allocates it by smoothed SKU share.
    """
    tables = read_tables(spark, source, "order_line", "product")
    year_start = lit(settings.this_year.days.start)
    week = col("week")

    def to_week_index(date_column: str) -> Column:
        return floor(datediff(date_column, year_start) / 7).cast("int")

    weekly_sales = materialize(
        sales_lines(tables.order_line, settings)
        .filter(col("sku_id").isNotNull())
        .groupBy("sku_id", to_week_index("payment_confirm_date").alias("week"))
        .agg(total("piece_cnt").alias("pieces"))
        .withColumn(
            "shop_pieces",
            F.sum(greatest("pieces", lit(0))).over(Window.partitionBy(week)),
        )
        .join(get_first_launch_dates(tables.product), "sku_id", "left")
        .withColumns(
            {
                "share": safe_divide("pieces", "shop_pieces"),
                "launch_week": to_week_index("launch_date"),
            }
        )
    )
    history = weekly_sales.filter(week < 0)
    shares = history.groupBy("sku_id").agg(
        _smoothed_share(0, _select_half_life(history, weeks)).alias("share")
    )
    total_share = shares.agg(F.sum("share")).first()[0] or 1.0
    forecast_totals = posexplode(lit(_forecast_assortment(history, weeks)))
    return (
        shares.select("sku_id", "share", forecast_totals.alias("week", "all_pieces"))
        .join(weekly_sales.select("sku_id", week, "pieces"), ["sku_id", "week"], "left")
        .select(
            "sku_id",
            date_add(year_start, week * 7).alias("week_start"),
            coalesce("pieces", lit(0)).alias("actual_pieces"),
            (col("share") / total_share * col("all_pieces")).alias("forecast_pieces"),
        )
    )


def sku_price_elasticity(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each SKU's price elasticity by least-squares regression of ln(weekly units) on ln(weekly price paid).

    SKUs with too few weeks of sales, constant units or too little price variation are excluded.
    """
    lines = sales_lines(read_table(spark, source, "order_line"), settings)
    weekly_sales = (
        lines.filter(col("sku_id").isNotNull() & (col("piece_cnt") > 0))
        .groupBy("sku_id", trunc("payment_confirm_date", "week"))
        .agg(
            F.sum("piece_cnt").alias("pieces"),
            F.sum(col("sku_gmv_price") * col("piece_cnt")).alias("paid"),
        )
        .withColumn("price", safe_divide("paid", "pieces"))
    )
    max_price_week, min_price_week = (
        agg_fn(struct("paid", "pieces"), "price") for agg_fn in (max_by, min_by)
    )
    # Cross-multiply as decimals so that rounding does not affect a price range of exactly 1%.
    high = max_price_week.paid * min_price_week.pieces
    low = min_price_week.paid * max_price_week.pieces
    price_varies = high * 100 > low * (100 + MIN_PRICE_RANGE_PERCENT)
    regression_fns = {"elasticity": regr_slope, "intercept": regr_intercept}
    return (
        weekly_sales.groupBy("sku_id")
        .agg(
            F.count("*").alias("weeks"),
            *(
                agg_fn(log("pieces"), log("price")).alias(name)
                for name, agg_fn in regression_fns.items()
            ),
            (price_varies & (F.min("pieces") < F.max("pieces"))).alias("varies"),
        )
        .filter(col("varies") & (col("weeks") >= MIN_PRICED_WEEKS))
        .withColumns(
            {
                name: when(F.abs(name) <= EPSILON, 0.0).otherwise(col(name))
                for name in regression_fns
            }
        )
        .drop("varies")
    )
