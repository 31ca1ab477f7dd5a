"""Approximate aggregations using mergeable sketches, which shuffle bounded-size summaries instead of shopper rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from tillworks.functions.measures import sum_sales
from tillworks.operators.lookups import on_calendar_days
from tillworks.operators.sizing import broadcast_if_small
from tillworks.plans.lines import sales_lines, shopper_lines
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.scratch import materialize
from tillworks.sources.sinks import resolve_output_location, overwrite_table
from tillworks.sources.warehouse import Tables, read_table, read_tables

# Log2 of the sketch sizes, giving standard errors of 0.8% for reach and 0.4% for overlaps.
REACH_PRECISION = 14
OVERLAP_PRECISION = 16
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A frequent-items sketch that tracks k items overestimates a count by less than 3 n / k.
COUNTERS_PER_HEAVY_BUYER = 8
# Pre-merge sketches in groups of this many input partitions, so no single task receives them all.
MERGE_FAN_IN = 512


def _merge_group_id() -> Column:
    return floor(spark_partition_id() / MERGE_FAN_IN)


def _get_audience_lines(tables: Tables, settings: Settings) -> DataFrame:
    """Join shopper order lines to their product lines. `kyid` is hashed because sketches skip empty strings."""
    product_lines = broadcast_if_small(
        tables.product.select("sku_id", "cn_line").dropna()
    )
    lines = shopper_lines(tables.order_line, settings).join(product_lines, "sku_id")
    return lines.withColumn("shopper", xxhash64("kyid"))


def build_monthly_audience_sketches(tables: Tables, settings: Settings) -> DataFrame:
    """Build one HyperLogLog `audience` sketch per product line and retail month."""
    lines = on_calendar_days(
        _get_audience_lines(tables, settings), tables.retail_calendar
    )
    audience_sketch = hll_sketch_agg("shopper", REACH_PRECISION).alias("audience")
    return lines.groupBy("cn_line", "trans_year", "trans_month").agg(audience_sketch)


def estimate_reach(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct shoppers per month, per year (null month) and overall (null year) from monthly sketches."""
    shopper_estimate = hll_sketch_estimate(hll_union_agg("audience")).alias("shoppers")
    group_cols = ["cn_line", "trans_year", "trans_month"]
    return monthly_sketches.groupingSets(
        [group_cols[:1], group_cols[:2], group_cols], *group_cols
    ).agg(shopper_estimate)


def approx_shopper_reach(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Write monthly audience sketches to `target` and use them to estimate distinct shoppers per product line."""
    tables = read_tables(spark, source, "order_line", "product", "retail_calendar")
    return estimate_reach(
        overwrite_table(
            build_monthly_audience_sketches(tables, settings),
            resolve_output_location(spark, source, target, "audiences"),
        )
    )


def approx_product_line_overlap(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the size of the shopper union and intersection for each pair of product lines."""
    tables = read_tables(spark, source, "order_line", "product")
    audience_sketches = materialize(
        _get_audience_lines(tables, settings)
        .withColumn("merge_group", _merge_group_id())
        .groupBy("cn_line", "merge_group")
        .agg(theta_sketch_agg("shopper", OVERLAP_PRECISION).alias("audience"))
        .groupBy("cn_line")
        .agg(theta_union_agg("audience", OVERLAP_PRECISION).alias("audience"))
    )
    # Generating all pairs is cheap: the input is a few dozen product line names, not shoppers or order lines.
    product_line_names = audience_sketches.agg(
        sort_array(collect_list("cn_line")).alias("names")
    )
    remaining_names = F.slice("names", col("place") + 2, size("names"))
    pairs = product_line_names.select(
        "names", posexplode("names").alias("place", "line_a")
    )
    pairs = pairs.select("line_a", explode(remaining_names).alias("line_b"))
    union_estimate = theta_sketch_estimate(
        theta_union("audience_a", "audience_b", OVERLAP_PRECISION)
    )
    intersection_estimate = theta_sketch_estimate(
        theta_intersection("audience_a", "audience_b")
    )
    return (
        pairs.join(audience_sketches.toDF("line_a", "audience_a"), "line_a")
        .join(audience_sketches.toDF("line_b", "audience_b"), "line_b")
        .select(
            "line_a",
            "line_b",
            union_estimate.alias("either_shoppers"),
            intersection_estimate.alias("both_shoppers"),
        )
        .withColumn("both_shoppers", least("both_shoppers", "either_shoppers"))
    )


def approx_order_value_quantiles(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate p50, p90 and p99 order values per retail year, for orders with and without a member line."""
    tables = read_tables(spark, source, "order_line", "retail_calendar")
    orders = (
        sales_lines(tables.order_line, settings)
        .groupBy("parent_order_id")
        .agg(
            sum_sales().alias("value"),
            bool_or(col("is_member").eqNullSafe(1)).alias("member_order"),
            F.min("payment_confirm_date").alias("payment_confirm_date"),
        )
    )
    quantiles = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        on_calendar_days(orders, tables.retail_calendar)
        .groupBy("trans_year", "member_order")
        .agg(
            count("*").alias("order_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def approx_heavy_buyers(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    one_in: int = 10_000,
) -> DataFrame:
    """Find accounts with at least 1 / `one_in` of marketplace order lines, without filtering on dates or flags.

    Counts are never underestimated, and are overestimated by less than half the threshold. There
    are therefore no false negatives, and no account below half the threshold is reported.
    """
    lines = read_table(spark, source, "order_line")
    lines = lines.filter(
        (col("platformid") == settings.marketplace_platform) & col("kyid").isNotNull()
    )
    max_items_tracked = COUNTERS_PER_HEAVY_BUYER * one_in
    # Group by the constant platform ID, because an ungrouped sketch merge fails on an empty partition.
    merged_sketch = (
        lines.withColumn("merge_group", _merge_group_id())
        .groupBy("platformid", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(kyid, {max_items_tracked})").alias("sketch"),
            count("*").alias("lines"),
        )
        .groupBy("platformid")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("lines").alias("total_lines"),
        )
    )
    estimated_counts = inline(
        expr(f"approx_top_k_estimate(sketch, {2 * one_in})")
    ).alias("kyid", "line_estimate")
    return merged_sketch.select(estimated_counts, "total_lines").filter(
        col("line_estimate") * one_in >= col("total_lines")
    )
