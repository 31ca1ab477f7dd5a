"""Market basket analysis and next-purchase transitions.

Each order is aggregated to its distinct SKUs or product lines, so basket size is bounded by the
product assortment regardless of the number of order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    size,
    sort_array,
)

from tillworks.functions.measures import safe_divide, total
from tillworks.operators import itemsets
from tillworks.operators.lookups import with_product
from tillworks.operators.skew import HotKeys
from tillworks.plans import history
from tillworks.plans.lines import history_lines, sales_lines
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.scratch import materialize
from tillworks.sources.warehouse import read_table, read_tables


def _aggregate_baskets(
    spark: SparkSession, source: str, settings: Settings
) -> tuple[DataFrame, int]:
    """Return distinct baskets weighted by order count, and the total number of orders with at least one SKU."""
    lines = sales_lines(read_table(spark, source, "order_line"), settings).filter(
        col("sku_id").isNotNull()
    )
    orders = lines.groupBy("parent_order_id").agg(
        sort_array(collect_set("sku_id")).alias("items")
    )
    baskets = materialize(orders.groupBy("items").agg(count("*").alias("weight")))
    return baskets, baskets.agg(total("weight")).first()[0]


def basket_sku_pairs(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    min_baskets: int = 2,
) -> DataFrame:
    """Return SKU pairs that co-occur in at least `min_baskets` orders, with confidence in both directions and lift."""
    baskets, order_count = _aggregate_baskets(spark, source, settings)
    item_counts = itemsets.count_items(baskets)
    return (
        itemsets.frequent_pairs(baskets, min_baskets)
        .toDF("sku_a", "sku_b", "pair_baskets")
        .join(item_counts.toDF("sku_a", "with_a"), "sku_a")
        .join(item_counts.toDF("sku_b", "with_b"), "sku_b")
        .select(
            "sku_a",
            "sku_b",
            "pair_baskets",
            safe_divide("pair_baskets", "with_a").alias("confidence_a_to_b"),
            safe_divide("pair_baskets", "with_b").alias("confidence_b_to_a"),
            (
                col("pair_baskets")
                * float(order_count)
                / (col("with_a").cast("double") * col("with_b"))
            ).alias("lift"),
        )
    )


def frequent_sku_bundles(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    min_baskets: int = 3,
    one_in: int = 10_000,
) -> DataFrame:
    """Return itemsets of two or more SKUs with support of at least 1 / `one_in` and at least `min_baskets` orders."""
    baskets, order_count = _aggregate_baskets(spark, source, settings)
    return itemsets.frequent_sets(
        baskets, max(min_baskets, -(-order_count // one_in))
    ).select(
        array_join(col("items").cast("array<string>"), ",").alias("bundle"),
        size("items").alias("sku_count"),
        col("baskets").alias("basket_count"),
        safe_divide("baskets", lit(order_count)).alias("support"),
    )


def product_line_transitions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count transitions between product lines across each member's consecutive orders."""
    tables = read_tables(spark, source, "order_line", "product")
    lines = with_product(
        history_lines(tables.order_line, settings), tables.product, "cn_line"
    )
    orders = history.shopper_orders(
        lines, collect_set("cn_line").alias("product_lines")
    )
    return (
        history.rank_orders(
            orders,
            HotKeys.find(tables.order_line, "kyid"),
            look_ahead=["product_lines"],
        )
        .withColumn("from_line", explode("product_lines"))
        .withColumn("to_line", explode("next_product_lines"))
        .groupBy("from_line", "to_line")
        .agg(count("*").alias("transitions"), count_distinct("kyid").alias("shoppers"))
        .withColumn(
            "share",
            safe_divide(
                "transitions",
                F.sum("transitions").over(Window.partitionBy("from_line")),
            ),
        )
    )
