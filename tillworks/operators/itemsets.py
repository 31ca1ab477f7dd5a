"""Frequent itemset mining with exact support counts.

Each basket row has `items`, a sorted array without duplicates, and `weight`, the number of
orders with exactly those items. Only frequent itemsets are extended, one item at a time,
which avoids enumerating every subset of a basket.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from tillworks.operators.sizing import broadcast_if_small
from tillworks.operators.skew import skew_join
from tillworks.session import SHUFFLE_PARTITIONS_KEY
from tillworks.sources.scratch import materialize

WIDE_BASKET = 256


def count_items(baskets: DataFrame) -> DataFrame:
    """Return (item, baskets) with the number of baskets containing each item."""
    return (
        baskets.select(explode("items").alias("item"), "weight")
        .groupBy("item")
        .agg(_sum_basket_weights())
    )


def _sum_basket_weights() -> Column:
    return F.sum("weight").alias("baskets")


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Append each item but the last to the `chosen` prefix, keeping the suffix after it as `items`."""
    exploded = prefixes.select("*", posexplode("items").alias("place", "item"))
    return exploded.filter(col("place") + 1 < size("items")).select(
        array_append("chosen", col("item")).alias("chosen"),
        F.slice("items", col("place") + 2, size("items")).alias("items"),
        "weight",
    )


def _init_prefixes(baskets: DataFrame) -> DataFrame:
    empty_prefix = F.slice("items", 1, 0)
    return _extend_prefixes(baskets.withColumn("chosen", empty_prefix))


def _count_extensions(prefixes: DataFrame) -> DataFrame:
    extended = prefixes.select("chosen", explode("items").alias("item"), "weight")
    return extended.groupBy("chosen", "item").agg(_sum_basket_weights())


def _generate_pairs(baskets: DataFrame) -> DataFrame:
    """Generate each basket's pairs whose first item is at positions `first_place` to `first_place` + WIDE_BASKET - 1."""
    first_items = baskets.select(
        "*",
        posexplode(F.slice("items", "first_place", WIDE_BASKET)).alias(
            "place", "item_a"
        ),
    )
    suffix = F.slice("items", col("first_place") + col("place") + 1, size("items"))
    return first_items.select("item_a", explode(suffix).alias("item_b"), "weight")


def frequent_pairs(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return (item_a, item_b, baskets) with item_a < item_b, for pairs in at least `min_baskets` baskets.

    Pairs are aggregated map-side, so only partial sums are shuffled. `baskets` is read
    several times, so it should be materialized.
    """
    is_wide = size("items") > WIDE_BASKET
    narrow_baskets = baskets.filter(~is_wide).withColumn("first_place", lit(1))
    wide_baskets = baskets.filter(is_wide)
    if wide_baskets.isEmpty():
        pairs = (
            _generate_pairs(narrow_baskets)
            .groupBy("item_a", "item_b")
            .agg(_sum_basket_weights())
        )
    else:
        frequent_items = count_items(baskets).filter(col("baskets") >= min_baskets)
        pairs = _pairs_with_wide_baskets(
            narrow_baskets,
            _filter_basket_items(wide_baskets, frequent_items),
            min_baskets,
        )
    return pairs.filter(col("baskets") >= min_baskets)


def _filter_basket_items(baskets: DataFrame, allowed_items: DataFrame) -> DataFrame:
    """Assign each basket a `basket` ID and filter its items to `allowed_items`."""
    baskets_with_id = materialize(
        baskets.withColumn("basket", monotonically_increasing_id())
    )
    items = baskets_with_id.select("basket", "weight", explode("items").alias("item"))
    items = skew_join(items, allowed_items, on="item", how="left_semi")
    return materialize(
        items.groupBy("basket", "weight").agg(
            sort_array(collect_list("item")).alias("items")
        )
    )


def _pairs_with_wide_baskets(
    narrow_baskets: DataFrame, wide_baskets: DataFrame, min_baskets: int
) -> DataFrame:
    """Count item pairs, splitting wide baskets into blocks that are distributed across tasks.

    A basket with weight below `min_baskets` cannot make a pair frequent on its own. The widest
    such basket skips pair generation and only adds its weight to pairs found in other baskets.
    """
    widest_basket = (
        wide_baskets.filter(col("weight") < min_baskets)
        .orderBy(size("items").desc(), "basket")
        .limit(1)
    )
    blocks = (
        wide_baskets.join(widest_basket, "basket", "left_anti")
        .withColumn(
            "first_place", explode(sequence(lit(1), size("items"), lit(WIDE_BASKET)))
        )
        .repartition(
            int(wide_baskets.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)),
            "basket",
            "first_place",
        )
    )
    pairs = (
        _generate_pairs(narrow_baskets.unionByName(blocks.drop("basket")))
        .groupBy("item_a", "item_b")
        .agg(_sum_basket_weights())
    )
    for side in ("a", "b"):
        widest_items = widest_basket.select(
            explode("items").alias(f"item_{side}"), col("weight").alias(f"extra_{side}")
        )
        pairs = pairs.join(widest_items, f"item_{side}", "left")
    extra_weight = when(col("extra_a") == col("extra_b"), col("extra_a")).otherwise(0)
    return pairs.select(
        "item_a", "item_b", (col("baskets") + extra_weight).alias("baskets")
    )


def frequent_sets(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return (items, baskets) for every itemset of two or more items found in at least `min_baskets` baskets."""
    pairs = frequent_pairs(baskets, min_baskets)
    level = materialize(
        pairs.select(
            array("item_a").alias("chosen"), col("item_b").alias("item"), "baskets"
        )
    )
    levels = [level]
    prefixes = _init_prefixes(baskets.filter(size("items") > 2))
    # A frequent itemset of k + 1 items has k + 1 frequent subsets of k items.
    while level.count() >= len(levels) + 2:
        extensions = level.groupBy("chosen").agg(collect_list("item").alias("frequent"))
        candidates = skew_join(
            prefixes, broadcast_if_small(extensions), on="chosen", how="inner"
        )
        extended = _extend_prefixes(
            candidates.select(
                "chosen", array_intersect("items", "frequent").alias("items"), "weight"
            )
        )
        prefixes = materialize(
            extended.groupBy("chosen", "items").agg(F.sum("weight").alias("weight"))
        )
        level = materialize(
            _count_extensions(prefixes).filter(col("baskets") >= min_baskets)
        )
        levels.append(level)
    itemsets = reduce(DataFrame.unionByName, levels)
    return itemsets.select(
        array_append("chosen", col("item")).alias("items"), "baskets"
    )
