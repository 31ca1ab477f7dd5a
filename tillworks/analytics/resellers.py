"""Household clustering, reseller ring detection and analysis of purchases by known scalpers.

Accounts are linked when they share an order or a membership. Links are built from all order
lines, regardless of channel, date or flags. Lines with a null or empty kyid are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    when,
)

from tillworks.functions.measures import safe_divide, sum_sales, total
from tillworks.operators.components import build_star_edges, connected_components
from tillworks.operators.distances import find_nearest_origins
from tillworks.operators.neighbourhoods import Neighbourhoods
from tillworks.operators.skew import HotKeys, skew_join
from tillworks.plans.lines import shopper_lines
from tillworks.plans.members import scalpers
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.scratch import materialize
from tillworks.sources.warehouse import Tables, read_table, read_tables

SEED_RISK_WEIGHT = 0.5


def _get_account_lines(order_line: DataFrame) -> DataFrame:
    return order_line.filter(col("kyid") != "").withColumnRenamed("kyid", "node")


def _get_links_and_known_scalpers(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return (node, tie) links for the few orders and memberships shared across accounts, and the known scalpers."""
    hot_keys = HotKeys.find(
        tables.order_line, "parent_order_id", "member_detail_id", "platform_order_id"
    )

    def build_links(key_col: str, prefix: str) -> DataFrame:
        account_keys = hot_keys.cluster(
            _get_account_lines(tables.order_line).select("node", key_col).dropna(),
            key_col,
        ).distinct()
        shared_keys = account_keys.groupBy(key_col).count().filter(col("count") > 1)
        link_key = concat(lit(prefix), col(key_col).cast("string")).alias("tie")
        return hot_keys.join(account_keys, shared_keys, on=key_col, how="inner").select(
            "node", link_key
        )

    links = build_links("parent_order_id", "order ").union(
        build_links("member_detail_id", "member ")
    )
    return materialize(links), _get_account_lines(scalpers(tables, hot_keys))


def scalper_sku_exposure(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each SKU's units sold to known scalpers, including on unflagged orders, and its non-scalper sales."""
    tables = read_tables(spark, source, "order_line", "scalper_order")
    hot_keys = HotKeys.find(tables.order_line, "kyid", "platform_order_id")
    lines = shopper_lines(tables.order_line, settings).filter(col("sku_id").isNotNull())
    is_scalper = col("is_scalper").isNotNull()
    return (
        hot_keys.join(lines, scalpers(tables, hot_keys), on="kyid")
        .groupBy("sku_id")
        .agg(
            total("piece_cnt").alias("pieces"),
            sum_sales().alias("total_sales"),
            count_distinct(when(is_scalper, col("kyid"))).alias("scalpers"),
            total("piece_cnt", is_scalper).alias("scalper_pieces"),
            sum_sales(where=~is_scalper).alias("clean_sales"),
        )
        .withColumn("scalper_share", safe_divide("scalper_pieces", "pieces"))
    )


def shopper_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster accounts into households or rings using connected components over shared memberships.

    The cluster ID is the smallest kyid in the cluster.
    """
    lines = _get_account_lines(read_table(spark, source, "order_line"))
    account_memberships = materialize(
        lines.select("node", col("member_detail_id").alias("tie")).distinct()
    )
    links = account_memberships.filter(col("tie").isNotNull())
    # Assign each membership to its smallest kyid so it is counted only once in its cluster.
    assigned_memberships = links.groupBy("tie").agg(
        F.min("node").alias("node"), lit(1).alias("anchored")
    )
    accounts = materialize(
        account_memberships.unionByName(assigned_memberships, allowMissingColumns=True)
        .groupBy("node")
        .agg(total("anchored").alias("anchored"))
        .join(connected_components(build_star_edges(links)), "node", "left")
        .select(
            col("node").alias("kyid"),
            coalesce("root", "node").alias("cluster_id"),
            "anchored",
        )
    )
    clusters = accounts.groupBy("cluster_id").agg(
        count("*").alias("cluster_shoppers"),
        total("anchored").alias("cluster_memberships"),
    )
    return skew_join(accounts, clusters, on="cluster_id", how="inner").select(
        "kyid", *clusters.columns
    )


def scalper_ring_distance(spark: SparkSession, source: str) -> DataFrame:
    """Return known scalpers and all accounts reachable from them, with the nearest scalper and hop count."""
    tables = read_tables(spark, source, "order_line", "scalper_order")
    distances = find_nearest_origins(*_get_links_and_known_scalpers(tables))
    return distances.select(
        col("node").alias("kyid"), "hops", col("origin").alias("nearest_scalper")
    )


def scalper_risk_spread(spark: SparkSession, source: str, steps: int = 8) -> DataFrame:
    """Score every account from 0 to 1 by propagating risk from known scalpers through the account graph.

    The seed score is 1 for known scalpers and 0 otherwise. Each iteration sets an account's risk to
    half its seed score plus half its neighbours' mean risk. Isolated accounts keep their seed score
    and are excluded from the iterations.
    """
    tables = read_tables(spark, source, "order_line", "scalper_order")
    links, known_scalpers = _get_links_and_known_scalpers(tables)
    neighbourhoods = Neighbourhoods(links)
    seed_accounts = materialize(known_scalpers)

    def with_seed_score(accounts: DataFrame) -> DataFrame:
        seed_score = col("is_scalper").isNotNull().cast("int")
        return (
            accounts.join(seed_accounts, "node", "left")
            .withColumn("listed", seed_score)
            .drop("is_scalper")
        )

    degrees = neighbourhoods.sum(links.select("node", lit(1).alias("value")).distinct())
    linked_accounts = materialize(
        with_seed_score(degrees.withColumnRenamed("value", "neighbours"))
    )
    risk_scores = linked_accounts.withColumn("risk", col("listed").cast("double"))
    weighted_risk = SEED_RISK_WEIGHT * col("listed") + (1 - SEED_RISK_WEIGHT) * col(
        "value"
    ) / col("neighbours")
    clamped_risk = least(greatest(weighted_risk, lit(0.0)), lit(1.0))
    for _ in range(steps):
        neighbour_risk_sums = neighbourhoods.sum(
            risk_scores.select("node", col("risk").alias("value"))
        )
        risk_scores = materialize(
            linked_accounts.join(neighbour_risk_sums, "node")
            .withColumn("risk", clamped_risk)
            .drop("value")
        )
    return (
        with_seed_score(_get_account_lines(tables.order_line).select("node").distinct())
        .join(risk_scores.drop("listed"), "node", "left")
        .select(
            col("node").alias("kyid"),
            "listed",
            coalesce("neighbours", lit(0)).alias("neighbours"),
            coalesce("risk", "listed").alias("risk"),
        )
    )
