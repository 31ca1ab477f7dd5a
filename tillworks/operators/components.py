"""Connected components using iterative joins. Each iteration is materialized, so executor loss costs one iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tillworks.operators.skew import HotKeys, skew_join
from tillworks.sources.scratch import ScratchDirectory


def build_star_edges(links: DataFrame) -> DataFrame:
    """Build edges from (node, tie) rows to the minimum node of each `tie` group: one per node, not per pair."""
    min_nodes = (
        links.groupBy("tie")
        .agg(F.min("node").alias("low"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    edges = skew_join(links, min_nodes, on="tie", how="inner").select(
        col("node").alias("high"), "low"
    )
    return edges.filter(col("high") != col("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where the root is the minimum node of its component.

    Edges must have high > low. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which roughly halve every chain,
    until all components are stars.
    """
    scratch_dir = ScratchDirectory(edges.sparkSession, "edges")
    edges = scratch_dir.hold(edges.distinct())
    while not _is_star_forest(edges):
        previous_dir = scratch_dir
        scratch_dir = ScratchDirectory(edges.sparkSession, "edges")
        hot_keys = HotKeys.find(edges, "low", "high")
        edges = scratch_dir.hold(_small_star(_large_star(edges, hot_keys), hot_keys))
        previous_dir.discard()
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = hot_keys.join(
        edges, _get_min_neighbours(edges).withColumnRenamed("high", "low"), on="low"
    )
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = hot_keys.join(edges, _get_min_neighbours(edges), on="high", how="inner")
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
