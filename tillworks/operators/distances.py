"""Multi-source shortest paths, in a number of iterations that is logarithmic in chain length.

The input graph is `links`: materialized, distinct (node, tie) rows, where nodes sharing a `tie` form a group of
mutual neighbours. Each group is also a vertex, half a hop from its nodes, which avoids pairwise expansion.

Each iteration propagates known distances along the edges and contracts low-degree vertices, replacing each
with shortcut edges between its neighbours (based on Miller and Reif, "Parallel Tree Contraction", 1985).
This shrinks every chain, tree and ladder graph by a constant fraction. Once distances converge, the vertices
are restored in reverse order, and each gets its distance from its former neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    isnull,
    lit,
    struct,
    xxhash64,
)

from tillworks.operators.skew import HotKeys
from tillworks.session import run_in_parallel
from tillworks.sources.scratch import ScratchDirectory

# Contracting a vertex with up to three neighbours adds no more edges than it removes.
MAX_CONTRACTION_DEGREE = 3


def find_nearest_origins(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Return (node, origin, hops) for nodes reachable from `origins` (node), using the smallest origin if equidistant."""
    spark = links.sparkSession
    dtypes = dict(links.dtypes)

    def make_vertex(kind: str) -> Column:
        return struct(
            *(
                name if name == kind else lit(None).cast(dtypes[name]).alias(name)
                for name in dtypes
            )
        )

    scratch_dirs = [ScratchDirectory(spark, "distances") for _ in range(2)]
    forward_edges = links.select(
        make_vertex("node").alias("vertex"),
        make_vertex("tie").alias("other"),
        lit(1).alias("length"),
    )
    edges = scratch_dirs[0].hold(
        forward_edges.union(forward_edges.select("other", "vertex", "length"))
    )
    initial_path = struct(lit(0).alias("length"), col("node").alias("origin")).alias(
        "way"
    )
    paths = scratch_dirs[1].hold(
        origins.select(
            make_vertex("node").alias("vertex"),
            initial_path,
            lit(True).alias("improved"),
        )
    )

    contractions = []
    while not paths.filter("improved").isEmpty():
        hot = HotKeys.find(edges, "vertex", "other")
        scratch_dir = ScratchDirectory(spark, "distances")
        low_degree_edges = scratch_dir.hold(
            _thin_vertices(edges, hot, seed=len(contractions))
        )
        contractions.append((scratch_dir, low_degree_edges))
        previous_dirs = scratch_dirs
        scratch_dirs = [ScratchDirectory(spark, "distances") for _ in range(2)]
        pending_writes = zip(
            scratch_dirs,
            (
                _contract_vertices(edges, low_degree_edges),
                _relax_paths(paths, edges, hot),
            ),
        )
        edges, paths = run_in_parallel(
            spark, lambda pair: pair[0].hold(pair[1]), pending_writes
        )
        for scratch_dir in previous_dirs:
            scratch_dir.discard()
    for scratch_dir, low_degree_edges in reversed(contractions):
        paths = scratch_dirs[1].hold(
            _select_shortest_paths(
                _extend_paths(
                    paths, low_degree_edges, HotKeys.find(low_degree_edges, "other")
                )
            )
        )
        scratch_dir.discard()
    scratch_dirs[0].discard()
    hops = (col("way.length") / 2).cast("int").alias("hops")
    return _select_shortest_paths(paths.filter(col("vertex.node").isNotNull())).select(
        "vertex.node", "way.origin", hops
    )


def _extend_paths(paths: DataFrame, edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Return the candidate paths to each vertex through its neighbours."""
    joined = hot.join(
        edges,
        paths.select(col("vertex").alias("other"), "way"),
        on="other",
        how="inner",
    )
    extended_path = col("way").withField("length", col("way.length") + col("length"))
    return joined.select("vertex", extended_path.alias("way"))


def _select_shortest_paths(paths: DataFrame, *extra_aggs: Column) -> DataFrame:
    return paths.groupBy("vertex").agg(F.min("way").alias("way"), *extra_aggs)


def _relax_paths(paths: DataFrame, edges: DataFrame, hot: HotKeys) -> DataFrame:
    known_paths = paths.select("vertex", "way", col("way").alias("known"))
    candidates = known_paths.unionByName(
        _extend_paths(paths, edges, hot), allowMissingColumns=True
    )
    return _select_shortest_paths(
        candidates, (~F.min("way").eqNullSafe(F.min("known"))).alias("improved")
    )


def _thin_vertices(edges: DataFrame, hot: HotKeys, seed: int) -> DataFrame:
    """Return the edges of an independent set of low-degree vertices, choosing `tie` vertices first, then by hash."""

    def get_priority(endpoint: str) -> Column:
        vertex_hash = xxhash64(lit(seed), endpoint).alias("lot")
        return struct(
            isnull(f"{endpoint}.tie").alias("is_node"),
            vertex_hash,
            col(endpoint).alias("id"),
        )

    low_degree_vertices = (
        edges.groupBy("vertex").count().filter(col("count") <= MAX_CONTRACTION_DEGREE)
    )
    low_degree_edges = hot.join(
        edges, low_degree_vertices, on="vertex", how="left_semi"
    )
    deferred = (
        low_degree_edges.filter(get_priority("vertex") < get_priority("other"))
        .select(col("other").alias("vertex"))
        .distinct()
    )
    return low_degree_edges.join(deferred, "vertex", "left_anti")


def _contract_vertices(edges: DataFrame, low_degree_edges: DataFrame) -> DataFrame:
    """Replace vertices with shortcut edges. Removal is keyed on both endpoints to avoid skew on high-degree vertices."""
    adjacency = low_degree_edges.groupBy("vertex").agg(
        collect_list(struct("other", "length")).alias("around")
    )
    pairs = adjacency.withColumn("one", explode("around")).withColumn(
        "two", explode("around")
    )
    shortcuts = pairs.filter("one.other != two.other").selectExpr(
        "one.other", "two.other", "one.length + two.length"
    )
    tombstones = low_degree_edges.selectExpr("vertex", "other", "0").union(
        low_degree_edges.selectExpr("other", "vertex", "0")
    )
    merged = (
        edges.union(shortcuts)
        .union(tombstones)
        .groupBy("vertex", "other")
        .agg(F.min("length").alias("length"))
    )
    return merged.filter(col("length") > 0)
