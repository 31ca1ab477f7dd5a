"""Find cliques near the centroids of vector clusters, whose members are all linked and need no pairwise comparison.

Two vectors within half the threshold angle of the same centroid are within the threshold angle of each other.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    zip_with,
)

from tillworks.llm.arrays import (
    from_list_array,
    get_row_indices,
    row_sums,
    to_list_array,
)
from tillworks.llm.corpus import stored
from tillworks.llm.tasks import Batches, map_batches
from tillworks.operators.skew import skew_join

# Safety margin, well above the floating-point error of a cosine similarity.
EPSILON = 1e-9


def find_core_cliques(members_df: DataFrame, min_cosine: float) -> DataFrame:
    """Return (node, links, clique) for rows of `members_df` (crowd, node, copies, embedding) near their centroid.

    `crowd` is the cluster id, and `clique` is the smallest node in the clique. Every pair in a clique has a
    cosine similarity of at least `min_cosine`. `links` sums the `copies` of the clique's other nodes.
    This holds for any clustering; a dispersed cluster just yields a small clique.
    """
    normalised_df = stored(_normalise_embeddings(members_df))
    coordinates_df = normalised_df.select(
        "crowd", posexplode("unit").alias("axis", "part")
    )
    sums_df = coordinates_df.groupBy("crowd", "axis").agg(F.sum("part").alias("part"))
    centroids_df = sums_df.groupBy("crowd").agg(
        sort_array(collect_list(struct("axis", "part")))["part"].alias("centre"),
        sqrt(F.sum(col("part") ** 2)).alias("norm"),
    )
    joined_df = skew_join(
        normalised_df, centroids_df.filter(col("norm") > 1), on="crowd", how="inner"
    )
    products = zip_with("unit", "centre", lambda x, y: x * y)
    centroid_similarity = try_divide(
        aggregate(products, lit(0.0), lambda acc, x: acc + x), "norm"
    )
    core_members_df = stored(
        joined_df.filter(
            centroid_similarity > math.sqrt((1 + min_cosine) / 2) + EPSILON
        ).select("crowd", "node", "copies")
    )
    cliques_df = core_members_df.groupBy("crowd").agg(
        F.sum("copies").alias("size"), F.min("node").alias("clique")
    )
    link_count = (col("size") - col("copies")).alias("links")
    return stored(
        skew_join(core_members_df, cliques_df, on="crowd", how="inner").select(
            "node", link_count, "clique"
        )
    )


def _normalise_embeddings(members_df: DataFrame) -> DataFrame:
    def normalise_batches(batches: Batches) -> Batches:
        for batch in batches:
            values, offsets = from_list_array(batch["embedding"])
            values = values.astype(np.float64)
            row_indices = get_row_indices(offsets)
            # Scale by the maximum absolute value first to avoid overflow when squaring.
            values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[row_indices]
            values /= np.sqrt(row_sums(values**2, offsets))[row_indices]
            yield batch.select(["crowd", "node", "copies"]).append_column(
                "unit", to_list_array(values, offsets)
            )

    return map_batches(
        members_df,
        normalise_batches,
        "crowd long, node long, copies long, unit array<double>",
    )
