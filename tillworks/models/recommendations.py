"""Collaborative-filtering SKU recommendations, weighted by recent popularity.

Two SKUs are similar if the same members bought them. The SKU co-occurrence matrix is never built: its
leading directions, the *latent factors*, are found by subspace iteration (Halko, Martinsson and Tropp,
"Finding Structure with Randomness", 2011). The model is a DataFrame with one row per SKU, whatever the
SKU count; only a factor-by-factor Gram matrix is collected to the driver. Scoring is done in blocks.

The UDFs are closures over numpy arrays, so executors do not need this package installed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sqrt,
    transform,
)

from tillworks.functions.filters import is_before
from tillworks.operators.sizing import broadcast_if_small
from tillworks.operators.skew import HotKeys
from tillworks.plans.lines import member_lines
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.scratch import materialize
from tillworks.sources.warehouse import read_table

NUM_FACTORS = 32
NUM_ITERATIONS = 4
TREND_HALF_LIFE_DAYS = 45
# Minimum affinity for every member-SKU pair, so ranking falls back to popularity when the factors give no signal.
BASE_AFFINITY = 0.1
# Components with less than this fraction of the largest variance are treated as rounding noise.
VARIANCE_EPSILON = 1e-10
SCORES_PER_BATCH = 2_000_000


def _build_factor_array(template: str) -> Column:
    return expr(f"array({', '.join(template.format(i) for i in range(NUM_FACTORS))})")


def _with_item_factors(skus: DataFrame) -> DataFrame:
    """Replace the `image` matrix with `signals`, an orthonormal basis of its columns, damped per SKU."""
    gram_rows = (
        skus.select("image", posexplode("image"))
        .groupBy("pos")
        .agg(_build_factor_array("sum(col * image[{}])"))
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        [row[1] for row in sorted(gram_rows.collect())]
    )
    is_significant = eigenvalues > VARIANCE_EPSILON * eigenvalues.max()
    basis = (
        eigenvectors
        * is_significant
        / np.sqrt(np.where(is_significant, eigenvalues, 1))
    )

    @arrow_udf("array<double>")
    def project_factors(image: pa.Array, damping: pa.Array) -> pa.Array:
        projected = (
            image.flatten().to_numpy().reshape(len(image), -1)
            @ basis
            * damping.to_numpy()[:, None]
        )
        return pa.FixedSizeListArray.from_arrays(
            projected.reshape(-1), len(basis)
        ).cast(pa.list_(pa.float64()))

    return skus.withColumn("signals", project_factors("image", "damping")).drop("image")


def compute_member_factors(
    purchases: DataFrame, model: DataFrame, hot_keys: HotKeys, *extra_aggs: Column
) -> DataFrame:
    """Compute each member's factor vector (`taste`) as the mean item factors (`signals`) of their purchased SKUs."""
    joined_df = hot_keys.join(
        purchases,
        broadcast_if_small(model.select("sku_id", "signals")),
        on="sku_id",
        how="inner",
    )
    return joined_df.groupBy("kyid").agg(
        _build_factor_array("avg(signals[{}])").alias("taste"), *extra_aggs
    )


def train(purchases: DataFrame, assortment: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add `signals` and `appeals` to `assortment` (sku_id, owners, ...), fitted on distinct (kyid, sku_id) `purchases`.

    Member-SKU affinity is the dot product of `taste` and `appeals`, and is about 1 for a SKU of average interest.
    """
    mean_owners, total_owners = assortment.agg(avg("owners"), F.sum("owners")).first()
    # Down-weight best sellers, which co-occur with everything, without over-weighting rarely bought SKUs.
    skus = assortment.withColumn("damping", 1 / sqrt(col("owners") + mean_owners))
    skus = skus.withColumn(
        "image", _build_factor_array("sqrt(owners) * xxhash64({}, sku_id) / pow(2, 63)")
    )
    for _ in range(NUM_ITERATIONS):
        skus = materialize(_with_item_factors(skus))
        # Multiply the co-occurrence matrix, minus its diagonal, by the item factors. Each member's weights sum to 1.
        member_factors = compute_member_factors(
            purchases, skus, hot_keys, (1 / count("*")).alias("vote")
        )
        buyers_by_sku = hot_keys.join(
            purchases, member_factors, on="kyid", how="inner"
        ).groupBy("sku_id")
        sums = buyers_by_sku.agg(
            _build_factor_array("sum(taste[{}])").alias("sums"),
            F.sum("vote").alias("votes"),
        )
        image = _build_factor_array("damping * (sums[{0}] - votes * signals[{0}])")
        skus = materialize(
            skus.join(sums, "sku_id").select(*skus.columns, image.alias("image"))
        )
    scoring_factors = transform(
        "image", lambda value: value / col("damping") * total_owners / col("owners")
    )
    return skus.select(*assortment.columns, "signals", scoring_factors.alias("appeals"))


def recommend(
    members: DataFrame, model: DataFrame, top: int, block_size: int
) -> DataFrame:
    """Return each member's `top` highest-scoring unpurchased SKUs. `members` is materialized (kyid, taste, owned).

    Each task scores a block of members against a block of SKUs and emits only that block's top candidates.
    """

    def score_block(member_block: pa.Table, sku_block: pa.Table) -> pa.Table:
        def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
            return column.combine_chunks().flatten().to_numpy().reshape(-1, NUM_FACTORS)

        sku_block = sku_block.sort_by("sku_id")
        sku_ids = sku_block["sku_id"].to_numpy()
        trend = sku_block["trend"].to_numpy()
        factors = to_matrix(sku_block["appeals"])
        results = [
            pa.table(
                {
                    "kyid": member_block["kyid"][:0],
                    "sku_id": sku_ids[:0],
                    "score": trend[:0],
                }
            )
        ]
        batch_size = max(1, SCORES_PER_BATCH // max(len(sku_ids), 1))
        k = min(top, len(sku_ids))
        for start in range(0, len(member_block) if k else 0, batch_size):
            batch = member_block.slice(start, batch_size)
            # Cast to float32 to mask rounding differences that depend on the block shape.
            scores = (
                (np.maximum(to_matrix(batch["taste"]) @ factors.T, 0) + BASE_AFFINITY)
                * trend
            ).astype("float32")
            owned = batch["owned"].combine_chunks()
            owned_ids = owned.flatten().to_numpy()
            owner_idx = np.repeat(np.arange(len(batch)), owned.value_lengths())
            in_block = np.isin(owned_ids, sku_ids)
            scores[
                owner_idx[in_block], np.searchsorted(sku_ids, owned_ids[in_block])
            ] = -1
            # The score's bit pattern preserves its sort order; the low 32 bits break ties by smaller SKU ID.
            sort_keys = (scores.view("int32").astype("int64") << 32) - np.arange(
                len(sku_ids)
            )
            top_k_idx = np.argpartition(sort_keys, -k)[:, -k:]
            member_idx, candidate_idx = np.nonzero(
                np.take_along_axis(scores, top_k_idx, 1) >= 0
            )
            sku_idx = top_k_idx[member_idx, candidate_idx]
            columns = [
                batch["kyid"].take(member_idx),
                sku_ids[sku_idx],
                scores[member_idx, sku_idx].astype("float64"),
            ]
            results.append(pa.table(columns, schema=results[0].schema))
        return pa.concat_tables(results)

    def assign_blocks(
        df: DataFrame, key: str, hashed_dim: str, replicated_dim: str
    ) -> DataFrame:
        block_ids = explode(sequence(lit(0), lit(num_blocks[replicated_dim] - 1)))
        return df.withColumn(
            hashed_dim, pmod(F.hash(key), lit(num_blocks[hashed_dim]))
        ).withColumn(replicated_dim, block_ids)

    num_blocks = {
        "members": math.ceil(members.count() / block_size),
        "skus": math.ceil(model.count() / block_size),
    }
    member_blocks = assign_blocks(members, "kyid", "members", "skus").groupBy(
        *num_blocks
    )
    sku_blocks = assign_blocks(
        model.select("sku_id", "trend", "appeals"), "sku_id", "skus", "members"
    ).groupBy(*num_blocks)
    candidates = member_blocks.cogroup(sku_blocks).applyInArrow(
        score_block, "kyid string, sku_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("kyid").orderBy(desc("score"), "sku_id")
    )
    return candidates.select("kyid", rank.alias("rec_rank"), "sku_id", "score").filter(
        col("rec_rank") <= top
    )


def sku_recommendations(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    top: int = 10,
    block_size: int = 20_000,
) -> DataFrame:
    """Recommend unpurchased SKUs to each member, using a model trained on all purchases before this year.

    `block_size` is the number of members and of SKUs in each scoring block. It does not affect the result.
    """
    as_of = settings.this_year.days.start
    purchases = materialize(
        member_lines(read_table(spark, source, "order_line"), settings)
        .filter(is_before("payment_confirm_time", as_of) & col("sku_id").isNotNull())
        .groupBy("kyid", "sku_id")
        .agg(F.max("payment_confirm_date").alias("last_bought"))
    )
    recency = F.pow(0.5, datediff(lit(as_of), "last_bought") / TREND_HALF_LIFE_DAYS)
    assortment = materialize(
        purchases.groupBy("sku_id").agg(
            count("*").alias("owners"), F.sum(recency).alias("trend")
        )
    )
    sku_count, total_trend = assortment.agg(count("*"), F.sum("trend")).first()
    if not sku_count:
        return spark.createDataFrame(
            [], "kyid string, rec_rank int, sku_id bigint, score double"
        )
    purchases = purchases.drop("last_bought")
    hot_keys = HotKeys.find(purchases, "kyid", "sku_id")
    model = train(
        purchases,
        assortment.withColumn("trend", col("trend") / (total_trend or 1.0)),
        hot_keys,
    )
    members = materialize(
        compute_member_factors(
            purchases, model, hot_keys, collect_list("sku_id").alias("owned")
        )
    )
    return recommend(members, model, top, block_size)
