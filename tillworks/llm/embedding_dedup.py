"""Find near-duplicate vectors: retrieve candidates by binary code from Hamming tables, then rerank by exact cosine.

Only the codes are shuffled to all buckets; a full vector is shuffled only to those where it has a candidate.
Near-duplicates in an oversized bucket form a clique, whose links are counted without pairwise comparison. The
bucket is then split into blocks, and each block pair not entirely within that clique is a tile for one task. Pairs
are never shuffled: a tile emits each vector's link count and one edge per vector for connected components.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from tillworks.llm.arrays import (
    from_list_array,
    binary_array_to_matrix,
    to_binary_array,
    to_list_array,
)
from tillworks.llm.binary_codes import HammingIndex, rescale_rows, normalise_rows
from tillworks.llm.cliques import find_core_cliques
from tillworks.llm.corpus import stored
from tillworks.llm.linking import build_edges, with_components
from tillworks.llm.tasks import Batches, map_batches, rebatch_by_group
from tillworks.operators.sizing import broadcast_if_small
from tillworks.operators.skew import skew_join

BUCKET_KEYS = ("table", "bucket")
TILE_KEYS = (*BUCKET_KEYS, "low_block", "high_block")


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    *,
    recall: float = 0.99,
    sample_size: int = 8_000,
    block_vectors: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each row of `embeddings` (vec_id, embedding).

    Two rows are linked if their double-precision cosine similarity is at least `min_cosine`. `n_links` counts
    a row's direct links, `component_id` is the smallest vec_id in its connected component, and `kept` is true
    if that is the row's own id. The index is fitted on at most `sample_size` vectors but covers all of them.
    There are no false positives. A pair exactly at the threshold is found with a probability of about
    `recall`, and more similar pairs with a higher probability.

    Null, empty or zero vectors, and those containing null or non-finite values, have no links. Otherwise,
    identical vectors always link, and vectors of different dimensions never do. Rows with a duplicate or null
    id each produce an output row; a component with only null ids has a null `component_id`.
    Other columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("cosine must lie in (0, 1] and recall in (0, 1)")
    cleaned_df = _nullify_invalid_embeddings(embeddings)
    index = embeddings.sparkSession.sparkContext.broadcast(
        _fit_index(cleaned_df, min_cosine, recall, sample_size, seed)
    )
    encoded_df = stored(
        _encode_embeddings(cleaned_df, index).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    digest_groups = encoded_df.dropna(subset="digest").groupBy("digest")
    digest_groups = stored(
        digest_groups.agg(F.min("node").alias("node"), count("*").alias("copies"))
    )
    deduplicated_df = encoded_df.join(
        broadcast_if_small(digest_groups.drop("digest")), "node"
    )
    links_df = _find_links(deduplicated_df, index, block_vectors)

    link_counts_df = digest_groups.join(
        links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    link_counts_df = link_counts_df.select(
        "digest", col("node").alias("original"), n_links.alias("n_links")
    ).filter("n_links > 0")
    nodes_df = stored(
        skew_join(
            encoded_df.select("node", "vec_id", "digest"), link_counts_df, on="digest"
        ).drop("digest")
    )
    edges_df = build_edges(links_df, "node", "label").union(
        build_edges(nodes_df, "node", "original")
    )
    components_df = with_components(nodes_df.fillna({"n_links": 0}), edges_df, "vec_id")
    return components_df.select("vec_id", "n_links", "component_id", "kept")


def _nullify_invalid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return (vec_id, embedding), nulling vectors that cannot be normalised. Floats are not upcast until comparison."""
    is_float = dict(embeddings.dtypes).get("embedding") == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float else "array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    valid_vector = when(is_finite & exists(vector, lambda x: x != 0), vector)
    return embeddings.select(
        col("vec_id").cast("long").alias("vec_id"), valid_vector.alias("embedding")
    )


def _fit_index(
    embeddings: DataFrame, min_cosine: float, recall: float, sample_size: int, seed: int
) -> HammingIndex:
    """Fit on distinct vectors of the most common dimension, sampled by hash to be independent of partitioning."""
    vectors_df = embeddings.dropna(subset="embedding").select(
        "embedding", xxhash64(lit(seed), "embedding").alias("draw")
    )
    dim_counts_df = vectors_df.groupBy(size("embedding").alias("length")).agg(
        approx_count_distinct("draw").alias("vectors")
    )
    most_common = dim_counts_df.orderBy(desc("vectors"), "length").first()
    if most_common is None:
        return HammingIndex.fit(np.ones((1, 1)), 1, min_cosine, recall, seed)
    is_sampled = (
        pmod("draw", lit(max(1, most_common.vectors // (2 * sample_size + 100)))) == 0
    )
    sample_df = (
        vectors_df.filter(is_sampled & (size("embedding") == most_common.length))
        .distinct()
        .orderBy("draw")
    )
    values, _ = from_list_array(
        sample_df.limit(sample_size).toArrow()["embedding"].combine_chunks()
    )
    return HammingIndex.fit(
        values.reshape(-1, most_common.length),
        most_common.vectors,
        min_cosine,
        recall,
        seed,
    )


def _encode_embeddings(embeddings: DataFrame, index: Broadcast) -> DataFrame:
    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().fill_null(0).to_numpy()
            for length in np.unique(lengths):
                sub_batch = batch.filter(lengths == length)
                digests = codes = pa.nulls(len(sub_batch), pa.binary())
                if length:
                    vectors = from_list_array(sub_batch["embedding"])[0].reshape(
                        -1, length
                    )
                    digests = [xxhash.xxh3_128_digest(vector) for vector in vectors]
                    codes = to_binary_array(
                        index.value.quantiser.codes(normalise_rows(vectors))
                    )
                new_columns = {
                    "length": np.full(len(sub_batch), length, np.int32),
                    "digest": digests,
                    "code": codes,
                }
                yield pa.record_batch(
                    {
                        "vec_id": sub_batch["vec_id"],
                        "embedding": sub_batch["embedding"],
                        **new_columns,
                    }
                )

    vector_type = dict(embeddings.dtypes)["embedding"]
    return map_batches(
        embeddings,
        encode_batches,
        f"vec_id long, embedding {vector_type}, length int, digest binary, code binary",
    )


def _find_links(
    deduplicated_df: DataFrame, index: Broadcast, block_vectors: int
) -> DataFrame:
    """Return (node, links, label) for each clique and tile in which a distinct vector has links."""
    codes_df = stored(deduplicated_df.select("node", "length", "code"))
    vectors_df = deduplicated_df.select("node", "copies", "embedding")
    entries_df = _assign_buckets(codes_df.withColumn("clique", col("node")), index)
    buckets_df = entries_df.groupBy(*BUCKET_KEYS).agg(
        count("*").alias("size"), F.min(xxhash64("node")).alias("crowd")
    )
    oversized_buckets_df = broadcast_if_small(
        stored(buckets_df.filter(col("size") > block_vectors).drop("size"))
    )
    # Near-duplicates share a bucket in some table, so almost all of them get the same minimum hash as their cluster id.
    clusters_df = (
        entries_df.join(oversized_buckets_df, [*BUCKET_KEYS])
        .groupBy("node")
        .agg(F.min("crowd").alias("crowd"))
    )
    cliques_df = find_core_cliques(
        vectors_df.join(broadcast_if_small(stored(clusters_df)), "node"),
        index.value.cosine,
    )

    codes_df = codes_df.join(
        broadcast_if_small(cliques_df.drop("links")), "node", "left"
    )
    entries_df = _assign_buckets(
        codes_df.withColumn("clique", coalesce("clique", "node")), index
    )
    candidates_df = _retrieve(
        _assign_tiles(entries_df, oversized_buckets_df, block_vectors), index
    )
    reranked_df = stored(_rerank(candidates_df.join(vectors_df, "node"), index))
    return reranked_df.unionByName(cliques_df.withColumnRenamed("clique", "label"))


def _assign_buckets(codes_df: DataFrame, index: Broadcast) -> DataFrame:
    """Assign each code to a bucket in every hash table, returning (node, clique, code, table, bucket)."""

    def add_bucket_keys(batches: Batches) -> Batches:
        for batch in batches:
            keys = index.value.buckets(
                binary_array_to_matrix(batch["code"], np.uint64),
                batch["length"].to_numpy(),
            )
            buckets = to_list_array(
                keys.reshape(-1), np.arange(len(keys) + 1) * keys.shape[1]
            )
            yield batch.select(["node", "clique", "code"]).append_column(
                "buckets", buckets
            )

    bucketed_df = map_batches(
        codes_df,
        add_bucket_keys,
        "node long, clique long, code binary, buckets array<long>",
    )
    return bucketed_df.select(
        "node", "clique", "code", posexplode("buckets").alias(*BUCKET_KEYS)
    )


def _assign_tiles(
    entries_df: DataFrame, oversized_buckets_df: DataFrame, block_vectors: int
) -> DataFrame:
    """Explode each bucket entry into one row per tile it belongs to.

    The largest clique in an oversized bucket fills the inner blocks, which are paired only with the outer
    blocks. Outer blocks are numbered first.
    """
    clique_sizes_df = (
        entries_df.join(oversized_buckets_df, [*BUCKET_KEYS], "left_semi")
        .groupBy(*BUCKET_KEYS, "clique")
        .count()
    )
    layouts_df = clique_sizes_df.groupBy(*BUCKET_KEYS).agg(
        max_by("clique", "count").alias("largest"),
        ceil(F.max("count") / block_vectors).cast("int").alias("inner"),
        ceil((F.sum("count") - F.max("count")) / block_vectors)
        .cast("int")
        .alias("outer"),
    )
    entries_df = entries_df.join(
        broadcast_if_small(stored(layouts_df)), [*BUCKET_KEYS], "left"
    ).fillna({"inner": 0, "outer": 1})
    n_inner = col("inner")
    n_outer = col("outer")
    is_inner = col("clique") == col("largest")
    block = when(is_inner, n_outer + pmod(F.hash("node"), n_inner)).otherwise(
        pmod(F.hash("node"), n_outer)
    )
    paired_blocks = sequence(
        lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    entries_df = (
        entries_df.filter(n_outer > 0)
        .withColumn("block", block)
        .withColumn("other", explode(paired_blocks))
    )
    tile_columns = {
        "low_block": least("block", "other"),
        "high_block": greatest("block", "other"),
    }
    return entries_df.withColumns(tile_columns).select(
        *TILE_KEYS, "block", "node", "clique", "code"
    )


def _repartition_by_tile(tile_entries_df: DataFrame) -> DataFrame:
    return tile_entries_df.repartition(*TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, "block"
    )


def _iter_candidate_pairs(
    batch: pa.RecordBatch, tile_offsets: np.ndarray, index: HammingIndex
) -> Iterator[tuple]:
    """Yield (start, end, left, right) per tile with candidates: its row range in `batch` and its cross-clique pairs."""
    codes = binary_array_to_matrix(batch["code"], np.uint64)
    tables = batch["table"].to_numpy()
    blocks = batch["block"].to_numpy()
    low_blocks = batch["low_block"].to_numpy()
    high_blocks = batch["high_block"].to_numpy()
    cliques = batch["clique"].to_numpy()
    for start, end in itertools.pairwise(tile_offsets):
        tile_codes = codes[start:end]
        if low_blocks[start] == high_blocks[start]:
            left, right = index.candidates(tile_codes, tile_codes, tables[start])
            left, right = left[left < right], right[left < right]
        else:
            split = np.searchsorted(blocks[start:end], high_blocks[start])
            left, right = index.candidates(
                tile_codes[:split], tile_codes[split:], tables[start]
            )
            right = right + split
        is_cross_clique = cliques[start + left] != cliques[start + right]
        if is_cross_clique.any():
            yield start, end, left[is_cross_clique], right[is_cross_clique]


def _retrieve(tile_entries_df: DataFrame, index: Broadcast) -> DataFrame:
    """Keep only the entries that have a candidate match in their tile."""

    def filter_candidates(batches: Batches) -> Batches:
        for batch, tile_offsets in rebatch_by_group(batches, *TILE_KEYS):
            has_candidate = np.zeros(len(batch), bool)
            for start, _, left, right in _iter_candidate_pairs(
                batch, tile_offsets, index.value
            ):
                has_candidate[start + left] = has_candidate[start + right] = True
            yield batch.filter(has_candidate)

    schema = "table int, bucket long, low_block int, high_block int, block int, node long, clique long, code binary"
    return map_batches(_repartition_by_tile(tile_entries_df), filter_candidates, schema)


def _rerank(tile_entries_df: DataFrame, index: Broadcast) -> DataFrame:
    """Verify candidate pairs by exact cosine similarity, returning (node, links, label) per tile.

    `links` counts the node's linked rows, including duplicates, and `label` is a node in the same component.
    """

    def verify_candidates(batches: Batches) -> Batches:
        for batch, tile_offsets in rebatch_by_group(batches, *TILE_KEYS):
            (values, vector_offsets), copies = (
                from_list_array(batch["embedding"]),
                batch["copies"].to_numpy(),
            )
            link_counts = np.zeros(len(batch), np.int64)
            labels = np.arange(len(batch))
            for start, end, left, right in _iter_candidate_pairs(
                batch, tile_offsets, index.value
            ):
                vectors = rescale_rows(
                    values[vector_offsets[start] : vector_offsets[end]].reshape(
                        end - start, -1
                    )
                )
                dot_products = vectors @ vectors.T
                norms = np.sqrt(dot_products.diagonal())
                is_match = (
                    dot_products[left, right] / (norms[left] * norms[right])
                    >= index.value.cosine
                )
                left, right = left[is_match], right[is_match]
                np.add.at(link_counts, start + left, copies[start + right])
                np.add.at(link_counts, start + right, copies[start + left])
                labels[start:end] = start + _label_components(left, right, end - start)
            columns = {
                "node": batch["node"],
                "links": link_counts,
                "label": batch["node"].take(labels),
            }
            yield pa.record_batch(columns).filter(link_counts > 0)

    return map_batches(
        _repartition_by_tile(tile_entries_df),
        verify_candidates,
        "node long, links long, label long",
    )


def _label_components(left: np.ndarray, right: np.ndarray, n_rows: int) -> np.ndarray:
    """Label each row in a tile with the smallest row index in its connected component."""
    labels = np.arange(n_rows)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        is_cross_component = labels[left] != labels[right]
        left = labels[left[is_cross_component]]
        right = labels[right[is_cross_component]]
    return labels
