"""Near-duplicate document detection using MinHash LSH and odd sketches.

1. Documents with identical shingle sets are collapsed into a single node.
2. LSH banding assigns likely matches to the same buckets. Oversized buckets are pruned of members that
   have too many unique shingles to match any other member, such as pages generated from one template.
3. Each document's MinHash samples are hashed into a parity bitmap, its odd sketch (Mitzenmacher, Pagh and
   Pham, 2014). Shared samples cancel in the XOR of two sketches, so its population count estimates high
   similarities precisely from 64 bytes. Pairs in the same bucket that pass this test are clustered.
4. Texts are fetched only for clustered documents, and candidate links are verified on the full shingle sets.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tillworks.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    binary_array_to_matrix,
    mix64,
    get_row_indices,
    row_sums,
    to_binary_array,
    to_list_array,
)
from tillworks.llm.corpus import (
    get_unused_column_name,
    select_id_and_text,
    stored,
    sanitise_text,
)
from tillworks.llm.linking import PairPredicate, link_within_groups, with_components
from tillworks.llm.tasks import map_texts, pieces
from tillworks.llm.words import WordSpans, distinct
from tillworks.operators.components import build_star_edges, connected_components
from tillworks.operators.sizing import broadcast_if_small
from tillworks.operators.skew import skew_join

SKETCH_BITS = 512
# For a pair exactly at the threshold: the probability that no band matches, and the sketch test's tolerance in
# standard deviations.
BAND_MISS_PROBABILITY = 1e-5
SKETCH_DEVIATIONS = 5


@dataclass(frozen=True)
class MinHashConfig:
    """Near-duplicate criteria and per-task comparison block sizes. Block sizes never affect the result."""

    shingle_words: int = 5
    similarity: float = 0.8
    samples: int = 240
    block_sketches: int = 1024
    block_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1 or self.shingle_words < 1:
            raise ValueError(
                "similarity must lie in (0, 1], and a shingle needs a word"
            )

    @property
    def band_samples(self) -> int:
        """The largest band size that meets `BAND_MISS_PROBABILITY` for a pair at the threshold."""
        miss_rates = (
            (1 - self.similarity**size) ** (self.samples // size)
            for size in range(1, self.samples + 1)
        )
        return max(
            1, sum(miss_rate <= BAND_MISS_PROBABILITY for miss_rate in miss_rates)
        )

    @property
    def max_odd_bits(self) -> float:
        """The maximum plausible Hamming distance between the sketches of a pair at the threshold."""
        num_unshared = 2 * self.samples * (1 - self.similarity)
        parity_bias = math.exp(-2 * num_unshared / SKETCH_BITS)
        sampling_var = 2 * num_unshared * self.similarity * parity_bias**2
        collision_var = (
            SKETCH_BITS / 4 * (1 - parity_bias**2) - num_unshared * parity_bias**2
        )
        return SKETCH_BITS / 2 * (1 - parity_bias) + SKETCH_DEVIATIONS * math.sqrt(
            sampling_var + collision_var
        )

    def within_reach(
        self, overlap: Column | np.ndarray, total_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check whether two sets with this overlap and total size could match. Rounding errs towards True."""
        return overlap * (1 + self.similarity + 1e-9) >= total_size * self.similarity

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = WordSpans.of(texts, lower=True)
        shingle_size = self.shingle_words
        # Zero-pad between texts so that a text with too few words still produces one shingle.
        padded = np.zeros(
            len(words.starts) + shingle_size * (len(texts) + 1), np.uint64
        )
        padded[
            np.arange(len(words.starts)) + shingle_size * get_row_indices(words.bounds)
        ] = words.hashes()
        shingles = np.zeros(len(padded) - shingle_size, np.uint64)
        for offset in range(shingle_size):
            shingles = mix64(shingles + padded[offset : offset - shingle_size])
        counts = np.diff(words.bounds)
        counts = np.maximum(counts - shingle_size + 1, counts > 0)
        starts = words.bounds[:-1] + shingle_size * np.arange(len(texts))
        return [
            _sorted_unique(shingles[start : start + count])
            for start, count in zip(starts, counts)
        ]

    def signatures(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return (band keys, odd sketches) as two matrices with one row per shingle set."""
        offsets = lengths_to_offsets([len(shingles) for shingles in sets])
        non_empty = np.flatnonzero(np.diff(offsets))
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        values = np.concatenate(sets).astype(np.uint32) | 1
        starts = offsets[non_empty]
        seeds = np.arange(1, self.samples + 1, dtype=np.uint64)
        min_hashes = np.zeros((len(sets), self.samples), np.uint64)
        for sample_index, multiplier in enumerate(
            mix64(seeds * GOLDEN_RATIO).astype(np.uint32) | 1
        ):
            min_hashes[non_empty, sample_index] = np.minimum.reduceat(
                values * multiplier, starts
            )
        samples = mix64(min_hashes + (seeds << 32))
        band_size = self.band_samples
        bands = (
            samples[:, : self.samples // band_size * band_size]
            .reshape(len(sets), -1, band_size)
            .sum(axis=2)
        )
        bit_indices = (samples % SKETCH_BITS).astype(
            np.int64
        ) + SKETCH_BITS * np.arange(len(sets))[:, None]
        parities = (
            np.bincount(bit_indices.reshape(-1), minlength=len(sets) * SKETCH_BITS) & 1
        )
        return bands.view(np.int64), np.packbits(
            parities.reshape(len(sets), -1), axis=1
        )

    def sketch_test(
        self, batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> PairPredicate:
        sketches = binary_array_to_matrix(batch["sketch"], np.uint64)
        limit = self.max_odd_bits

        def sketches_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (
                np.bitwise_count(
                    sketches.take(left, axis=0) ^ sketches.take(right, axis=0)
                ).sum(axis=1)
                <= limit
            )

        return sketches_match

    def exact_test(
        self, batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> PairPredicate:
        sets = list(
            itertools.chain.from_iterable(
                self.shingle_sets(chunk["text"]) for chunk in pieces([batch])
            )
        )
        sizes = np.array([len(shingles) for shingles in sets])
        num_shared = np.concatenate(
            [
                _count_shared_shingles(sets[start:end])
                for start, end in itertools.pairwise(tile_offsets)
            ]
        )
        sketches_match = self.sketch_test(batch, tile_offsets)
        threshold = Fraction(str(self.similarity))

        def meets_jaccard_threshold(set_a: np.ndarray, set_b: np.ndarray) -> bool:
            union_size = len(_sorted_unique(np.concatenate([set_a, set_b])))
            return (
                len(set_a) + len(set_b) - union_size
            ) * threshold.denominator >= union_size * threshold.numerator

        def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = self.within_reach(
                np.minimum(num_shared[left], num_shared[right]),
                sizes[left] + sizes[right],
            )
            mask[mask.copy()] = sketches_match(left[mask], right[mask])
            mask[mask.copy()] = [
                meets_jaccard_threshold(sets[i], sets[j])
                for i, j in zip(left[mask], right[mask])
            ]
            return mask

        return is_match


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _count_shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Count each set's shingles that also occur in another set, an upper bound on its overlap with any one set."""
    _, shingle_ids = distinct(np.concatenate(sets))
    return row_sums(
        (np.bincount(shingle_ids) > 1)[shingle_ids],
        lengths_to_offsets([len(shingles) for shingles in sets]),
    )


def find_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Assign each row of `docs` (doc_id, text) to a connected component of near duplicates.

    The output columns are doc_id, n_shingles, component_id, kept, text_hash and representative.

    Each document is represented by its distinct word shingles, with A-Z lowercased; a text with too few words
    produces one shingle. Documents are linked if their Jaccard similarity is at least the threshold.
    `component_id` is the smallest doc_id in the component, and `kept` is true when it equals the row's doc_id.
    There are no false positives; a pair exactly at the threshold is missed about once in 100,000 times.

    A text that is null or has no words has an empty set and matches nothing. Long texts are not truncated. Rows
    with a duplicate or null id each get their own result, and `representative` marks exactly one row per
    component. A component with only null ids has a null `component_id`. Other input columns are ignored.
    """
    texts = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    signatures = stored(
        _compute_signatures(texts, minhash).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    non_empty = signatures.filter(col("n_shingles") > 0)
    duplicate_edges = stored(
        build_star_edges(non_empty.select("node", col("set_hash").alias("tie")))
    )
    unique_nodes = non_empty.join(
        broadcast_if_small(duplicate_edges.select(col("high").alias("node"))),
        "node",
        "left_anti",
    )
    clusters = _cluster_by_sketch(
        _get_bucket_members(unique_nodes, texts, minhash), unique_nodes, minhash
    )
    verified_edges = _verify_candidate_links(clusters, signatures, texts, minhash)

    first_node = F.min(struct(isnull("doc_id"), "doc_id", "text_hash", "node"))[
        "node"
    ].alias("first_node")
    nodes = signatures.select("node", "doc_id", "text_hash", "n_shingles")
    is_representative = (col("node") == col("first_node")).alias("representative")
    components = with_components(
        nodes, verified_edges.unionByName(duplicate_edges), "doc_id", first_node
    )
    return components.select(
        "doc_id", "n_shingles", "component_id", "kept", "text_hash", is_representative
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the row with the smallest doc_id in each group of near duplicates, preserving all columns.

    Ties between rows with the same id and text are broken arbitrarily. Rows whose text is null or has no
    words are always kept.
    """
    join_key = get_unused_column_name(docs, "row_key")
    keep_flags = find_near_duplicates(docs, minhash).groupBy(
        struct("doc_id", "text_hash").alias(join_key)
    )
    keep_flags = keep_flags.agg(
        F.max("representative").alias("one_stays"),
        F.min("representative").alias("all_stay"),
    )
    duplicate_keys = stored(keep_flags.filter(~col("all_stay")))
    row_key = struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(sanitise_text()).alias("text_hash"),
    )
    keyed_docs = docs.withColumn(join_key, row_key)
    deduped = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select(join_key)), join_key, "left_anti"
    )
    tied_keys = duplicate_keys.filter("one_stays").select(join_key)
    if not tied_keys.isEmpty():
        deduped = deduped.union(
            keyed_docs.join(
                broadcast_if_small(tied_keys), join_key, "left_semi"
            ).dropDuplicates([join_key])
        )
    return deduped.drop(join_key)


def _compute_signatures(texts: DataFrame, minhash: MinHashConfig) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> dict:
        sets = minhash.shingle_sets(batch["text"])
        bands, sketches = minhash.signatures(sets)
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_shingles": [len(shingles) for shingles in sets],
            "set_hash": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "bands": to_list_array(
                bands.reshape(-1), np.arange(len(sets) + 1) * bands.shape[1]
            ),
            "sketch": to_binary_array(sketches),
        }

    schema = "doc_id long, text_hash long, n_shingles long, set_hash binary, bands array<long>, sketch binary"
    return map_texts(texts, compute_batch_signatures, schema)


def _row_key() -> Column:
    """Build a null-safe join key. Unlike plain columns, structs compare equal when the same fields are null."""
    return struct("doc_id", "text_hash").alias("row_key")


def _join_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace `row_key` in the materialised `nodes` with the text, emitting one row per match in `texts`."""
    return (
        texts.select(_row_key(), "text")
        .join(broadcast_if_small(nodes), "row_key")
        .drop("row_key")
    )


def _get_bucket_members(
    unique_nodes: DataFrame, texts: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return (group, node) for each LSH bucket that a node shares with other nodes."""
    bands = unique_nodes.select("node", explode("bands").alias("group"))
    shared_buckets = bands.groupBy("group").count().filter(col("count") > 1)
    shared_buckets = shared_buckets.select(
        "group", (col("count") > minhash.block_sketches).alias("crowded")
    )
    members = stored(skew_join(bands, shared_buckets, on="group", how="inner"))
    oversized, regular = (
        members.filter(col("crowded") == is_oversized).drop("crowded")
        for is_oversized in (True, False)
    )
    return (
        regular
        if oversized.isEmpty()
        else stored(
            regular.unionByName(
                _prune_candidates(oversized, unique_nodes, texts, minhash)
            )
        )
    )


def _prune_candidates(
    members: DataFrame,
    unique_nodes: DataFrame,
    texts: DataFrame,
    minhash: MinHashConfig,
) -> DataFrame:
    """Filter `members` (group, node) to those that share enough shingles to possibly match within their bucket.

    A node's unique shingles cannot count towards any overlap, and no match is smaller than the bucket's smallest set.
    """

    def extract_shingles(batch: pa.RecordBatch) -> dict:
        sets = minhash.shingle_sets(batch["text"])
        offsets = lengths_to_offsets([len(shingles) for shingles in sets])
        return {
            "node": batch["node"],
            "shingles": to_list_array(np.concatenate(sets).view(np.int64), offsets),
        }

    size = col("n_shingles")
    max_overlap = col("common")
    nodes = stored(
        unique_nodes.join(members.select("node").distinct(), "node").select(
            "node", _row_key(), size
        )
    )
    sets = map_texts(
        _join_texts(nodes.drop("n_shingles"), texts),
        extract_shingles,
        "node long, shingles array<long>",
    )
    by_shingle = sets.select("node", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unshared = by_shingle.agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    ).filter("node = last")
    nodes = nodes.join(unshared.groupBy("node").count(), "node", "left")
    nodes = nodes.select(
        "node", size, (size - coalesce("count", lit(0))).alias("common")
    )
    members = stored(
        members.join(
            nodes.filter(minhash.within_reach(max_overlap, size + max_overlap)), "node"
        )
    )
    min_sizes = members.groupBy("group").agg(F.min(size).alias("smallest"))
    members = skew_join(members, min_sizes, on="group", how="inner")
    return members.filter(
        minhash.within_reach(max_overlap, size + col("smallest"))
    ).select("group", "node")


def _cluster_by_sketch(
    members: DataFrame, unique_nodes: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Cluster nodes that share a bucket and have similar sketches, returning (node, group)."""
    members = members.withColumn("weight", lit(1).cast("long"))
    edges = link_within_groups(
        members,
        unique_nodes.select("node", "sketch"),
        minhash.sketch_test,
        minhash.block_sketches,
    )
    non_roots = connected_components(edges).withColumnRenamed("root", "group")
    return non_roots.unionByName(
        non_roots.select("group").distinct().withColumn("node", col("group"))
    )


def _verify_candidate_links(
    clusters: DataFrame, signatures: DataFrame, texts: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    node_attributes = signatures.select(
        "node", "sketch", _row_key(), col("n_shingles").alias("weight")
    )
    members = stored(clusters.join(node_attributes, "node"))
    payloads = _join_texts(
        members.select("row_key", "node", "sketch"), texts
    ).distinct()
    members = members.select("group", "node", "weight")
    return link_within_groups(
        members, stored(payloads), minhash.exact_test, minhash.block_shingles
    )
