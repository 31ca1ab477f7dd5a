"""Link similar members within groups of any size, without materialising all pairs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillworks.llm.arrays import get_row_indices, concat_ranges, row_sums
from tillworks.llm.corpus import stored
from tillworks.llm.tasks import Batches, map_batches, rebatch_by_group
from tillworks.operators.components import connected_components
from tillworks.operators.sizing import broadcast_if_small
from tillworks.operators.skew import skew_join

# Takes pairs of row indices as two arrays and returns a boolean mask of the pairs that match.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds a PairPredicate from a batch and its tile offsets. Both rows of a pair are always in the same tile.
TestMaker = Callable[[pa.RecordBatch, np.ndarray], PairPredicate]

NUM_ANCHORS = 4
TILE_KEYS = ("group", "block", "probe_block")


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    make_predicate: TestMaker,
    block_weight: int,
) -> DataFrame:
    """Return edges (high, low) that give the same connected components as an all-pairs comparison in each group.

    `members` is a materialised DataFrame (group, node, weight); `payloads` has `node` and the predicate's inputs.
    A group whose total weight exceeds `block_weight` is split into blocks, and a few anchor members are replicated
    to every block. In a large group of near duplicates, this connects almost all members in one pass. Members
    left outside the group's largest component are then compared against all of its blocks.
    """
    # When members share a common core plus unique content, the lowest-weight one is the most similar to all others.
    sort_keys = [
        struct("weight", "node"),
        *(xxhash64(lit(seed), "node") for seed in range(NUM_ANCHORS - 1)),
    ]
    anchors = array(*(min_by("node", sort_key) for sort_key in sort_keys))
    group_stats = members.groupBy("group").agg(
        ceil(F.sum("weight") / block_weight).alias("blocks"), anchors.alias("anchors")
    )
    large_groups = stored(group_stats.filter(col("blocks") > 1))
    members = members.join(broadcast_if_small(large_groups), "group", "left").fillna(
        {"blocks": 1}
    )
    is_anchor = coalesce(array_contains("anchors", col("node")), lit(False))
    tile_rows = members.join(payloads, "node").withColumns(
        {
            "probe_block": lit(0),
            "first": is_anchor,
            "probes": lit(True),
            "label": col("node"),
        }
    )
    tile_rows = tile_rows.withColumn(
        "block",
        explode(
            when(is_anchor, _all_block_ids("blocks")).otherwise(
                array(_hash_block_id("blocks"))
            )
        ),
    )
    labelled = stored(_label_tiles(tile_rows.drop("anchors"), make_predicate))
    if not large_groups.isEmpty():
        merged = _merge_labels_across_blocks(labelled.filter(col("blocks") > 1))
        labelled = labelled.unionByName(
            _label_tiles(
                _assign_unmatched_to_tiles(merged, payloads, block_weight),
                make_predicate,
            )
        )
    return build_edges(labelled, "node", "label")


def build_edges(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    edges = df.select(
        greatest(src_column, dst_column).alias("high"),
        least(src_column, dst_column).alias("low"),
    )
    return edges.filter(col("high") != col("low"))


def with_components(
    df: DataFrame, edges: DataFrame, id_column: str, *aggregates: Column
) -> DataFrame:
    """Add `component_id` (the smallest id in the node's connected component), `kept` and per-component aggregates."""
    with_roots = df.join(connected_components(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    with_roots = stored(with_roots)
    components = with_roots.groupBy("root").agg(
        F.min(id_column).alias("component_id"), *aggregates
    )
    labelled = skew_join(with_roots, components, on="root", how="inner").drop("root")
    return labelled.withColumn("kept", col(id_column).eqNullSafe(col("component_id")))


def _hash_block_id(block_count_column: str) -> Column:
    return pmod(xxhash64("node"), col(block_count_column))


def _all_block_ids(block_count_column: str) -> Column:
    return sequence(lit(0), col(block_count_column) - 1)


def _merge_labels_across_blocks(labelled: DataFrame) -> DataFrame:
    """Merge the labels of components that are connected across blocks, returning one row per member."""
    roots = connected_components(build_edges(labelled, "node", "label"))
    unique_members = labelled.filter(col("block") == _hash_block_id("blocks")).join(
        roots, "node", "left"
    )
    return unique_members.withColumn("label", coalesce("root", "node")).drop(
        "block", "root"
    )


def _assign_unmatched_to_tiles(
    members: DataFrame, payloads: DataFrame, block_weight: int
) -> DataFrame:
    """Build tiles pairing each block of members outside a group's largest component with every block of the group."""
    components = members.groupBy("group", "label").agg(F.sum("weight").alias("weight"))
    groups = components.groupBy("group").agg(
        max_by("label", "weight").alias("main"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("stray_blocks"),
    )
    unresolved_groups = broadcast_if_small(
        stored(groups.filter(col("stray_blocks") > 0))
    )
    probe_flags = when(col("label") == col("main"), lit([False])).otherwise(
        lit([False, True])
    )
    is_probe = col("probes")
    blocks = when(is_probe, _all_block_ids("blocks")).otherwise(
        array(_hash_block_id("blocks"))
    )
    probe_blocks = when(is_probe, array(_hash_block_id("stray_blocks"))).otherwise(
        _all_block_ids("stray_blocks")
    )
    tile_rows = (
        members.join(unresolved_groups, "group")
        .join(payloads, "node")
        .withColumn("probes", explode(probe_flags))
    )
    tile_rows = tile_rows.withColumn("block", explode(blocks)).withColumn(
        "probe_block", explode(probe_blocks)
    )
    return tile_rows.withColumn("first", is_probe)


def _label_tiles(tile_rows: DataFrame, make_predicate: TestMaker) -> DataFrame:
    """Relabel each row with the first node of its component within the tile."""
    passthrough_columns = ["group", "block", "blocks", "node", "weight"]

    def label_partition(batches: Batches) -> Batches:
        for batch, offsets in rebatch_by_group(batches, *TILE_KEYS):
            _, label_ranks = np.unique(batch["label"].to_numpy(), return_inverse=True)
            _, labels = np.unique(
                get_row_indices(offsets) * len(label_ranks) + label_ranks,
                return_inverse=True,
            )
            probe_counts = row_sums(
                batch["probes"].to_numpy(zero_copy_only=False).astype(np.int64), offsets
            )
            labels = _merge_tile_components(
                labels, offsets, probe_counts, make_predicate(batch, offsets)
            )
            _, first_rows, component_ids = np.unique(
                labels, return_index=True, return_inverse=True
            )
            yield batch.select(passthrough_columns).append_column(
                "label", batch["node"].take(first_rows[component_ids])
            )

    tiles = tile_rows.repartition(*TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, desc("first"), "weight", "node"
    )
    return map_batches(
        tiles,
        label_partition,
        "group long, block long, blocks long, node long, weight long, label long",
    )


def _merge_tile_components(
    labels: np.ndarray,
    offsets: np.ndarray,
    probe_counts: np.ndarray,
    is_match: PairPredicate,
) -> np.ndarray:
    """Merge each tile's first `probe_counts` rows with matching later rows in other components, vectorised over tiles."""
    tile_ids = get_row_indices(offsets)
    active_tiles = np.flatnonzero(probe_counts)
    step = 0
    while len(active_tiles):
        pivots = offsets[active_tiles] + step
        remaining_counts = offsets[active_tiles + 1] - pivots - 1
        left = np.repeat(pivots, remaining_counts)
        right = concat_ranges(pivots + 1, remaining_counts)
        disconnected = labels[left] != labels[right]
        left = left[disconnected]
        right = right[disconnected]
        matches = is_match(left, right)
        if matches.any():
            label_map = np.arange(len(labels))
            label_map[labels[right[matches]]] = labels[left[matches]]
            labels = label_map[labels]
        step += 1
        unresolved_tiles = np.flatnonzero(
            np.bincount(tile_ids[left[labels[left] != labels[right]]])
        )
        active_tiles = unresolved_tiles[probe_counts[unresolved_tiles] > step]
    return labels
