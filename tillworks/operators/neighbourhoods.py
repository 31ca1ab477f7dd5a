"""Sum values over the neighbours of every node.

The input graph is `links`: materialized, distinct (node, tie) rows, where nodes sharing a `tie`
form a group of mutual neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillworks.operators.skew import HotKeys, skew_join
from tillworks.session import SHUFFLE_PARTITIONS_KEY
from tillworks.sources.scratch import materialize

# Groups with more nodes than this are aggregated as a whole instead of being expanded into pairs.
MAX_PAIRWISE_GROUP_SIZE = 16
# Target rows per block on each side when joining a large group's memberships to its pools.
BLOCK_ROWS = 256


@dataclass(frozen=True)
class _MessageRoutes:
    """Materialized (sender, receiver) routes for message passing."""

    rows: DataFrame
    hot: HotKeys

    @classmethod
    def store(cls, df: DataFrame) -> _MessageRoutes:
        routes = materialize(df.toDF("sender", "receiver"))
        return cls(routes, HotKeys.find(routes, "sender"))

    def send(self, values: DataFrame) -> DataFrame:
        messages = self.hot.join(
            self.rows, values.toDF("sender", "value"), on="sender", how="inner"
        )
        return messages.select("receiver", "value")


def join_memberships_to_pools(memberships: DataFrame, pools: DataFrame) -> DataFrame:
    """Join memberships (circle, tie, larger) to pools on `tie`, in evenly sized tiles distributed across tasks."""

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("tie").agg(ceil(count("*") / BLOCK_ROWS).alias(output_col))

    def partition_by_tile(
        df: DataFrame, key_col: str, block_col: str, other_block_col: str
    ) -> DataFrame:
        df = skew_join(df, block_counts, on="tie", how="inner").withColumn(
            block_col, pmod(xxhash64(key_col), col(block_col))
        )
        # Set the partition count explicitly, because Spark would size tasks by their input, not by the join output.
        return df.withColumn(
            other_block_col, explode(sequence(lit(0), col(other_block_col) - 1))
        ).repartition(num_partitions, *tile_keys)

    num_partitions = int(memberships.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    tile_keys = ["tie", "seat_block", "pool_block"]
    block_counts = materialize(
        count_blocks(memberships, "seat_block").join(
            count_blocks(pools, "pool_block"), "tie"
        )
    )
    pools = partition_by_tile(pools, "pool", "pool_block", "seat_block").hint(
        "shuffle_hash"
    )
    return partition_by_tile(memberships, "circle", "seat_block", "pool_block").join(
        pools, tile_keys
    )


class Neighbourhoods:
    """Compute exact sums over each node's distinct neighbours, regardless of group size.

    Only small groups are expanded into pairs. A node's large groups are sorted by descending size,
    and each contributes a `pool`: its nodes that are not in any preceding group. These pools are
    disjoint and shared by all nodes with the same prefix of groups, so each pool is summed once
    and the result reused. Nodes in exactly the same large groups share a `circle` ID and are
    pre-aggregated, so the cost per large group is its circle count times its pool count.
    """

    def __init__(self, links: DataFrame):
        group_sizes = links.groupBy("tie").agg(count("*").alias("size"))
        links_with_size = skew_join(links, group_sizes, on="tie", how="inner")
        is_large_group = col("size") > MAX_PAIRWISE_GROUP_SIZE
        small_group_links = links_with_size.filter(~is_large_group).select(
            "node", "tie"
        )
        pairs = small_group_links.toDF("sender", "tie").join(
            small_group_links.toDF("receiver", "tie"), "tie"
        )
        pairs = (
            pairs.filter(col("sender") != col("receiver"))
            .select("sender", "receiver")
            .distinct()
        )
        self._pairs = _MessageRoutes.store(pairs)
        self._crowded = None
        if not group_sizes.filter(is_large_group).isEmpty():
            self._add_crowds(links_with_size.filter(is_large_group))

    def _add_crowds(self, links: DataFrame) -> None:
        groups_by_size_desc = sort_array(
            collect_list(struct("size", "tie")), asc=False
        )["tie"]
        node_groups = materialize(
            links.groupBy("node").agg(groups_by_size_desc.alias("crowds"))
        )
        group_sets = materialize(
            node_groups.select("crowds")
            .distinct()
            .withColumn("circle", monotonically_increasing_id())
        )
        self._crowded = materialize(
            skew_join(node_groups, group_sets, on="crowds", how="inner").select(
                "node", "circle"
            )
        )
        memberships = group_sets.select("*", posexplode("crowds").alias("place", "tie"))
        memberships = memberships.select(
            "circle", "tie", F.slice("crowds", 1, col("place")).alias("larger")
        )
        pools = materialize(
            memberships.select("tie", "larger")
            .distinct()
            .withColumn("pool", monotonically_increasing_id())
        )
        pool_candidates = join_memberships_to_pools(
            memberships, pools.withColumnRenamed("larger", "excluded")
        )
        self._through_pools = [
            _MessageRoutes.store(self._crowded),
            _MessageRoutes.store(
                pool_candidates.filter(~arrays_overlap("larger", "excluded")).select(
                    "circle", "pool"
                )
            ),
            _MessageRoutes.store(
                memberships.join(pools, ["tie", "larger"]).select("pool", "circle")
            ),
            _MessageRoutes.store(self._crowded.select("circle", "node")),
        ]

        pairs = self._pairs.rows
        hot_keys = HotKeys.find(self._pairs.rows, "sender", "receiver")
        for endpoint in ("sender", "receiver"):
            pairs = hot_keys.join(
                pairs, node_groups.toDF(endpoint, f"{endpoint}_crowds"), on=endpoint
            )
        shares_large_group = coalesce(
            arrays_overlap("sender_crowds", "receiver_crowds"), lit(False)
        )
        self._pairs = _MessageRoutes.store(
            pairs.filter(~shares_large_group).select("sender", "receiver")
        )

    def sum(self, values: DataFrame) -> DataFrame:
        """Given (node, value) rows, return each node with the sum of its neighbours' values."""
        total = F.sum("value").alias("value")
        messages = self._pairs.send(values)
        if self._crowded is not None:
            sums = values
            for routes in self._through_pools:
                sums = routes.send(sums).groupBy("receiver").agg(total)
            # Subtract each node's own value: it belongs to its first pool but is not its own neighbour.
            self_correction = values.join(self._crowded, "node", "left_semi").select(
                "node", -col("value")
            )
            messages = messages.union(sums).union(self_correction)
        return messages.groupBy(col("receiver").alias("node")).agg(total)
