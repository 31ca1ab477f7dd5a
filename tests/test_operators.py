"""Test the generic operators against brute-force Python implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import collect_sorted_rows
from tillworks.operators import distances, intervals, itemsets
from tillworks.operators.components import connected_components
from tillworks.operators.distributions import compute_value_ranks
from tillworks.operators.neighbourhoods import Neighbourhoods, join_memberships_to_pools
from tillworks.operators.sessions import with_session_start
from tillworks.sources.scratch import materialize


@pytest.fixture
def stored(spark):
    return lambda rows, schema: materialize(
        spark.createDataFrame(list(rows), schema).coalesce(2)
    )


def test_merges_ranges_and_computes_coverage(stored):
    def to_date(epoch_day):
        return (
            None if epoch_day is None else date(1970, 1, 1) + timedelta(days=epoch_day)
        )

    max_epoch_day = (date.max - to_date(0)).days
    bounds = [
        (1, 5),
        (1, 5),
        (4, 8),
        (9, 9),
        (11, 12),
        (20, 15),
        (None, 30),
        (40, max_epoch_day),
    ]
    rows = [("k", to_date(start), to_date(end)) for start, end in bounds]
    ranges_df = stored(rows, "key string, start_date date, end_date date")
    assert collect_sorted_rows(
        intervals.merge_ranges(ranges_df, "key").drop("key")
    ) == [(1, 9), (11, 12), (40, max_epoch_day)]
    assert collect_sorted_rows(
        intervals.compute_coverage(ranges_df, "key").drop("key")
    ) == [
        (1, 3, 2),
        (4, 5, 3),
        (6, 8, 1),
        (9, 9, 1),
        (11, 12, 1),
        (40, max_epoch_day, 1),
    ]


def test_value_ranks_match_brute_force(stored):
    rng = random.Random(1)
    values = [
        rng.choice([0, rng.randint(-50, 50), 10**17 + rng.randint(0, 9)])
        for _ in range(400)
    ]
    groups = {"a": values[:300], "b": values[300:]}
    df = stored(
        [(group, value) for group in groups for value in groups[group]],
        "group string, value bigint",
    )
    assert collect_sorted_rows(compute_value_ranks(df, "group", "value")) == [
        (
            group,
            value,
            group_values.count(value),
            sum(other < value for other in group_values),
            len(group_values),
        )
        for group, group_values in groups.items()
        for value in sorted(set(group_values))
    ]


@pytest.mark.usefixtures("as_if_large")
def test_sessions_split_only_when_gap_is_exceeded_across_dst_change(stored):
    start = datetime(2023, 3, 12, 1, 45)
    session_start_offsets = {
        0: 0,
        600: 0,
        1200: 0,
        1800.000001: 1800.000001,
        1801: 1800.000001,
        4500: 4500,
    }
    events_df = stored(
        [("k", start + timedelta(seconds=offset)) for offset in session_start_offsets],
        "key string, time timestamp_ntz",
    )
    actual = collect_sorted_rows(
        with_session_start(events_df, "key", "time", timedelta(seconds=600)),
        "time",
        "session_start",
    )
    assert {
        (time - start).total_seconds(): (session_start - start).total_seconds()
        for time, session_start in actual
    } == session_start_offsets


@pytest.mark.parametrize("wide_from", [256, 4])
@pytest.mark.parametrize("min_baskets", [2, 4])
def test_frequent_itemsets_match_brute_force(
    stored, monkeypatch, wide_from, min_baskets
):
    monkeypatch.setattr(itemsets, "WIDE_BASKET", wide_from)
    rng = random.Random(2)
    baskets = Counter(
        tuple(sorted(rng.sample(range(12), rng.randint(1, 5)))) for _ in range(40)
    )
    baskets.update({tuple(range(2, 14)): 1, (20, 21, 22): 4})
    support_counts = Counter()
    for items, weight in baskets.items():
        support_counts.update(
            {
                subset: weight
                for size in range(2, len(items) + 1)
                for subset in combinations(items, size)
            }
        )
    result_df = itemsets.frequent_sets(
        stored(baskets.items(), "items array<bigint>, weight bigint"), min_baskets
    )
    assert collect_sorted_rows(result_df) == sorted(
        (list(subset), count)
        for subset, count in support_counts.items()
        if count >= min_baskets
    )


def test_frequent_pairs_avoid_pair_explosion_for_large_basket(spark):
    """Enumerating every item pair in the large basket would produce five billion pairs."""
    small_baskets_df = spark.range(50_000).selectExpr(
        "array(2 * id, 2 * id + 1) items", "1L weight"
    )
    baskets_df = materialize(
        small_baskets_df.union(spark.sql("SELECT sequence(0L, 99999L), 1L"))
    )
    assert collect_sorted_rows(
        itemsets.frequent_pairs(baskets_df, 2).groupBy("baskets").count()
    ) == [(2, 50_000)]


def test_connected_components_of_path_star_and_cycle_graphs(stored):
    path = list(range(100, 170))
    cycle = random.Random(3).sample(range(200, 230), 30)
    edges = [
        *zip(path, path[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *((99, leaf) for leaf in range(50, 99)),
        (1, 2),
    ]
    result_df = connected_components(
        stored([(max(edge), min(edge)) for edge in edges * 2], "high int, low int")
    )
    components = [range(1, 3), range(50, 100), range(100, 170), range(200, 230)]
    assert collect_sorted_rows(result_df) == [
        (node, nodes[0]) for nodes in components for node in nodes[1:]
    ]


def build_adjacency(hyperedges):
    neighbours = defaultdict(set)
    for nodes in hyperedges:
        for node in nodes:
            neighbours[node] |= set(nodes) - {node}
    return neighbours


def create_links_df(create_df, hyperedges):
    return create_df(
        [
            (node, f"t{edge_id}")
            for edge_id, nodes in enumerate(hyperedges)
            for node in nodes
        ],
        "node int, tie string",
    )


def test_finds_nearest_origins(stored):
    hyperedges = [(node, node + 1) for node in range(10)] + [
        (4, 20, 21),
        (21, 22),
        (30, 31),
    ]
    result_df = distances.find_nearest_origins(
        create_links_df(stored, hyperedges), stored([(8,), (0,), (40,)], "node int")
    )
    assert {node: (origin, hops) for node, origin, hops in result_df.collect()} == {
        **{node: (0, node) for node in range(5)},
        **{node: (8, abs(node - 8)) for node in range(5, 11)},
        **{20: (0, 5), 21: (0, 5), 22: (0, 6), 40: (40, 0)},
    }
    assert result_df.count() == 15


def test_tie_break_between_equidistant_origins_propagates_to_branch(stored):
    hyperedges = [(node, node + 1) for node in [*range(12), *range(20, 25)]] + [
        (6, 30, 31)
    ]
    result_df = distances.find_nearest_origins(
        create_links_df(stored, hyperedges), stored([(12,), (0,), (20,)], "node int")
    )
    expected_path_rows = [
        (node, 0, node) if node <= 6 else (node, 12, 12 - node) for node in range(13)
    ]
    assert collect_sorted_rows(result_df) == [
        *expected_path_rows,
        *((20 + hops, 20, hops) for hops in range(6)),
        (30, 0, 7),
        (31, 0, 7),
    ]


def test_long_path_and_ladder_graphs_converge_in_logarithmic_iterations(
    spark, stored, monkeypatch
):
    iteration_seeds = []
    original_thin_vertices = distances._thin_vertices
    monkeypatch.setattr(
        distances,
        "_thin_vertices",
        lambda *args, seed: iteration_seeds.append(seed)
        or original_thin_vertices(*args, seed),
    )
    path_df = spark.range(200_002).selectExpr("(id + 1) div 2 node", "id div 2 tie")
    # Each rung of the ladder graph has two nodes, and each hyperedge connects two adjacent rungs.
    ladder_df = spark.range(4000).selectExpr(
        "1000000 + id div 4 * 2 + id % 4", "-1 - id div 4"
    )
    result_df = distances.find_nearest_origins(
        materialize(path_df.union(ladder_df)),
        stored([(0,), (1_000_000,)], "node bigint"),
    )
    expected = [(node, 0, node) for node in range(100_002)]
    expected += [
        (1_000_000 + offset, 1_000_000, max(offset // 2, min(offset, 1)))
        for offset in range(2002)
    ]
    assert (
        sorted(map(tuple, result_df.collect())) == expected
        and len(iteration_seeds) < 40
    )


def test_neighbour_sums_deduplicate_neighbours_across_overlapping_hyperedges(stored):
    rng = random.Random(4)
    hyperedges = [
        range(60),
        range(60),
        *(rng.sample(range(120), size) for size in [40, 40, 25, 17, 16, *[3, 2] * 20]),
    ]
    neighbours = build_adjacency(hyperedges)
    values = {node: rng.randrange(10**9) for node in neighbours}
    sums_df = Neighbourhoods(create_links_df(stored, hyperedges)).sum(
        stored(values.items(), "node int, value bigint")
    )
    assert dict(sums_df.collect()) == {
        node: sum(map(values.get, adjacent_nodes))
        for node, adjacent_nodes in neighbours.items()
    }


def test_neighbour_sums_avoid_pair_explosion_for_large_hyperedges(spark):
    """Enumerating every node pair in the two hyperedges would produce twenty billion pairs."""
    first_edge_df = spark.range(100_000).selectExpr("id node", "'a' tie")
    second_edge_df = spark.range(50_000, 150_000)
    neighbourhoods = Neighbourhoods(
        materialize(first_edge_df.union(second_edge_df.selectExpr("id", "'b'")))
    )
    degrees_df = neighbourhoods.sum(
        spark.range(150_000).selectExpr("id node", "1 value")
    )
    assert collect_sorted_rows(degrees_df.groupBy("value").count()) == [
        (99_999, 100_000),
        (149_999, 50_000),
    ]


def test_neighbour_sums_are_exact_for_twenty_overlapping_hyperedges(stored):
    rng = random.Random(6)
    hyperedges = [rng.sample(range(500), 120) for _ in range(20)]
    sums_df = Neighbourhoods(create_links_df(stored, hyperedges)).sum(
        stored([(node, node) for node in range(500)], "node int, value bigint")
    )
    assert dict(sums_df.collect()) == {
        node: sum(adjacent_nodes)
        for node, adjacent_nodes in build_adjacency(hyperedges).items()
    }


def test_membership_pool_join_balances_partitions_by_output_size(spark):
    """All twenty hyperedges have the same number of memberships, but one has nearly all the pools."""
    memberships_df = spark.range(60_000).selectExpr("id circle", "id % 20 tie")
    pools_df = spark.range(3200).selectExpr("id pool", "if(id < 3000, 0, id % 20) tie")
    partition_sizes = [
        count
        for _, count in join_memberships_to_pools(memberships_df, pools_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 3000 * 3200
        and len(partition_sizes) == 8
        and max(partition_sizes) < 1.7 * sum(partition_sizes) / 8
    )
