import numpy as np
import pyarrow as pa

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows
from tillworks.llm.binary_codes import Quantiser, learn_rotation, normalise_rows
from tillworks.llm.cliques import find_core_cliques
from tillworks.llm.embedding_dedup import find_near_duplicate_vectors
from tillworks.llm.queries import embedding_near_duplicates


def embeddings(spark, rows):
    columns = {
        "vec_id": pa.array([vec_id for vec_id, _ in rows], pa.int64()),
        "embedding": pa.array([vector for _, vector in rows], pa.list_(pa.float64())),
    }
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns)).repartition(3)
    )


def generate_vectors_at_cosines(unit_vectors, cosines, rng):
    directions = rng.standard_normal(unit_vectors.shape)
    directions = normalise_rows(
        directions
        - (directions * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return (
        cosines[:, None] * unit_vectors
        + np.sqrt(1 - cosines[:, None] ** 2) * directions
    )


def brute_force_dedup(vectors):
    adjacency = normalise_rows(vectors) @ normalise_rows(vectors).T >= 0.9
    component_ids = np.arange(len(vectors))
    while not np.array_equal(
        component_ids,
        next_ids := np.where(adjacency, component_ids, len(vectors)).min(axis=1),
    ):
        component_ids = next_ids
    return [
        (row, int(adjacency[row].sum()) - 1, int(min_id), row == min_id)
        for row, min_id in enumerate(component_ids)
    ]


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(0)
    base_vectors = normalise_rows(
        rng.standard_normal((1500, 64)) * np.linspace(0.3, 1.5, 64) + 0.4
    )
    vectors = np.vstack(
        [
            base_vectors,
            generate_vectors_at_cosines(
                base_vectors, np.repeat([0.9001, 0.8999], [1000, 500]), rng
            ),
        ]
    )
    actual = sorted(
        find_near_duplicate_vectors(
            embeddings(spark, list(enumerate(vectors))), sample_size=600
        ).collect()
    )
    degrees, exact_degrees = (
        np.array([row[1] for row in rows])
        for rows in (actual, brute_force_dedup(vectors))
    )
    assert (
        degrees <= exact_degrees
    ).all() and degrees.sum() >= 0.97 * exact_degrees.sum()


def test_dense_clusters_duplicates_and_chains_with_small_blocks(spark, as_if_large):
    rng = np.random.default_rng(1)
    cluster = rng.standard_normal(32) + 0.08 * rng.standard_normal((120, 32))
    plane = np.linalg.qr(rng.standard_normal((32, 2)))[0].T
    chain = (
        np.array([[np.cos(step / 4), np.sin(step / 4)] for step in range(12)]) @ plane
    )
    vectors = rng.permutation(
        np.vstack(
            [
                cluster,
                cluster[:1].repeat(40, axis=0),
                chain,
                rng.standard_normal((200, 32)),
            ]
        )
    )
    result_df = find_near_duplicate_vectors(
        embeddings(spark, list(enumerate(vectors))), block_vectors=25
    )
    assert_same_rows(result_df.collect(), brute_force_dedup(vectors))


def test_counts_each_edge_once_in_cluster_with_core_and_periphery(spark):
    rng = np.random.default_rng(3)
    centre = normalise_rows(rng.standard_normal((1, 24))).repeat(240, axis=0)
    vectors = generate_vectors_at_cosines(
        centre, rng.uniform(0.9, 1, 240), rng
    ) * rng.choice([1e-300, 1, 1e300], (240, 1))
    actual = sorted(
        find_near_duplicate_vectors(
            embeddings(spark, list(enumerate(vectors))), block_vectors=20
        ).collect()
    )
    degrees, exact_degrees = (
        np.array([row[1] for row in rows])
        for rows in (actual, brute_force_dedup(vectors))
    )
    assert (
        degrees <= exact_degrees
    ).all() and degrees.sum() >= 0.99 * exact_degrees.sum()


def test_core_clique_contains_only_pairwise_similar_vectors(spark):
    angles = {1: [-0.23, -0.22, 0, 0.22, 0.23], 2: [0, np.pi], 3: [1, 1.5]}
    members = [
        (
            cluster_id,
            10 * cluster_id + index,
            2,
            [float(np.cos(angle)), float(np.sin(angle))],
        )
        for cluster_id in angles
        for index, angle in enumerate(angles[cluster_id])
    ]
    members = spark.createDataFrame(
        members, "crowd long, node long, copies long, embedding array<double>"
    )
    assert_same_rows(
        find_core_cliques(members, 0.9).collect(),
        [(node, 4, 11) for node in (11, 12, 13)],
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [3.0, 4.0]),
        (10, [3.0, 4.0]),
        (11, [3e300, 4e300]),
        (None, [3e-320, 4e-320]),
        (12, [-3.0, -4.0]),
        (13, [3.0, 4.0, 0.0]),
        (14, [3.0, 4.0, 0.1]),
        (None, [1.0] * 5000),
    ]
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 12]),
        *((vec_id, 3, 10, vec_id == 10) for vec_id in (10, 10, 11, None)),
        (13, 1, 13, True),
        (14, 1, 13, False),
        (None, 0, None, True),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(embeddings(spark, rows)).collect(), expected
    )


def test_empty_table(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).isEmpty()


def test_learned_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(2)
    unit_vectors = normalise_rows(
        rng.standard_normal((2000, 16)) * np.linspace(0.1, 2, 16) + 0.5
    )
    centred = unit_vectors - unit_vectors.mean(axis=0)
    rotations = (
        learn_rotation(centred, rng),
        np.linalg.qr(rng.standard_normal((16, 16)))[0],
    )
    learned_error, baseline_error = (
        np.linalg.norm(np.sign(centred @ rotation) - centred @ rotation)
        for rotation in rotations
    )
    assert learned_error < baseline_error and np.allclose(
        rotations[0] @ rotations[0].T, np.eye(16)
    )
    bit_means = np.unpackbits(
        Quantiser.fit(unit_vectors, rng).codes(unit_vectors).view(np.uint8), axis=1
    ).mean(axis=0)
    assert np.abs(bit_means - 0.5).max() < 0.08


def test_sample_embeddings_match_brute_force(spark, sample_warehouse):
    rows = (
        spark.read.parquet(f"{sample_warehouse}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    expected = brute_force_dedup(np.array([row.embedding for row in rows]))
    assert_same_rows(
        embedding_near_duplicates(spark, sample_warehouse).collect(), expected
    )
