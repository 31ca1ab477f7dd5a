import itertools
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents_df,
    create_documents_df,
    apply_random_edits,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillworks.llm.linking import link_within_groups
from tillworks.llm.minhash import (
    SKETCH_BITS,
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillworks.llm.queries import minhash_near_duplicates

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_dedup(texts, shingle_size):
    word_lists = [split_words(text, lower=True) for _, text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in word_lists
    ]
    rows_by_shingle = defaultdict(list)
    for row, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            rows_by_shingle[shingle].append(row)
    components = [{row} for row in range(len(texts))]
    for left, right in {
        pair
        for rows in rows_by_shingle.values()
        for pair in itertools.combinations(rows, 2)
    }:
        if right not in components[left] and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= 80 * len(shingle_sets[left] | shingle_sets[right]):
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    component_ids = [
        min({texts[row][0] for row in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(texts, shingle_sets, component_ids)
    ]


def test_sample_documents_match_brute_force(spark, sample_warehouse, sample_texts):
    assert_same_rows(
        minhash_near_duplicates(spark, sample_warehouse).collect(),
        brute_force_dedup(sample_texts, 4),
    )


def test_dense_clusters_chains_ties_and_edge_cases_with_small_blocks(
    spark, as_if_large
):
    base_text = generate_text(1, 150)
    threshold_words = generate_text(2, 104).split()
    chain_words = generate_text(3, 400).split()
    boilerplate = generate_text(4, 70)
    generated_texts = [
        *(apply_random_edits(base_text, seed, seed % 5) for seed in range(90)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(
            f"{boilerplate} {generate_text(100 + seed, 4 + seed % 14)}"
            for seed in range(60)
        ),
        # A text with 100 shingles, then subsets of 80 (exactly at the threshold) and 79 (just below it).
        " ".join(threshold_words),
        " ".join(threshold_words[:84]),
        " ".join(threshold_words[21:]),
    ]
    extra_texts = list(enumerate(generated_texts, 100))
    result_df = find_near_duplicates(
        create_edge_case_documents_df(spark, extra_texts),
        MinHashConfig(block_sketches=12, block_shingles=1500),
    )
    rows = collect_sorted_rows(result_df, *COLUMNS)
    assert_same_rows(rows, brute_force_dedup(EDGE_CASE_TEXTS + extra_texts, 5))
    assert [is_kept for doc_id, _, _, is_kept in rows if doc_id in (288, 289, 290)] == [
        True,
        False,
        True,
    ]


def test_templated_pages_are_not_compared_in_oversized_buckets(spark, monkeypatch):
    template = generate_text(4, 100)
    config = MinHashConfig(block_sketches=12)
    max_group_sizes = []

    def record_group_sizes(members, *args):
        max_group_sizes.append(
            max(
                (size for _, size in members.groupBy("group").count().collect()),
                default=0,
            )
        )
        return link_within_groups(members, *args)

    monkeypatch.setattr("tillworks.llm.minhash.link_within_groups", record_group_sizes)
    pages_df = create_documents_df(
        spark,
        [
            (doc_id, f"{template} {generate_text(100 + doc_id, 16)}")
            for doc_id in range(400)
        ],
    )
    assert find_near_duplicates(pages_df, config).filter("kept").count() == 400
    assert max_group_sizes[0] <= config.block_sketches


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = create_edge_case_documents_df(spark)
    deduplicated_df = drop_near_duplicates(docs)
    dropped_indices = {4, 7, 10}
    assert deduplicated_df.columns == docs.columns
    expected = [
        (*row, "clash")
        for index, row in enumerate(EDGE_CASE_TEXTS)
        if index not in dropped_indices
    ]
    assert_same_rows(
        collect_sorted_rows(deduplicated_df, "doc_id", "text", "row_key"), expected
    )


def test_empty_table(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_odd_sketches_estimate_high_similarities():
    config = MinHashConfig()
    base_text = generate_text(5, 2000)
    shingle_sets = config.shingle_sets(
        pa.array(
            [
                base_text,
                *(apply_random_edits(base_text, seed, seed) for seed in range(40)),
                generate_text(6, 2000),
            ]
        )
    )
    _, sketches = config.signatures(shingle_sets)
    odd_bits = np.bitwise_count(sketches[0] ^ sketches[1:]).sum(axis=1)
    estimates = 1 + SKETCH_BITS / (4 * config.samples) * np.log(
        1 - 2 * odd_bits[:-1] / SKETCH_BITS
    )
    exact_jaccard = [
        len(np.intersect1d(shingle_sets[0], other))
        / len(np.union1d(shingle_sets[0], other))
        for other in shingle_sets[1:-1]
    ]
    assert np.abs(estimates - exact_jaccard).mean() < 0.025
    assert odd_bits[:-1].max() < config.max_odd_bits < odd_bits[-1]


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        MinHashConfig(similarity=0)
