import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, xxhash64

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents_df,
    create_documents_df,
)
from tests.llm.statements import assert_native_plan
from tests.support import assert_same_rows
from tillworks.llm.mixing import mix_sources, compute_source_rates
from tillworks.llm.queries import source_mix


def skewed(spark, n_partitions=3):
    """Create equal-length documents with skewed sources: 8,000 web, 1,500 books and 500 with a null source."""
    texts = [(doc_id, "abc") for doc_id in range(10_000)]
    return create_documents_df(
        spark,
        texts,
        n_partitions,
        source=lambda doc_id: (
            "web" if doc_id >= 2000 else "books" if doc_id >= 500 else None
        ),
    )


def poisson_count(rate, uniform):
    count, cdf = 0, math.exp(-rate)
    while cdf <= uniform:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_computes_sampling_rates_from_weights_and_sizes(spark):
    rates_df = compute_source_rates(
        skewed(spark), {"web": 2, None: 6, "absent": 5}, epochs=2
    )
    assert_same_rows(
        rates_df.collect(),
        [
            ("web", 32_000, 0.25, 0.625),
            ("books", 6000, 0.0, 0.0),
            (None, 2000, 0.75, 30.0),
        ],
    )


def test_copy_counts_match_inverse_poisson_cdf_and_target_weights(spark):
    docs = skewed(spark)
    rates = {"web": 0.625, "books": 2.0, None: 4.0}
    rows = mix_sources(docs, {"web": 0.5, "books": 0.3, None: 0.2}, seed=7).collect()
    hashed_rows = docs.select(
        "doc_id", "source", xxhash64(lit(7), "doc_id", "source", "text")
    ).collect()
    counts = {
        doc_id: poisson_count(rates[source], (row_hash % 2**64 >> 11) / 2**53)
        for doc_id, source, row_hash in hashed_rows
    }
    assert sorted((row.doc_id, row.copy) for row in rows) == [
        (i, copy) for i in sorted(counts) for copy in range(counts[i])
    ]
    for subset in (rows, rows[:2000]):
        shares = {
            source: count / len(subset)
            for source, count in Counter(row.source for row in subset).items()
        }
        assert shares == pytest.approx({"web": 0.5, "books": 0.3, None: 0.2}, abs=0.035)


def test_order_depends_on_seed_but_not_partitioning(spark, as_if_large):
    def collect_mixed_ids(n_partitions, seed):
        return [
            row.doc_id
            for row in mix_sources(
                skewed(spark, n_partitions), seed=seed, annotate=False
            ).collect()
        ]

    assert (
        collect_mixed_ids(1, seed=0)
        == collect_mixed_ids(7, seed=0)
        != collect_mixed_ids(7, seed=1)
    )


def test_handles_very_high_sampling_rate(spark):
    copy_stats = (
        mix_sources(create_documents_df(spark, [(1, "a")]), epochs=20_000)
        .agg(count_distinct("copy"), F.max("copy"))
        .first()
    )
    assert copy_stats[0] == copy_stats[1] + 1 == pytest.approx(20_000, abs=700)


def test_edge_case_rows_pass_through_unchanged(spark):
    docs = create_edge_case_documents_df(spark)
    mixed_df = mix_sources(docs, exponent=1, epochs=25, annotate=False)
    assert mixed_df.columns == docs.columns
    actual = mixed_df.select("doc_id", "text", "plan", "copy").distinct().collect()
    assert_same_rows(actual, {(*row, "clash", "clash") for row in EDGE_CASE_TEXTS})


def test_handles_empty_inputs_and_rejects_negative_weights(spark):
    assert (
        mix_sources(create_documents_df(spark, [])).isEmpty()
        and mix_sources(skewed(spark), {}).isEmpty()
    )
    with pytest.raises(ValueError):
        mix_sources(skewed(spark), {"web": -1})


def test_sample_mix_uses_native_plan_and_is_sorted(spark, sample_warehouse):
    mixed_df = source_mix(spark, sample_warehouse)
    assert_native_plan(mixed_df)
    keys = [row.shuffle_key for row in mixed_df.collect()]
    assert keys == sorted(keys) and len(keys) == pytest.approx(1000, abs=120)
