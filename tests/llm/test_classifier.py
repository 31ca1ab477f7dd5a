import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents_df,
    create_documents_df,
    generate_text,
)
from tests.support import assert_same_rows
from tillworks.llm.classifier import Features, SubwordClassifier, TrainingConfig
from tillworks.llm.queries import quality_scores

FAST_TRAINING_CONFIG = TrainingConfig(steps=1500)
# Every other text is a negative example, deliberately corrupted by adding a synthetic suffix to its words.
TRAINING_EXAMPLES = [
    (
        (
            generate_text(seed, 40)
            if seed % 2
            else generate_text(seed, 40).replace(" ", "zqx ")
        ),
        seed % 2,
    )
    for seed in range(60)
]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_subword_features_generalise_to_unseen_words(spark):
    model = SubwordClassifier.from_examples(TRAINING_EXAMPLES, FAST_TRAINING_CONFIG)
    scores = dict(
        model.score(
            create_documents_df(
                spark,
                [(0, "neverzqx seenzqx beforezqx " * 2), (1, generate_text(999, 40))],
            )
        ).collect()
    )
    assert scores[0] < 0.2 and scores[1] > 0.8


def test_edge_case_scores_match_averaged_embedding_reference(spark):
    model = SubwordClassifier.from_examples(TRAINING_EXAMPLES, FAST_TRAINING_CONFIG)

    def compute_expected_score(text):
        buckets, weights = Features.of(pa.array([text], pa.string())).bag()
        logits = weights @ model.embeddings[buckets] @ model.output + model.bias
        return float(1 / (1 + np.exp(logits[0] - logits[1])))

    scores = sorted(
        row.score for row in model.score(create_edge_case_documents_df(spark)).collect()
    )
    assert scores == pytest.approx(
        sorted(compute_expected_score(text) for _, text in EDGE_CASE_TEXTS), abs=1e-4
    )


def test_training_sample_is_bounded_and_ignores_partitioning_duplicates_and_invalid_labels(
    spark,
):
    texts, labels = (
        [(doc_id, example[field]) for doc_id, example in enumerate(TRAINING_EXAMPLES)]
        for field in (0, 1)
    )
    config = TrainingConfig(max_examples=20, max_chars=5000, steps=100)
    clean_model = SubwordClassifier.fit(
        create_documents_df(spark, texts, 1),
        create_labels_df(spark, labels),
        "quality",
        config,
    )
    invalid_labels = [(70, 0), (70, 1), (71, None), (None, 1), (72, 5), (999, 1)]
    docs = create_documents_df(
        spark, texts * 2 + [(70, "tie"), (71, "null"), (None, "no id"), (72, "odd")], 5
    )
    noisy_model = SubwordClassifier.fit(
        docs, create_labels_df(spark, labels * 2 + invalid_labels), "quality", config
    )
    assert np.array_equal(clean_model.embeddings, noisy_model.embeddings)
    sampled_texts = [
        text
        for _, text in texts
        if clean_model.embeddings[Features.of(pa.array([text])).buckets]
        .any(axis=1)
        .all()
    ]
    assert 4000 < sum(map(len, sampled_texts)) <= 5000


def test_handles_empty_labels_and_documents(spark):
    model = SubwordClassifier.fit(
        create_documents_df(spark, []), create_labels_df(spark, []), "quality"
    )
    assert_same_rows(
        model.score(create_documents_df(spark, [(1, "any"), (2, None)])).collect(),
        [(1, 0.5), (2, 0.5)],
    )
    assert model.score(create_documents_df(spark, [])).isEmpty()


def test_held_out_recall_on_sample_corpus(spark, sample_warehouse):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_warehouse}/labels.parquet").to_pylist()
    }
    rows = quality_scores(spark, sample_warehouse).collect()
    assert len(rows) == 1000 and all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    recalls = [
        np.mean(
            [predicted == label for label, predicted in outcomes if label == target]
        )
        for target in (0, 1)
    ]
    assert recalls[0] > 0.7 and recalls[1] > 0.95
