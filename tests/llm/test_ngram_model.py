import math
import random
import zlib
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents_df,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows
from tillworks.llm.ngram_model import NgramModel
from tillworks.llm.queries import language_model_scores


class ReferenceNgramModel:
    """Dictionary-based reference implementation of NgramModel. The empty string is the end token."""

    def __init__(self, texts, quantised=True, discount=0.9):
        self.discount = discount
        self.quantised = quantised
        self.counts = Counter()
        for text in texts:
            tokens = ["", *split_words(text, lower=True), ""]
            self.counts.update(
                [
                    *zip(tokens[1:]),
                    *zip(tokens, tokens[1:]),
                    *zip(tokens, tokens[1:], tokens[2:]),
                ]
            )
        self.successors = Counter(ngram[:-1] for ngram in self.counts)
        self.total = sum(
            count for ngram, count in self.counts.items() if len(ngram) == 1
        )

    def stored(self, prob):
        return (
            10 ** (round(16 * math.log10(prob)) / 16)
            if prob and self.quantised
            else prob
        )

    def chance(self, *ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.total + self.successors[()] + 1)
        context_count = self.counts[ngram[:-1]]
        if not context_count:
            return self.chance(*ngram[1:])
        denominator = self.total if len(ngram) == 2 else context_count
        discounted_prob = (
            self.stored(max(self.counts[ngram] - self.discount, 0) / denominator)
            * denominator
            / context_count
        )
        return discounted_prob + self.stored(
            self.discount * self.successors[ngram[:-1]] / context_count
        ) * self.chance(*ngram[1:])

    def score(self, text):
        tokens = ["", *split_words(text, lower=True), ""]
        return (
            len(tokens) - 1,
            sum(self.counts[(token,)] > 0 for token in tokens[1:]),
            sum(math.log10(self.chance(token)) for token in tokens[1:]),
            sum(
                math.log10(min(1, self.chance(*tokens[max(0, i - 2) : i + 1])))
                for i in range(1, len(tokens))
            ),
        )


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceNgramModel(
        [generate_text(seed, 30, vocabulary=6) for seed in range(9)], quantised=False
    )
    words = [ngram[0] for ngram in model.counts if len(ngram) == 1] + ["unknown"]
    for context in (
        ("",),
        ("", "an"),
        ("an", "be"),
        ("unknown", "co"),
        ("an", "unknown"),
    ):
        assert sum(model.chance(*context, word) for word in words) == pytest.approx(1)


def test_edge_cases_match_reference_across_chunks_and_shards(
    spark, tmp_path, as_if_large
):
    train_texts = [
        (seed, generate_text(seed, 60, vocabulary=40)) for seed in range(100, 160)
    ] + [(200, "of the " * 3000)]
    unseen_texts = [
        (seed, generate_text(seed, 60, vocabulary=60) + " Novel novel")
        for seed in range(300, 320)
    ]
    fitted_model = NgramModel.fit(
        create_edge_case_documents_df(spark, train_texts),
        str(tmp_path / "model"),
        chunk_tokens=500,
        shard_entries=2000,
    )
    model = NgramModel.load(spark, str(tmp_path / "model"))
    reference = ReferenceNgramModel(text for _, text in EDGE_CASE_TEXTS + train_texts)
    assert model == fitted_model and min(model.word_shards, model.trie_shards) > 3
    assert (model.tokens, model.words) == (reference.total, reference.successors[()])
    scores_df = model.score(
        create_edge_case_documents_df(spark, train_texts + unseen_texts),
        chunk_tokens=300,
    )
    assert_same_rows(
        scores_df.collect(),
        [
            (doc_id, *reference.score(text))
            for doc_id, text in EDGE_CASE_TEXTS + train_texts + unseen_texts
        ],
    )


def test_word_order_affects_held_out_score(spark):
    def generate_markov_words(seed):
        rng, state = random.Random(seed), 0
        return [
            f"w{(state := (state * 7 + rng.choice([1, 2])) % 50)}" for _ in range(100)
        ]

    train_texts = [(seed, " ".join(generate_markov_words(seed))) for seed in range(50)]
    held_out_texts = [
        (0, " ".join(generate_markov_words(99))),
        (1, " ".join(random.Random(0).sample(generate_markov_words(99), 100))),
    ]
    ordered, shuffled = sorted(
        NgramModel.fit(create_documents_df(spark, train_texts), shard_entries=40)
        .score(create_documents_df(spark, held_out_texts))
        .collect()
    )
    assert (
        shuffled.score < shuffled.unigram_score == pytest.approx(ordered.unigram_score)
    )
    assert ordered.score > ordered.unigram_score / 3
    exact_score = ReferenceNgramModel(
        (text for _, text in train_texts), quantised=False
    ).score(held_out_texts[0][1])[-1]
    assert ordered.score == pytest.approx(exact_score, abs=0.01 * ordered.n_tokens)


def test_empty_tables(spark):
    model = NgramModel.fit(create_documents_df(spark, []))
    assert_same_rows(
        model.score(
            create_documents_df(spark, [(1, "two words"), (2, None)])
        ).collect(),
        [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)],
    )
    assert model.score(create_documents_df(spark, [])).isEmpty()


def test_sample_scores_match_reference(spark, sample_warehouse, sample_texts):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in sample_texts
    }
    reference = ReferenceNgramModel(
        text for doc_id, text in sample_texts if not held_out[doc_id]
    )
    scores = {doc_id: reference.score(text) for doc_id, text in sample_texts}
    expected = [
        (doc_id, held_out[doc_id], *stats[:2], reference.total, *stats[2:])
        for doc_id, stats in scores.items()
    ]
    assert_same_rows(language_model_scores(spark, sample_warehouse).collect(), expected)
