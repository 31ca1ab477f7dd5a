"""A text classifier based on supervised subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

A word's vector is the mean of the embeddings of the word and its character n-grams, all hashed into one
table. A document's vector is the mean over its words, an end marker, and a shared repeat marker for each
repeated word trigram, since a bag of words cannot otherwise detect repetition. A softmax layer follows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, length, lit, xxhash64

from tillworks.llm.arrays import GOLDEN_RATIO, mix64, get_row_indices, row_sums
from tillworks.llm.corpus import select_id_and_text, get_majority_labels
from tillworks.llm.tasks import map_texts
from tillworks.llm.words import SPACE, WordSpans, distinct
from tillworks.operators.sizing import broadcast_if_small

BUCKET_BITS = 18
END_MARKER = 1 << BUCKET_BITS
REPEAT_MARKER = END_MARKER + 1
NGRAM_SIZES = range(3, 6)
NUM_CLASSES = 2
# Each bucket contributes little to a document's mean, so embeddings need a higher learning rate than the output layer.
EMBEDDING_BOOST = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Training uses at most `max_examples` labelled texts, totalling at most `max_chars` characters. Texts are
    sampled untruncated in seeded hash order, skipping any that would exceed `max_chars`.
    `steps` is the number of single-example updates, so a smaller sample is trained for more epochs.
    """

    max_examples: int = 5_000
    max_chars: int = 12_000_000
    dimensions: int = 8
    steps: int = 20_000
    learning_rate: float = 0.1
    seed: int = 0


class Features(NamedTuple):
    """Hashed subword features: each text as a sequence of vocabulary indices, and each word's hash buckets."""

    word_numbers: np.ndarray
    text_bounds: np.ndarray
    repeats: np.ndarray
    buckets: np.ndarray
    bucket_words: np.ndarray
    bucket_shares: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Features:
        words = WordSpans.of(texts)
        hashes = words.hashes()
        unique_positions, word_ids = distinct(hashes)
        padded_words = "".join(
            f" {word} " for word in words.strings(unique_positions).to_pylist()
        )
        code_points = np.frombuffer(padded_words.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        char_word_ids = get_row_indices(
            np.append(np.flatnonzero(code_points == SPACE)[::2], len(code_points))
        )
        buckets = [hashes[unique_positions]]
        bucket_words = [np.arange(len(unique_positions))]
        ngram_hashes = code_points
        for size in range(2, NGRAM_SIZES.stop):
            ngram_hashes = ngram_hashes[:-1] * GOLDEN_RATIO + code_points[size - 1 :]
            if size in NGRAM_SIZES:
                within_word = np.flatnonzero(
                    char_word_ids[: len(ngram_hashes)] == char_word_ids[size - 1 :]
                )
                buckets.append(mix64(ngram_hashes[within_word]))
                bucket_words.append(char_word_ids[within_word])
        buckets = np.concatenate(buckets) >> (64 - BUCKET_BITS)
        bucket_words = np.concatenate(bucket_words)
        bucket_weights = 1 / np.bincount(bucket_words)[bucket_words]
        return cls(
            word_ids,
            words.bounds,
            _count_repeats(hashes, words.bounds),
            buckets.view(np.int64),
            bucket_words,
            bucket_weights,
        )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Mean-pool per-bucket values into one value per text."""
        word_means = np.bincount(
            self.bucket_words, bucket_values[self.buckets] * self.bucket_shares
        )
        sums = row_sums(word_means[self.word_numbers], self.text_bounds)
        sums = (
            sums
            + bucket_values[END_MARKER]
            + self.repeats * bucket_values[REPEAT_MARKER]
        )
        return sums / (np.diff(self.text_bounds) + 1 + self.repeats)

    def bag(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse feature vector of a single text as (distinct buckets, normalised weights)."""
        weights = np.bincount(self.word_numbers)[self.bucket_words] * self.bucket_shares
        buckets, inverse_indices = np.unique(
            np.append(self.buckets, [END_MARKER, REPEAT_MARKER]), return_inverse=True
        )
        weights = np.bincount(inverse_indices, np.append(weights, [1, self.repeats[0]]))
        return buckets.astype(np.int32), (weights / weights.sum()).astype(np.float32)


def _count_repeats(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    trigrams = (hashes[:-2] * GOLDEN_RATIO + hashes[1:-1]) * GOLDEN_RATIO + hashes[2:]
    sorted_trigrams = (
        np.sort(trigrams[start : max(start, end - 2)])
        for start, end in zip(offsets, offsets[1:])
    )
    return np.array(
        [np.count_nonzero(values[1:] == values[:-1]) for values in sorted_trigrams]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SubwordClassifier:
    """A binary text classifier whose size is independent of the training data.

    `embeddings` has one row per bucket, and `output` has one column per class.
    """

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str,
        config: TrainingConfig = TrainingConfig(),
    ) -> SubwordClassifier:
        """Train on the texts in `docs` and the 0/1 column `label_col` of `labels`, joined on doc_id.

        Conflicting labels are resolved by majority vote, and duplicate rows count once.
        With no training examples, every score is 0.5.
        """
        return cls.from_examples(
            _sample_training_examples(
                docs, get_majority_labels(labels, label_col), config
            ),
            config,
        )

    @classmethod
    def from_examples(
        cls, examples: list[tuple[str, int]], config: TrainingConfig = TrainingConfig()
    ) -> SubwordClassifier:
        """Train with SGD on the cross-entropy loss, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(config.seed)
        embeddings = np.zeros((REPEAT_MARKER + 1, config.dimensions), np.float32)
        output = rng.standard_normal((config.dimensions, NUM_CLASSES), np.float32)
        bias = np.zeros(NUM_CLASSES, np.float32)
        bags = [Features.of(pa.array([text])).bag() for text, _ in examples]
        order = rng.permutation(np.arange(config.steps) % len(bags)) if bags else []
        for step, example_index in enumerate(order):
            (buckets, weights), learning_rate = bags[
                example_index
            ], config.learning_rate * (1 - step / config.steps)
            vectors = embeddings.take(buckets, axis=0)
            doc_vector = weights @ vectors
            logit_grad = _softmax(doc_vector @ output + bias)
            logit_grad[examples[example_index][1]] -= 1
            embeddings[buckets] = vectors - np.outer(
                weights, learning_rate * EMBEDDING_BOOST * (output @ logit_grad)
            )
            output -= learning_rate * np.outer(doc_vector, logit_grad)
            bias -= learning_rate * logit_grad
        return cls(embeddings, output, bias)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, score) for each row of `docs`: the probability of label 1, based only on its full text.

        A null or empty text is scored from the end marker. Duplicate rows and rows with a null doc_id each
        produce an output row. Other columns are ignored. No shuffle is required.
        """
        # Both layers are linear, so the buckets' logits can be averaged instead of their vectors.
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            ((self.embeddings @ self.output).T.copy(), self.bias)
        )

        def score_batch(batch: pa.RecordBatch) -> dict:
            (bucket_logits, bias), features = broadcast_model.value, Features.of(
                batch["text"]
            )
            logits = (
                np.stack(
                    [features.means(class_logits) for class_logits in bucket_logits],
                    axis=1,
                )
                + bias
            )
            return {
                "doc_id": batch["doc_id"],
                "score": _softmax(logits.astype(np.float64))[:, 1].copy(),
            }

        return map_texts(
            select_id_and_text(docs), score_batch, "doc_id long, score double"
        )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> list[tuple[str, int]]:
    """Sample (text, label) pairs, selecting on ids and lengths first so only sampled texts are shuffled or collected."""
    texts_df = select_id_and_text(docs).withColumn(
        "draw", xxhash64(lit(config.seed), "doc_id", "text")
    )
    candidates_df = texts_df.select(
        "doc_id", "draw", length("text").alias("chars")
    ).distinct()
    candidates_df = (
        candidates_df.join(broadcast_if_small(labels), "doc_id")
        .orderBy("draw")
        .limit(config.max_examples)
    )
    labels_by_hash = {}
    remaining_chars = config.max_chars
    for row in candidates_df.collect():
        if row.chars <= remaining_chars:
            labels_by_hash[row.draw], remaining_chars = (
                row.label,
                remaining_chars - row.chars,
            )
    sampled_hashes_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array([*labels_by_hash], pa.int64())})
    )
    sampled_rows = (
        texts_df.join(broadcast(sampled_hashes_df), "draw", "left_semi")
        .select("draw", "text")
        .distinct()
        .collect()
    )
    return [
        (text, labels_by_hash[sample_hash])
        for sample_hash, text in sorted(sampled_rows)
    ]
