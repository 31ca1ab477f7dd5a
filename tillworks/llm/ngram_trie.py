"""One shard of a trigram model, stored as a trie of Elias-Fano encoded levels (Pibiri and Venturini, 2017).

Level k stores the last word of every k-gram, grouped by its (k-1)-gram prefix. Pointers give each group's
range. Each group's ids are offset by a base, the last value of the previous group, which makes the level
monotonic. A word is then found by a successor search for its id plus the base, within its context's range.
"""

from __future__ import annotations

import numpy as np

from tillworks.llm import elias_fano
from tillworks.llm.arrays import (
    lengths_to_offsets,
    get_row_indices,
    row_sums,
    find_run_offsets,
)
from tillworks.llm.elias_fano import EliasFano

NGRAM_ORDER = 3
# Probabilities are quantised to one byte as -log10(p) in steps of 1/16. The last code is reserved for zero.
CODES_PER_DECADE = 16
ZERO_PROBABILITY_CODE = 255
PROBABILITIES = np.append(
    10.0 ** (-np.arange(ZERO_PROBABILITY_CODE) / CODES_PER_DECADE), 0.0
)
# Queries are processed in batches small enough to fit in the CPU cache.
QUERY_BATCH_SIZE = 1 << 15


def quantise(probabilities: np.ndarray) -> np.ndarray:
    return (
        np.rint(-CODES_PER_DECADE * np.log10(probabilities))
        .clip(0, ZERO_PROBABILITY_CODE - 1)
        .astype(np.uint8)
    )


def build_trie(
    trigrams: np.ndarray, counts: np.ndarray, discount: float, n_tokens: int
) -> dict[str, np.ndarray]:
    """Build a shard's arrays from its sorted, distinct trigrams, given as three rows of word ids.

    Each bigram stores its discounted count divided by `n_tokens`, and its backoff weight: the probability mass
    freed by discounting its successors. Each trigram stores its discounted count divided by its prefix's count.
    """
    bigram_offsets = find_run_offsets(trigrams[0], trigrams[1])
    bigrams = trigrams[:2, bigram_offsets[:-1]]
    unigram_offsets = find_run_offsets(bigrams[0])
    unigrams = bigrams[0, unigram_offsets[:-1]]
    bigram_counts = row_sums(counts, bigram_offsets)
    arrays = {
        "pair_shares": quantise((bigram_counts - discount) / max(n_tokens, 1)),
        "pair_backoffs": quantise(discount * np.diff(bigram_offsets) / bigram_counts),
        "trigram_shares": quantise(
            (counts - discount) / bigram_counts[get_row_indices(bigram_offsets)]
        ),
    }
    levels = (
        (unigrams, lengths_to_offsets([len(unigrams)])),
        (bigrams[1], unigram_offsets),
        (trigrams[2], bigram_offsets),
    )
    for level, (ids, offsets) in enumerate(levels):
        group_bases = lengths_to_offsets(np.append(0, ids)[offsets[1:]])[:-1]
        # The leading zero is the base of the first group.
        arrays[f"words_{level}"] = elias_fano.encode(
            np.append(0, ids + np.repeat(group_bases, np.diff(offsets)))
        )
        arrays[f"pointers_{level}"] = elias_fano.encode(offsets)
    return arrays


class Trie:
    def __init__(self, arrays: dict[str, np.ndarray]):
        self._arrays = arrays
        self._words = [
            EliasFano(arrays[f"words_{level}"]) for level in range(NGRAM_ORDER)
        ]
        self._pointers = [
            EliasFano(arrays[f"pointers_{level}"]) for level in range(NGRAM_ORDER)
        ]

    def look_up(self, trigrams: np.ndarray) -> np.ndarray:
        """Return three rows of quantised codes: prefix bigram probability, its backoff weight, and trigram probability.

        Probabilities are discounted as in `build_trie`. A missing n-gram has probability zero and backoff weight one.
        """
        codes = np.repeat(
            np.array([[ZERO_PROBABILITY_CODE], [0], [ZERO_PROBABILITY_CODE]], np.uint8),
            trigrams.shape[1],
            axis=1,
        )
        for start in range(0, trigrams.shape[1], QUERY_BATCH_SIZE):
            queries = np.arange(start, min(start + QUERY_BATCH_SIZE, trigrams.shape[1]))
            queries, unigram_nodes = self._descend(
                0, queries, np.zeros(len(queries), np.int64), trigrams
            )
            queries, bigram_nodes = self._descend(1, queries, unigram_nodes, trigrams)
            codes[0, queries] = self._arrays["pair_shares"][bigram_nodes]
            codes[1, queries] = self._arrays["pair_backoffs"][bigram_nodes]
            queries, trigram_nodes = self._descend(2, queries, bigram_nodes, trigrams)
            codes[2, queries] = self._arrays["trigram_shares"][trigram_nodes]
        return codes

    def _descend(
        self,
        level: int,
        queries: np.ndarray,
        contexts: np.ndarray,
        trigrams: np.ndarray,
    ) -> tuple:
        """Return the queries whose next word is a child of their context node, and the matching child nodes.

        Consecutive duplicates are searched only once.
        """
        words = trigrams[level, queries]
        runs = find_run_offsets(contexts, words)
        contexts = contexts[runs[:-1]]
        words = words[runs[:-1]]
        values = self._words[level]
        context_runs = find_run_offsets(contexts)
        pointers = self._pointers[level]
        contexts = contexts[context_runs[:-1]]
        run_ids = get_row_indices(context_runs)
        base_pos = pointers[contexts]
        base_pos, last_pos, targets = (
            base_pos[run_ids],
            pointers[contexts + 1][run_ids],
            values[base_pos][run_ids] + words,
        )
        positions = values.successor(targets, base_pos + 1, last_pos + 1)
        children = np.where(
            (positions <= last_pos)
            & (values[np.minimum(positions, last_pos)] == targets),
            positions - 1,
            -1,
        )
        children = np.repeat(children, np.diff(runs))
        return queries[children >= 0], children[children >= 0]
