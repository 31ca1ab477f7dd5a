"""Tokenize whole columns using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import itertools
import os
import secrets
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillworks.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
    to_list_array,
)
from tillworks.llm.words import WordSpans, distinct

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_TOKENIZER_BYTES = 64 << 20
MEMO_SLOT_BITS = 22
MEMO_IDS = 1 << 24
# Delimits words that are batched into one string for the library. Chosen because it rarely occurs in text.
SEPARATOR = "\x01"
WORDS_PER_STRING = 128

# (flat token ids, offsets of each text's ids)
Encoded = tuple[np.ndarray, np.ndarray]


class ColumnTokenizer:
    """Produces the same ids as the library's `encode(text, add_special_tokens=False)`, without truncation or padding.

    If the tokenizer drops whitespace and encodes each word independently, each worker caches recent words and
    calls the library only on cache misses. The cache key is a randomly seeded 64-bit hash of the word.
    """

    def __init__(self, definition: str):
        self._definition = definition

    @classmethod
    def load(cls, path: str | None = None) -> ColumnTokenizer:
        """Load the tokenizer at `path`, or the default one from the TOKENIZER_DIR directory if no path is given."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        if file.stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{file} is too large to send to every executor")
        return cls(file.read_text(encoding="utf-8"))

    @cached_property
    def library(self) -> Tokenizer:
        # Disable parallelism by default because a Spark task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_strings(self, texts: list[str]) -> Encoded:
        """Encode directly with the library, bypassing the cache. Intended for a few short strings."""
        rows = [
            encoding.ids
            for encoding in self.library.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        offsets = lengths_to_offsets([len(ids) for ids in rows])
        return (
            np.fromiter(itertools.chain.from_iterable(rows), np.int32, offsets[-1]),
            offsets,
        )

    def encode(self, texts: pa.Array) -> Encoded:
        if not self._encodes_word_by_word:
            return self.encode_strings(texts.to_pylist())
        words, cache = WordSpans.of(texts), self._memo
        hashes = words.hashes(cache.seed)
        starts, counts, misses = cache.find(hashes)
        unique_indices, inverse = distinct(hashes[misses])
        unique_misses = misses[unique_indices]
        new_starts, new_counts = cache.add(
            hashes[unique_misses], *self._encode_words(words.strings(unique_misses))
        )
        starts[misses], counts[misses] = new_starts[inverse], new_counts[inverse]
        return (
            cache.ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[words.bounds],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode ids to text, matching the library's `decode(ids, skip_special_tokens=False)`, which drops unknown ids."""
        in_vocab = (ids >= 0) & (ids < len(self._tokens))
        if not in_vocab.all():
            ids = ids[in_vocab]
            offsets = lengths_to_offsets(in_vocab)[offsets]
        if self.library.decoder is None and not self._tokens.null_count:
            return pc.binary_join(to_list_array(self._tokens.take(ids), offsets), " ")
        rows = to_list_array(ids, offsets).to_pylist()
        return pa.array(
            self.library.decode_batch(rows, skip_special_tokens=False), pa.string()
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        max_id = max(self.library.get_vocab().values())
        return pa.array(
            [self.library.id_to_token(token_id) for token_id in range(max_id + 1)],
            pa.string(),
        )

    @cached_property
    def _memo(self) -> _WordCache:
        return _WordCache()

    @cached_property
    def _encodes_word_by_word(self) -> bool:
        added_tokens = [
            token.content for token in self.library.get_added_tokens_decoder().values()
        ]
        if not getattr(self.library.model, "end_of_word_suffix", None) or any(
            len(text.split()) != 1 for text in added_tokens
        ):
            return False
        probe = f" It's\t12,\n\n{SEPARATOR}\x0bé\x0c(a)\r  b "
        text_ids, word_ids, separator_ids = (
            self.encode_strings(texts)[0]
            for texts in ([probe], probe.split(), [SEPARATOR])
        )
        return len(separator_ids) == 1 and np.array_equal(text_ids, word_ids)

    def _encode_words(self, words: pa.Array) -> Encoded:
        """Encode many words per string, because the library's per-string overhead is twice the cost of a word."""
        delimited_words = pc.binary_join_element_wise(words, SEPARATOR, " ")
        word_batches = to_list_array(
            delimited_words,
            np.append(np.arange(0, len(words), WORDS_PER_STRING), len(words)),
        )
        ids, _ = self.encode_strings(pc.binary_join(word_batches, " ").to_pylist())
        is_separator = ids == ids[-1:]
        ends = np.flatnonzero(is_separator)
        if len(ends) != len(words):
            return self.encode_strings(words.to_pylist())
        return ids[~is_separator], np.append(0, ends - np.arange(len(ends)))


class _WordCache:
    """Fixed-size, direct-mapped cache of token ids per word.

    A slot collision evicts the existing entry, and the whole cache is cleared when the id buffer is full.
    """

    def __init__(self) -> None:
        self.seed = secrets.randbits(62)
        self._empty()

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (start offsets into `ids`, token counts, cache miss indices). Starts and counts are invalid for misses."""
        if self._used > MEMO_IDS:
            self._empty()
        entries = self._slots.take(self._slot_of(hashes))
        misses = np.flatnonzero(entries["hash"] != hashes)
        return (
            entries["start"].astype(np.int64),
            entries["count"].astype(np.int64),
            misses,
        )

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        entries = np.empty(len(hashes), self._slots.dtype)
        entries["hash"], entries["start"], entries["count"] = (
            hashes,
            self._used + offsets[:-1],
            np.diff(offsets),
        )
        if self._used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self._used], ids])
        self.ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        self._slots[self._slot_of(hashes)] = entries
        return entries["start"], entries["count"]

    def _empty(self) -> None:
        self._slots = np.zeros(
            1 << MEMO_SLOT_BITS,
            [("hash", np.uint64), ("start", np.int32), ("count", np.int32)],
        )
        self.ids, self._used = np.empty(MEMO_IDS, np.int32), 0

    @staticmethod
    def _slot_of(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - MEMO_SLOT_BITS)).view(np.int64)


def broadcast_tokenizer(
    spark: SparkSession, path: str | None
) -> Broadcast[ColumnTokenizer]:
    """Broadcast the tokenizer, so only the driver needs the file. Each worker reuses its copy and word cache for the job."""
    return spark.sparkContext.broadcast(ColumnTokenizer.load(path))


def ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def ids_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Build a column of token id arrays or, if `packed`, a binary column of little-endian uint32 values."""
    return (
        to_binary_array(ids.astype("<u4"), offsets)
        if packed
        else to_list_array(ids.astype(np.int32, copy=False), offsets)
    )
