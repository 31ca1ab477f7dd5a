"""Vectorized word splitting and hashing. A word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillworks.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    read_uint64_at,
    from_binary_array,
    mix64,
    concat_ranges,
    to_binary_array,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = 0x20
# Longer words are rare, so they are hashed individually.
SHORT_WORD_BYTES = 64
BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in the UTF-8 buffer `data`. Text i contains words bounds[i] to bounds[i + 1] (exclusive)."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> WordSpans:
        """Split `texts` into words. Null text has no words, and `lower` lowercases A-Z only."""
        texts = texts.cast(pa.string()).fill_null("")
        text_bytes, text_offsets = from_binary_array(
            pc.binary_join_element_wise("", texts, " ")
        )
        data = np.concatenate([text_bytes, np.full(8, SPACE, np.uint8)])
        if lower:
            data += (data - ord("A") < 26).view(np.uint8) * np.uint8(32)
        is_whitespace = (data == SPACE) | (data - 0x09 < 5)
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        starts = boundaries[::2] + 1
        return cls(
            data,
            starts,
            boundaries[1::2] - boundaries[::2],
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        hashes = mix64(
            self._bytes(slice(None), 0)
            ^ (self.lengths + seed).view(np.uint64) * GOLDEN_RATIO
        )
        remaining = np.flatnonzero(self.lengths > 8)
        for offset in range(8, SHORT_WORD_BYTES, 8):
            hashes[remaining] = mix64(
                hashes[remaining] ^ self._bytes(remaining, offset)
            )
            remaining = remaining[self.lengths[remaining] > offset + 8]
        for index, start, length in zip(
            remaining, self.starts[remaining], self.lengths[remaining]
        ):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + length], seed
            )
        return hashes

    def strings(self, indices: np.ndarray) -> pa.Array:
        lengths = self.lengths[indices]
        return to_binary_array(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        ).view(pa.string())

    def _bytes(self, indices: np.ndarray | slice, offset: int) -> np.ndarray:
        num_bytes = np.minimum(self.lengths[indices] - offset, 8)
        return (
            read_uint64_at(self.data, self.starts[indices] + offset)
            & BYTE_PREFIX_MASKS[num_bytes]
        )


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct value, and the inverse indices that map each element to its distinct value."""
    encoded = pa.array(hashes).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[inverse] = np.arange(len(hashes))
    return unique_indices, inverse
