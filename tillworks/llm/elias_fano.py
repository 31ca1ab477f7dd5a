"""Elias-Fano encoding of non-decreasing sequences, with vectorised random access and successor search.

Each value's low bits are stored verbatim. Its high bits are unary-coded: value i sets bit `high + i`. This takes
about 2 + log2(range / length) bits per value.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from tillworks.llm.arrays import narrowed, pack_bits, read_bits

HEADER_BYTES = 24


def encode(values: np.ndarray) -> np.ndarray:
    """Encode `values` as bytes: a header, the high bits, then the low bits.

    The header holds three 64-bit integers: the value count, the low-bit width and the byte size of the high bits.
    """
    values = values.astype(np.int64, copy=False)
    low_width = (
        max(0, (int(values[-1]) // len(values)).bit_length() - 1) if len(values) else 0
    )
    bit_positions = (values >> low_width) + np.arange(len(values))
    unary = np.zeros(bit_positions.max(initial=0) + 2, bool)
    unary[bit_positions] = True
    high_bits = np.packbits(unary)
    header = np.array([len(values), low_width, len(high_bits)], "<i8").view(np.uint8)
    return np.concatenate(
        [header, high_bits, pack_bits(values, low_width), np.zeros(8, np.uint8)]
    )


class EliasFano:
    """Reader for an encoded sequence. Reads low bits in place and lazily builds two select tables over the high bits."""

    def __init__(self, encoded: np.ndarray):
        self._length, self._width, high_bytes = (
            encoded[:HEADER_BYTES].view("<i8").tolist()
        )
        self._unary, self._lows = np.split(encoded[HEADER_BYTES:], [high_bytes])

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        high_bits = self._highs.take(indices).astype(np.int64)
        return (
            high_bits << self._width | read_bits(self._lows, indices, self._width)
            if self._width
            else high_bits
        )

    def successor(
        self, targets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """For each target, return the first index in [start, end) whose value is >= target, or end if there is none."""
        high_bits = np.minimum(targets >> self._width, len(self._firsts) - 2)
        low_bits = targets & ((1 << self._width) - 1)
        indices, upper_bounds = (
            self._firsts.take(bucket).astype(np.int64).clip(starts, ends)
            for bucket in (high_bits, high_bits + 1)
        )
        active_queries = np.flatnonzero(indices < upper_bounds)
        left = indices[active_queries]
        right = upper_bounds[active_queries]
        low_bits = low_bits[active_queries]
        while len(active_queries):
            middle = (left + right) >> 1
            below_target = read_bits(self._lows, middle, self._width) < low_bits
            left = np.where(below_target, middle + 1, left)
            right = np.where(below_target, right, middle)
            indices[active_queries] = left
            unresolved = np.flatnonzero(left < right)
            active_queries = active_queries[unresolved]
            left = left[unresolved]
            right = right[unresolved]
            low_bits = low_bits[unresolved]
        return indices

    @cached_property
    def _highs(self) -> np.ndarray:
        return narrowed(
            np.flatnonzero(np.unpackbits(self._unary).view(bool))
            - np.arange(self._length)
        )

    @cached_property
    def _firsts(self) -> np.ndarray:
        """For each h, the index of the first value whose high bits are >= h. Trailing entries are the sequence length."""
        zero_positions = np.flatnonzero(np.unpackbits(~self._unary).view(bool))
        return narrowed(
            np.concatenate(
                [[0], zero_positions - np.arange(len(zero_positions)), [self._length]]
            )
        )
