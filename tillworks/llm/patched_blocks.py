"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block of 256 values is bit-packed as offsets from the block's minimum, at a bit width that fits most of
them. Values that do not fit are exceptions, whose high bits and positions are stored separately.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from tillworks.llm.arrays import (
    lengths_to_offsets,
    narrowed,
    get_row_indices,
    pack_bits,
    unpack_bits,
)

BLOCK_VALUES = 256
# Bytes per block for each bit of width.
STRIPE_BYTES = BLOCK_VALUES // 8
# Blocks are processed in batches small enough to fit in the CPU cache.
BLOCKS_PER_BATCH = 256


class PatchedBlocks(NamedTuple):
    """A PFOR-encoded array. Block b spans stripes [block_starts[b], block_starts[b + 1]), one per bit of width."""

    minima: np.ndarray
    block_starts: np.ndarray
    stripes: np.ndarray
    exception_starts: np.ndarray
    exception_positions: np.ndarray
    exception_highs: np.ndarray

    @classmethod
    def pack(cls, values: np.ndarray, percentile: float = 90) -> PatchedBlocks:
        """Encode `values`, choosing each block's bit width so that at least `percentile` percent of its values fit."""
        if not 0 < percentile <= 100:
            raise ValueError("percentile must lie in (0, 100]")
        padding = np.repeat(values[-1:], -len(values) % BLOCK_VALUES)
        offsets = np.concatenate(
            [values, padding], dtype=np.uint32, casting="unsafe"
        ).reshape(-1, BLOCK_VALUES)
        minima = offsets.min(axis=1)
        offsets -= minima[:, None]
        rank = math.ceil(percentile / 100 * BLOCK_VALUES) - 1
        widths = np.frexp(np.partition(offsets, rank, axis=1)[:, rank])[1]
        block_starts = lengths_to_offsets(widths)
        stripes = np.empty((block_starts[-1], STRIPE_BYTES), np.uint8)
        for width, blocks in _batch_blocks_by_width(widths):
            packed = pack_bits(offsets[blocks].reshape(-1), width).reshape(
                len(blocks), width, STRIPE_BYTES
            )
            stripes[block_starts[blocks, None] + np.arange(width)] = packed
        offsets >>= widths[:, None].astype(np.uint32)
        exceptions = np.flatnonzero(offsets != 0)
        exception_starts = np.searchsorted(
            exceptions, np.arange(len(offsets) + 1) * BLOCK_VALUES
        )
        positions = exceptions % BLOCK_VALUES
        high_bits = offsets.reshape(-1)[exceptions]
        return cls(
            *map(
                narrowed,
                (
                    minima,
                    block_starts,
                    stripes.reshape(-1),
                    exception_starts,
                    positions,
                    high_bits,
                ),
            )
        )

    def unpack(self, start: int, end: int) -> np.ndarray:
        """Decode the values at positions [start, end), reading only the blocks that contain them."""
        start_block = start // BLOCK_VALUES
        end_block = -(-end // BLOCK_VALUES)
        block_starts = self.block_starts[start_block : end_block + 1].astype(np.int64)
        stripes = self.stripes.reshape(-1, STRIPE_BYTES)
        widths = np.diff(block_starts)
        values = np.zeros((end_block - start_block, BLOCK_VALUES), np.uint32)
        for width, blocks in _batch_blocks_by_width(widths):
            packed = stripes.take(block_starts[blocks, None] + np.arange(width), axis=0)
            values[blocks] = unpack_bits(packed.reshape(-1), width).reshape(
                -1, BLOCK_VALUES
            )
        exception_starts = self.exception_starts[start_block : end_block + 1].astype(
            np.int64
        )
        exception_slice = slice(exception_starts[0], exception_starts[-1])
        blocks = get_row_indices(exception_starts)
        patches = self.exception_highs[exception_slice].astype(np.uint32) << widths[
            blocks
        ].astype(np.uint32)
        values[blocks, self.exception_positions[exception_slice]] |= patches
        values += self.minima[start_block:end_block, None]
        return values.reshape(-1)[
            start - start_block * BLOCK_VALUES : end - start_block * BLOCK_VALUES
        ]


def _batch_blocks_by_width(widths: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Group blocks into (bit width, block indices) batches, skipping zero-width blocks."""
    blocks_by_width = {
        int(width): np.flatnonzero(widths == width)
        for width in np.unique(widths)
        if width
    }
    return [
        (width, blocks[start : start + BLOCKS_PER_BATCH])
        for width, blocks in blocks_by_width.items()
        for start in range(0, len(blocks), BLOCKS_PER_BATCH)
    ]
