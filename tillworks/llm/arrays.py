"""Array helpers for tasks: ragged rows, hashing and bit fields, without a Python loop per element.

Ragged data is a flat array with `bounds`: row i is `flat[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def get_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row to which each element belongs."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1 ... of every range, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row; 0 for an empty one."""
    filled = np.flatnonzero(np.diff(bounds))
    partial = np.add.reduceat(values, bounds[filled])
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), partial.dtype)
    sums[filled] = partial
    return sums


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of neighbouring rows that are equal in all columns."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    changes[[0, -1]] = True
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def read_uint64_at(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The little-endian 64-bit integers that start at any byte positions. `data` ends in 8 spare bytes."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[positions]


def narrowed(values: np.ndarray) -> np.ndarray:
    """Non-negative integers in the smallest unsigned type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """The low `width` bits of each value, least significant first, as bytes. Pads with zeros to 64 values."""
    word, shift, split = _get_field_layout(width)
    fields = np.zeros((-(-len(values) // 64), 64), np.uint64)
    fields.reshape(-1)[: len(values)] = values
    fields &= np.uint64((1 << width) - 1)
    packed = np.bitwise_or.reduceat(
        fields << shift, np.searchsorted(word, np.arange(width)).clip(max=63), axis=1
    )
    packed[:, word[-1] + 1 :] = 0
    packed[:, word[split] + 1] |= fields[:, split] >> (64 - shift[split])
    return np.ascontiguousarray(packed, "<u8").reshape(-1).view(np.uint8)


def unpack_bits(data: np.ndarray, width: int) -> np.ndarray:
    """All that `pack_bits` wrote, its padding included."""
    word, shift, split = _get_field_layout(width)
    packed = data.view("<u8").reshape(-1, width)
    fields = packed.take(word, axis=1) >> shift
    fields[:, split] |= packed[:, word[split] + 1] << (64 - shift[split])
    fields &= np.uint64((1 << width) - 1)
    return fields.reshape(-1)


def _get_field_layout(width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64 fields fill `width` 64-bit words: where each starts (word, bit), and which run on into the next word."""
    word, shift = np.divmod(np.arange(64) * width, 64)
    return word, shift.astype(np.uint64), np.flatnonzero(shift + width > 64)


def read_bits(data: np.ndarray, indexes: np.ndarray, width: int) -> np.ndarray:
    """The fields of up to 56 bits at `indexes`, from what `pack_bits` wrote and 8 spare bytes."""
    bits = indexes * width
    fields = read_uint64_at(data, bits >> 3).view(np.int64)
    fields >>= bits & 7
    fields &= (1 << width) - 1
    return fields


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(flat values, bounds). A null list is empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """A binary column with the raw bytes of each ragged row or, without bounds, of each row of a matrix."""
    values = np.ascontiguousarray(values)
    bounds = np.arange(len(values) + 1) if bounds is None else np.asarray(bounds)
    offsets = pa.array(
        bounds * values.itemsize * int(np.prod(values.shape[1:])), pa.int32()
    )
    data = pa.py_buffer(values.reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], data]
    )


def from_binary_array(
    cells: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """(flat values, bounds) of a binary or text column without nulls."""
    cells = cells.cast(pa.large_binary())
    _, offsets, data = cells.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        cells.offset : cells.offset + len(cells) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def binary_array_to_matrix(cells: pa.Array, dtype: np.typing.DTypeLike) -> np.ndarray:
    """One or more binary cells of equal size as the rows of a matrix."""
    return from_binary_array(cells, dtype)[0].reshape(len(cells), -1)
