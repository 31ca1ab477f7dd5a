"""Aggregation and shuffle compression for non-negative integer tables, stored as matrices with one row per field."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from tillworks.llm.arrays import get_row_indices, row_sums, find_run_offsets

MIN_MERGE_ENTRIES = 1 << 21
CODEC = "zstd"


def compress(table: Iterable[np.ndarray]) -> bytes:
    """Compress a table, splitting each field into byte planes, which compress far better than raw integers."""
    fields = [np.ascontiguousarray(field, "<i8") for field in table]
    widths = [(int(field.max(initial=0)).bit_length() + 7) // 8 for field in fields]
    planes = [
        field.view(np.uint8).reshape(-1, 8)[:, :width].T.reshape(-1)
        for field, width in zip(fields, widths)
    ]
    header = len(fields[0]).to_bytes(4, "little") + bytes([len(widths), *widths])
    return header + pa.compress(np.concatenate(planes), CODEC, asbytes=True)


def decompress(data: bytes) -> np.ndarray:
    num_entries = int.from_bytes(data[:4], "little")
    widths = data[5 : 5 + data[4]]
    content = pa.decompress(
        memoryview(data)[5 + len(widths) :],
        num_entries * sum(widths),
        CODEC,
        asbytes=True,
    )
    planes = iter(np.frombuffer(content, np.uint8).reshape(sum(widths), num_entries))
    table = np.zeros((len(widths), num_entries, 8), np.uint8)
    for field, width in zip(table, widths):
        for byte_index in range(width):
            field[:, byte_index] = next(planes)
    return table.view("<i8")[:, :, 0]


def sort_and_group_entries(
    fields: Iterable[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the entries lexicographically and the offsets of equal runs in that order."""
    keys, *remaining_fields = fields
    for field in remaining_fields:
        radix = int(field.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = compute_dense_ranks(*sort_and_group_entries([keys]))
        keys = keys.astype(np.int64, copy=False) * radix + field
    order = np.argsort(keys)
    return order, find_run_offsets(keys[order])


def compute_dense_ranks(order: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the dense rank of each entry, given the result of `sort_and_group_entries`."""
    ranks = np.empty(len(order), np.int64)
    ranks[order] = get_row_indices(offsets)
    return ranks


def sum_by_key(tables: Iterable[np.ndarray], fields: int) -> np.ndarray:
    """Sum the last field, grouped and sorted by the others. Memory use scales with the number of distinct keys."""

    def merge_chunks(chunks: list[np.ndarray]) -> np.ndarray:
        table = np.hstack(chunks)
        chunks.clear()
        order, offsets = sort_and_group_entries(table[:-1])
        sums = row_sums(table[-1][order], offsets)
        table = table.take(order[offsets[:-1]], axis=1)
        table[-1] = sums
        return table

    buffer = [np.zeros((fields, 0), np.int64)]
    num_pending = 0
    for table in tables:
        buffer.append(table)
        num_pending += table.shape[1]
        if num_pending > max(MIN_MERGE_ENTRIES, buffer[0].shape[1]):
            buffer, num_pending = [merge_chunks(buffer)], 0
    return merge_chunks(buffer)
