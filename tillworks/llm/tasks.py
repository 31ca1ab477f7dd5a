"""Helpers for running this package's array code inside Spark tasks, on bounded chunks of a partition."""

from __future__ import annotations

import io
import itertools
import zipfile
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tillworks.llm.arrays import lengths_to_offsets, find_run_offsets
from tillworks.sources.scratch import ScratchDirectory

Batches = Iterable[pa.RecordBatch]

# Small enough that the arrays derived from a chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application. If it runs from a zip file, assume it is already shipped."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    archive_path = (
        ScratchDirectory(spark, "library") / f"{package_dir.name}-modules.zip"
    )
    archive_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.uri)
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map each chunk of a DataFrame with a `text` column to the columns that `func` returns."""
    return map_batches(
        df,
        lambda batches: (pa.record_batch(func(chunk)) for chunk in pieces(batches)),
        schema,
    )


def pieces(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `chunk_bytes` bytes of text. A single text is never split."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)
        for start, end in itertools.pairwise(
            find_run_offsets(offsets[:-1] // chunk_bytes)
        ):
            yield batch.slice(start, end - start)


def batch_by_size(
    items: Iterable, get_size: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Group consecutive items into lists, yielding each as soon as its total size reaches `target_size`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += get_size(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def rebatch_by_group(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `keys` so that no group spans batches, yielding (batch, group offsets).

    Each group is buffered in memory, so group size must be bounded.
    """

    def with_offsets(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        return batch, find_run_offsets(*(batch[key].to_numpy() for key in keys))

    pending = []
    for input_batch in batches:
        batch, offsets = with_offsets(pa.concat_batches([*pending, input_batch]))
        if len(offsets) > 2:
            yield batch.slice(0, offsets[-2]), offsets[:-1]
        pending = [batch.slice(offsets[-2])] if batch.num_rows else []
    yield from map(with_offsets, pending)


def stream_groups(batches: Batches, key: str) -> Iterator[tuple[int, Iterator[dict]]]:
    """Stream (key, row iterator) pairs from batches sorted by `key`. Supports groups of any size."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return itertools.groupby(rows, itemgetter(key))
