"""Store a corpus as one stream of token ids, in binary files of patched frame-of-reference blocks.

A folder contains `tokens-*.bin` and a Parquet table `manifest` (file, start, n_tokens, n_docs); `start` is the
offset of the file's first token in the stream. Each file contains whole documents: the `PatchedBlocks` arrays,
plus `doc_ids`, `has_id` and `doc_bounds`, in the `array_files` format. Every task attempt writes to unique
file names, and the manifest, which Spark commits last, lists only the files from successful attempts.
"""

from __future__ import annotations

import itertools
import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from tillworks.llm.array_files import mmap_arrays, create_output_folder, write_arrays
from tillworks.llm.arrays import lengths_to_offsets, find_run_offsets
from tillworks.llm.corpus import select_id_and_text, stored
from tillworks.llm.patched_blocks import PatchedBlocks
from tillworks.llm.tasks import Batches, batch_by_size, map_batches, pieces
from tillworks.llm.tokenizer import ids_column, ids_type, broadcast_tokenizer
from tillworks.sources.folders import StoragePath

MANIFEST = "manifest"
FILE_TOKENS = 4_000_000
FILES_PER_READ_TASK = 4
READ_BATCH_TOKENS = 250_000


def write_token_files(
    docs: DataFrame,
    eos_id: int,
    target: str | None = None,
    tokenizer_path: str | None = None,
    *,
    percentile: float = 90,
    file_tokens: int = FILE_TOKENS,
) -> str:
    """Tokenize `docs` (doc_id, text), append `eos_id` to each, write them by ascending doc_id, and return the folder.

    `target` must be new or empty. Null or empty text is encoded as just `eos_id`, and a document is never split
    across files. Null ids sort last. Rows with duplicate ids are all written, ordered by a hash of their text.
    Empty input produces an empty manifest. Other columns are ignored.
    """
    folder = create_output_folder(docs.sparkSession, target, "tokens")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    uri = folder.uri

    def encode_chunk(chunk: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        ids, offsets = tokenizer.value.encode(chunk["text"])
        return (
            chunk["doc_id"],
            np.insert(ids, offsets[1:], eos_id),
            np.diff(offsets) + 1,
        )

    def write_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for file_chunks in batch_by_size(
            map(encode_chunk, pieces(batches)),
            lambda encoded: len(encoded[1]),
            file_tokens,
        ):
            doc_ids, ids, lengths = zip(*file_chunks)
            doc_ids = pa.concat_arrays(doc_ids)
            offsets = lengths_to_offsets(np.concatenate(lengths))
            index = {
                "doc_ids": doc_ids.fill_null(0).to_numpy(),
                "has_id": doc_ids.is_valid().to_numpy(zero_copy_only=False),
                "doc_bounds": offsets,
            }
            file_name = (
                f"tokens-{partition_id:06d}-{start:012d}-{uuid.uuid4().hex[:12]}.bin"
            )
            write_arrays(
                f"{uri}/{file_name}",
                index | PatchedBlocks.pack(np.concatenate(ids), percentile)._asdict(),
            )
            entry = {
                "part": partition_id,
                "file": file_name,
                "start": start,
                "n_tokens": int(offsets[-1]),
                "n_docs": len(doc_ids),
            }
            yield pa.RecordBatch.from_pylist([entry])
            start += entry["n_tokens"]

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    files = stored(
        map_batches(
            sorted_docs,
            write_partition,
            "part long, file string, start long, n_tokens long, n_docs long",
        )
    )
    # Aggregate first, so the unpartitioned window for the running total processes only one row per task.
    partitions = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partitions = partitions.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - col("size")).alias("before"),
    )
    manifest = files.join(partitions, "part").withColumn(
        "start", col("before") + col("start")
    )
    manifest.select("file", "start", "n_tokens", "n_docs").write.parquet(
        (folder / MANIFEST).path
    )
    return folder.path


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids) for every document in a folder written by `write_token_files`.

    `start` is the document's token offset in the stream. `ids` is an array, or binary if `packed` is set.
    """
    folder = StoragePath(spark, path)
    manifest = spark.read.parquet((folder / MANIFEST).path)
    uri = folder.uri

    def read_partition(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            arrays = mmap_arrays(f"{uri}/{entry['file']}")
            blocks = PatchedBlocks(*(arrays[name] for name in PatchedBlocks._fields))
            doc_ids = pa.array(arrays["doc_ids"], mask=~arrays["has_id"])
            doc_offsets = arrays["doc_bounds"]
            for start_doc, end_doc in itertools.pairwise(
                find_run_offsets(doc_offsets[:-1] // READ_BATCH_TOKENS)
            ):
                offsets = doc_offsets[start_doc : end_doc + 1]
                ids = ids_column(
                    blocks.unpack(offsets[0], offsets[-1]), offsets - offsets[0], packed
                )
                columns = [
                    doc_ids[start_doc:end_doc],
                    entry["start"] + offsets[:-1],
                    np.diff(offsets),
                    ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    num_files = manifest.count()
    num_partitions = max(
        1,
        num_files // FILES_PER_READ_TASK,
        min(num_files, spark.sparkContext.defaultParallelism),
    )
    schema = f"doc_id long, start long, n_tokens long, ids {ids_type(packed)}"
    return map_batches(
        manifest.repartitionByRange(num_partitions, "start").sortWithinPartitions(
            "start"
        ),
        read_partition,
        schema,
    )
