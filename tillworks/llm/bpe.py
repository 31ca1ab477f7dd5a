"""BPE encoding and decoding, using a divide-and-conquer merge to encode texts of any length.

A long text is split recursively at its midpoint, so it does not need to contain whitespace. The leaf chunks
are encoded independently, across multiple tasks for the longest texts. Chunks are then merged bottom-up: a
window around each boundary is re-encoded, doubling in size until it matches the tokens on both sides.
"""

from __future__ import annotations

import itertools
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, posexplode, sha2, struct

from tillworks.llm.arrays import lengths_to_offsets, from_list_array, to_binary_array
from tillworks.llm.corpus import select_id_and_text
from tillworks.llm.tasks import Batches, map_batches, map_texts, stream_groups
from tillworks.llm.tokenizer import (
    ColumnTokenizer,
    Encoded,
    ids_column,
    ids_type,
    broadcast_tokenizer,
)
from tillworks.session import SHUFFLE_PARTITIONS_KEY

LEAF_CHARS = 16_384
TASK_CHARS = 65_536
INITIAL_WINDOW_CHARS = 96
# Exceeds the number of tokens a special token or contraction can split into when truncated at a window edge.
MIN_MATCHING_TOKENS = 16


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    packed: bool = False,
    decode: bool = False,
    keep_order: bool = False,
    leaf_chars: int = LEAF_CHARS,
    task_chars: int = TASK_CHARS,
) -> DataFrame:
    """Tokenize each row of `docs` (doc_id, text) into (doc_id, n_tokens, ids), plus `decoded` text if `decode` is set.

    The ids match the tokenizer library's output for the whole text, as an array or, if `packed`, as bytes.
    Texts longer than `leaf_chars` are split recursively. Only texts longer than `task_chars` are shuffled, to
    distribute their chunks across tasks, and they come last in the output. With `keep_order`, each text is
    encoded entirely in its original task instead. A null or empty text has no token ids. Duplicate rows and
    rows with a null doc_id each produce an output row. Other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    schema = (
        f"doc_id long, n_tokens long, ids {ids_type(packed)}"
        + ", decoded string" * decode
    )

    def build_output_columns(
        doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> dict:
        columns = {
            "doc_id": doc_ids,
            "n_tokens": np.diff(offsets),
            "ids": ids_column(ids, offsets, packed),
        }
        return columns | (
            {"decoded": tokenizer.value.decode(ids, offsets)} if decode else {}
        )

    def encode_batch(batch: pa.RecordBatch) -> dict:
        return build_output_columns(
            batch["doc_id"],
            *encode_in_chunks(tokenizer.value, batch["text"], leaf_chars),
        )

    def merge_branches(batches: Batches) -> Batches:
        for row, branches in stream_groups(batches, "row"):
            texts, ids = zip(
                *(
                    (branch["text"], np.frombuffer(branch["ids"], np.int32))
                    for branch in branches
                )
            )
            merged_ids = merge_encodings(tokenizer.value, texts, ids)
            columns = build_output_columns(
                pa.array([row["doc_id"]], pa.int64()),
                merged_ids,
                lengths_to_offsets([len(merged_ids)]),
            )
            yield from itertools.repeat(pa.record_batch(columns), row["copies"])

    texts_df = select_id_and_text(docs)
    is_long = F.length("text") > task_chars
    if keep_order:
        return map_texts(texts_df, encode_batch, schema)
    branches_df = _encode_branches(
        texts_df.filter(is_long), tokenizer, leaf_chars, task_chars
    )
    branches_df = branches_df.repartition("row").sortWithinPartitions("row", "branch")
    return map_texts(texts_df.filter(~is_long), encode_batch, schema).union(
        map_batches(branches_df, merge_branches, schema)
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode each row of `encoded_df` (doc_id, ids array) into (doc_id, text), skipping null and unknown token ids."""
    tokenizer = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            texts = tokenizer.value.decode(*from_list_array(batch["ids"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    ids = array_compact(col("ids").cast("array<int>")).alias("ids")
    ids_df = encoded_df.select(col("doc_id").cast("long").alias("doc_id"), ids)
    return map_batches(ids_df, decode_batches, "doc_id long, text string")


def split_recursively(text: str, max_chars: int) -> list[str]:
    """Bisect `text` into leaf chunks, never splitting before a combining mark, which normalisation may reorder."""
    if len(text) <= max(max_chars, 1):
        return [text]
    middle = len(text) // 2
    while middle < len(text) and unicodedata.category(text[middle]).startswith("M"):
        middle += 1
    return (
        [text]
        if middle == len(text)
        else split_recursively(text[:middle], max_chars)
        + split_recursively(text[middle:], max_chars)
    )


def encode_in_chunks(
    tokenizer: ColumnTokenizer, texts: pa.Array, leaf_chars: int
) -> Encoded:
    """Split `texts` into chunks, encode all chunks in one batch, and merge the token ids for each text."""
    chunks_per_text = [
        split_recursively(text, leaf_chars) for text in texts.to_pylist()
    ]
    ids, offsets = tokenizer.encode(
        pa.array(itertools.chain.from_iterable(chunks_per_text), pa.string())
    )
    encoded_chunks = iter(np.split(ids, offsets[1:-1]))
    rows = [
        merge_encodings(
            tokenizer, chunks, list(itertools.islice(encoded_chunks, len(chunks)))
        )
        for chunks in chunks_per_text
    ]
    return np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])


def merge_encodings(
    tokenizer: ColumnTokenizer, texts: list[str], ids: list[np.ndarray]
) -> np.ndarray:
    """Merge the token ids of consecutive `texts` into the encoding of their concatenation."""
    if len(texts) == 1:
        return ids[0]
    middle = len(texts) // 2
    left_ids = merge_encodings(tokenizer, texts[:middle], ids[:middle])
    right_ids = merge_encodings(tokenizer, texts[middle:], ids[middle:])
    return _merge_at_boundary(
        tokenizer, "".join(texts[:middle]), left_ids, "".join(texts[middle:]), right_ids
    )


def _merge_at_boundary(
    tokenizer: ColumnTokenizer,
    left_text: str,
    left_ids: np.ndarray,
    right_text: str,
    right_ids: np.ndarray,
) -> np.ndarray:
    """Merge two adjacent encodings by re-encoding a window around their boundary and splicing it in.

    The window's left part is also encoded on its own. If its common prefix with the window overlaps its
    common suffix with `left_ids`, both encodings have the same tokens at the same position. The right side
    is symmetric. A token sequence is a valid BPE encoding if every adjacent pair is
    (Berglund and van der Merwe, 2023), and splicing at shared tokens preserves that property.
    """
    window_chars = INITIAL_WINDOW_CHARS
    while True:
        ids, offsets = tokenizer.encode_strings(
            [
                left_text[-window_chars:],
                right_text[:window_chars],
                left_text[-window_chars:] + right_text[:window_chars],
            ]
        )
        tail, head, window = np.split(ids, offsets[1:-1])
        prefix_len = _common_prefix_length(tail, window)
        suffix_len = _common_prefix_length(head[::-1], window[::-1])
        left_overlap = (
            prefix_len + _common_prefix_length(tail[::-1], left_ids[::-1]) - len(tail)
        )
        right_overlap = suffix_len + _common_prefix_length(head, right_ids) - len(head)
        sides = ((left_overlap, left_text), (right_overlap, right_text))
        if all(
            overlap >= MIN_MATCHING_TOKENS or window_chars >= len(text)
            for overlap, text in sides
        ):
            left_prefix = left_ids[: len(left_ids) - len(tail) + prefix_len]
            right_suffix = right_ids[len(head) - suffix_len :]
            return np.concatenate(
                [
                    left_prefix,
                    window[prefix_len : len(window) - suffix_len],
                    right_suffix,
                ]
            )
        window_chars *= 2


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _encode_branches(
    texts_df: DataFrame, tokenizer: Broadcast, leaf_chars: int, task_chars: int
) -> DataFrame:
    """Split long texts into task-sized branches and encode them in parallel, returning (row, branch, text, ids).

    Duplicate rows are encoded once, with their count in `row.copies`.
    """

    def split_batch(batch: pa.RecordBatch) -> dict:
        return {
            "row": batch["row"],
            "texts": [
                split_recursively(text, task_chars)
                for text in batch["text"].to_pylist()
            ],
        }

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids = to_binary_array(
            *encode_in_chunks(tokenizer.value, batch["text"], leaf_chars)
        )
        return {
            "row": batch["row"],
            "branch": batch["branch"],
            "text": batch["text"],
            "ids": ids,
        }

    row_type = "struct<doc_id: long, digest: string, copies: long>"
    row_key = struct("doc_id", sha2("text", 256), "count").cast(row_type).alias("row")
    deduplicated_df = texts_df.groupBy("doc_id", "text").count().select(row_key, "text")
    split_df = map_texts(
        deduplicated_df, split_batch, f"row {row_type}, texts array<string>"
    )
    branches_df = split_df.select("row", posexplode("texts").alias("branch", "text"))
    # Set the partition count explicitly, or Spark would coalesce a long text's few megabytes back into one task.
    repartitioned_df = branches_df.repartition(
        int(texts_df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)), "row", "branch"
    )
    return map_texts(
        repartitioned_df,
        encode_batch,
        f"row {row_type}, branch int, text string, ids binary",
    )
