"""Distributed training and scoring of a word trigram language model with interpolated absolute discounting.

The model is not pruned, so it grows with the corpus and is never loaded on a single machine. It is stored as
a directory of memory-mapped shards. The vocabulary is range-partitioned by word hash. The Elias-Fano tries are
hash-partitioned by each trigram's first two words, which spreads even the most frequent word across all shards.

Documents are processed in chunks. Each chunk sends its deduplicated words or trigrams as one compressed row per
shard. The shard's task either aggregates them or looks them up, and lookup results are shuffled back to the chunk.
"""

from __future__ import annotations

import dataclasses
import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm.array_files import mmap_arrays, create_output_folder, write_arrays
from tillworks.llm.arrays import (
    lengths_to_offsets,
    narrowed,
    row_sums,
    find_run_offsets,
    to_list_array,
)
from tillworks.llm.corpus import select_id_and_text, stored
from tillworks.llm.integer_tables import (
    sum_by_key,
    compress,
    decompress,
    compute_dense_ranks,
    sort_and_group_entries,
)
from tillworks.llm.ngram_trie import PROBABILITIES, Trie, build_trie, quantise
from tillworks.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    batch_by_size,
    map_batches,
    pieces,
    stream_groups,
)
from tillworks.llm.words import WordSpans
from tillworks.sources.folders import StoragePath
from tillworks.sources.scratch import ScratchDirectory

CHUNK_TOKENS = 2_000_000
SHARD_ENTRIES = 2_000_000
# Words are 63-bit hashes. This reserved value terminates each document and is the context of its first word.
END = 0
UNKNOWN_ID = 0
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
MESSAGE_SCHEMA = "chunk long, shard long, entries binary"
RESOLVED_CHUNK_SCHEMA = pa.schema(
    {
        "chunk": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "tokens": pa.binary(),
        "words": pa.binary(),
    }
)
SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)

# Memory-maps a shard and returns a function that looks up a table of entries in it.
ShardOpener = Callable[[int], Callable[[np.ndarray], np.ndarray]]


@dataclass(frozen=True)
class NgramModel:
    """A sharded trigram model over ASCII-lowercased words, with an end token after each document.

    `tokens` is the total token count and `words` is the vocabulary size.
    With c for counts, D for the discount and T for the number of distinct successors:

        P(w)       = (c(w) + 1) / (tokens + words + 1)
        P(w | v)   = max(c(v w) - D, 0) / c(v)     + D T(v) / c(v) * P(w)
        P(w | u v) = max(c(u v w) - D, 0) / c(u v) + D T(u v) / c(u v) * P(w | v)

    An unseen context backs off to the next lower order. Each quantised term is within 8% of its exact value.
    """

    uri: str
    discount: float
    word_shards: int
    trie_shards: int
    tokens: int
    words: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target: str | None = None,
        *,
        discount: float = 0.9,
        chunk_tokens: int = CHUNK_TOKENS,
        shard_entries: int = SHARD_ENTRIES,
    ) -> NgramModel:
        """Fit a model on all rows of `docs` (doc_id, text) and write it to `target`, a new or empty directory.

        A null or empty text counts as one end token, and rows are not deduplicated. `chunk_tokens` and
        `shard_entries` limit task memory, at about 150 bytes per token or entry, and do not affect scores.
        """
        if not 0 < discount < 1:
            raise ValueError("discount must lie in (0, 1)")
        output_dir = create_output_folder(docs.sparkSession, target, "ngrams")
        intermediates = _IntermediateTables(docs.sparkSession)
        chunks = intermediates.add(_chunk_documents(docs, chunk_tokens))
        sizes = [
            size or 0
            for size in chunks.agg(F.sum("n_words"), F.sum("n_tokens")).first()
        ]
        model = cls(
            output_dir.uri,
            discount,
            *(max(1, math.ceil(size / shard_entries)) for size in sizes),
            sizes[1],
            0,
        )

        word_counts = model._word_messages(chunks, "counts")
        vocab_sizes = _build_shards(
            word_counts, model.word_shards, model._write_words, "words long"
        )
        model = dataclasses.replace(
            model, words=stored(vocab_sizes).agg(F.sum("words")).first()[0]
        )
        chunks = model._look_up_words(chunks, model._open_ids, intermediates)
        trigrams = _map_chunks(
            chunks.drop("doc_ids"), partial(model._send_trigrams, counted=True)
        )
        successors = stored(
            _build_shards(
                trigrams,
                model.trie_shards,
                model._write_trie,
                "shard long, entries binary",
            )
        )
        stored(
            _build_shards(
                successors, model.word_shards, model._write_backoffs, "words long"
            )
        )

        metadata = {
            name: np.array([value])
            for name, value in dataclasses.asdict(model).items()
            if name != "uri"
        }
        write_arrays(f"{model.uri}/model.bin", metadata)
        intermediates.discard()
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NgramModel:
        uri = StoragePath(spark, path).uri
        return cls(
            uri,
            **{
                name: value.item()
                for name, value in mmap_arrays(f"{uri}/model.bin").items()
            },
        )

    def score(self, docs: DataFrame, chunk_tokens: int = CHUNK_TOKENS) -> DataFrame:
        """Return (doc_id, n_tokens, n_known, unigram_score, score) for each row of `docs` (doc_id, text).

        `score` is the log10 probability of the full text, and `unigram_score` is the same under P(w) alone.
        `n_known` counts the tokens seen in training. A null or empty text counts as one end token. Duplicate rows
        and null ids are preserved. A model fitted on an empty corpus scores every text 0. Other columns are ignored.
        """
        intermediates = _IntermediateTables(docs.sparkSession)
        chunks = self._look_up_words(
            intermediates.add(_chunk_documents(docs, chunk_tokens).drop("counts")),
            self._open_words,
            intermediates,
        )
        codes = intermediates.add(
            _query_shards(
                _map_chunks(chunks.drop("doc_ids"), self._send_trigrams),
                self._open_trie,
            )
        )
        scores = stored(
            _map_chunks_with_responses(chunks, codes, self._add_up, SCORE_SCHEMA)
        )
        intermediates.discard()
        return scores

    def _file(self, kind: str, shard: int) -> str:
        return f"{self.uri}/{kind}-{shard:08d}.bin"

    def _word_messages(self, chunks: DataFrame, *extra_fields: str) -> DataFrame:
        """Range-partition each chunk's sorted word hashes and `extra_fields` into messages for the vocabulary shards."""

        def split_by_shard(chunk: dict) -> pa.RecordBatch:
            table = np.vstack(
                [decompress(chunk[field]) for field in ("hash_gaps", *extra_fields)]
            )
            table[0] = np.cumsum(table[0])
            return _build_message_batch(
                (table[0] >> 32) * self.word_shards >> 31, table, chunk=chunk["chunk"]
            )

        return _map_chunks(
            chunks.select("chunk", "hash_gaps", *extra_fields), split_by_shard
        )

    def _look_up_words(
        self,
        chunks: DataFrame,
        open_shard: ShardOpener,
        intermediates: _IntermediateTables,
    ) -> DataFrame:
        """Replace each chunk's hashes with `words`, the vocabulary lookup results: end token first, then sorted by id."""

        def reindex_tokens(chunk: dict, words: np.ndarray) -> pa.RecordBatch:
            order = np.append(END, 1 + np.argsort(words[0, 1:]))
            tokens = compute_dense_ranks(order, np.arange(len(order) + 1))[
                decompress(chunk["tokens"])
            ]
            row = chunk | {
                "tokens": compress(tokens),
                "words": compress(words[:, order]),
            }
            return pa.RecordBatch.from_pylist([row], RESOLVED_CHUNK_SCHEMA)

        responses = intermediates.add(
            _query_shards(self._word_messages(chunks), open_shard)
        )
        chunks = chunks.select("chunk", "doc_ids", "tokens")
        return intermediates.replace(
            _map_chunks_with_responses(
                chunks,
                responses,
                reindex_tokens,
                from_arrow_schema(RESOLVED_CHUNK_SCHEMA),
            )
        )

    def _write_words(self, shard: int, tables: Iterator[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = sum_by_key(tables, fields=2)
        # Frequent words get small ids, which take fewer bits in shuffles and tries.
        ranks = compute_dense_ranks(
            np.argsort(-counts, kind="stable"), np.arange(len(counts) + 1)
        )
        vocab = {"hashes": hashes, "counts": narrowed(counts), "ranks": narrowed(ranks)}
        write_arrays(self._file("words", shard), vocab)
        return pa.record_batch({"words": [len(hashes)]})

    def _write_backoffs(
        self, shard: int, tables: Iterator[np.ndarray]
    ) -> pa.RecordBatch:
        """Write a shard's backoff weights. Every word has a successor, so the per-id sums can be indexed by rank."""
        vocab, (_, successor_counts) = mmap_arrays(
            self._file("words", shard)
        ), sum_by_key(tables, fields=2)
        backoffs = quantise(
            self.discount * successor_counts[vocab["ranks"]] / vocab["counts"]
        )
        write_arrays(self._file("backoffs", shard), {"backoffs": backoffs})
        return pa.record_batch({"words": [len(backoffs)]})

    def _open_ids(
        self, shard: int, *extra_fields: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps word hashes to their ids and `extra_fields`. All are 0 for an unknown word."""
        vocab = mmap_arrays(self._file("words", shard))

        def look_up(queries: np.ndarray) -> np.ndarray:
            positions = np.searchsorted(vocab["hashes"], queries[0])
            known = np.flatnonzero(positions < len(vocab["hashes"]))
            known = known[vocab["hashes"][positions[known]] == queries[0, known]]
            ids = (
                1
                + vocab["ranks"][positions[known]].astype(np.int64) * self.word_shards
                + shard
            )
            results = np.full((1 + len(extra_fields), len(positions)), UNKNOWN_ID)
            results[:, known] = [
                ids,
                *(field[positions[known]].astype(np.int64) for field in extra_fields),
            ]
            return results

        return look_up

    def _open_words(self, shard: int) -> Callable[[np.ndarray], np.ndarray]:
        counts = mmap_arrays(self._file("words", shard))["counts"]
        return self._open_ids(
            shard, counts, mmap_arrays(self._file("backoffs", shard))["backoffs"]
        )

    def _trigrams(
        self, chunk: dict
    ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
        """Return (shards, word indices, order, offsets) for the trigrams centred on each token of a chunk.

        `order` sorts the trigrams by shard, and `offsets` delimits the groups of identical trigrams.
        A trigram centred on an end token also has an end token as its last word.
        """
        tokens = decompress(chunk["tokens"])[0].astype(np.int32)
        ids = decompress(chunk["words"])[0]
        word_indices = [
            np.roll(tokens, 1),
            tokens,
            np.where(tokens == END, END, np.roll(tokens, -1)),
        ]
        hashes = narrowed(ids).take(tokens).astype(np.uint32) * HASH_MULTIPLIER
        hashes ^= hashes >> 15
        shards = (
            (np.roll(hashes, 1) * HASH_MULTIPLIER + hashes) * HASH_MULTIPLIER
        ).astype(np.int64) * self.trie_shards >> 32
        return shards, word_indices, *sort_and_group_entries([shards, *word_indices])

    def _send_trigrams(self, chunk: dict, counted: bool = False) -> pa.RecordBatch:
        shards, word_indices, order, offsets = self._trigrams(chunk)
        unique_indices = order[offsets[:-1]]
        ids = narrowed(decompress(chunk["words"])[0])
        trigrams = ids.take(
            np.stack(word_indices, axis=1).take(unique_indices, axis=0)
        ).T
        table = [*trigrams, np.diff(offsets)] if counted else trigrams
        return _build_message_batch(
            narrowed(shards).take(unique_indices).astype(np.int64),
            table,
            chunk=chunk["chunk"],
        )

    def _write_trie(self, shard: int, tables: Iterator[np.ndarray]) -> pa.RecordBatch:
        """Write a trie shard and return its distinct successor counts per word as messages for the vocabulary shards."""
        table = sum_by_key(tables, fields=4)
        write_arrays(
            self._file("trie", shard),
            build_trie(table[:3], table[3], self.discount, self.tokens),
        )
        ids, successor_counts = np.unique(
            table[0, find_run_offsets(table[0], table[1])[:-1]], return_counts=True
        )
        order = np.argsort((ids - 1) % self.word_shards, kind="stable")
        return _build_message_batch(
            (ids[order] - 1) % self.word_shards, [ids[order], successor_counts[order]]
        )

    def _open_trie(self, shard: int) -> Callable[[np.ndarray], np.ndarray]:
        return Trie(mmap_arrays(self._file("trie", shard))).look_up

    def _add_up(self, chunk: dict, codes: np.ndarray) -> pa.RecordBatch:
        tokens, (ids, counts, backoffs) = decompress(chunk["tokens"])[0], decompress(
            chunk["words"]
        )
        codes = np.ascontiguousarray(codes.T, np.uint8).take(
            compute_dense_ranks(*self._trigrams(chunk)[2:]), axis=0
        )
        (bigram_codes, bigram_backoffs, trigram_codes), prev_tokens = codes.T, np.roll(
            tokens, 1
        )
        counts = narrowed(counts).take(tokens).astype(np.float64)
        unigram = (counts + 1) / (self.tokens + self.words + 1)
        bigram = (
            PROBABILITIES[bigram_codes]
            * self.tokens
            / np.maximum(np.roll(counts, 1), 1)
        )
        bigram += PROBABILITIES[narrowed(backoffs).take(prev_tokens)] * unigram
        # Each token is scored with the trigram centred on the previous token.
        trigram = (
            PROBABILITIES[np.roll(trigram_codes, 1)]
            + PROBABILITIES[np.roll(bigram_backoffs, 1)] * bigram
        )
        probabilities = np.minimum(np.where(prev_tokens == END, bigram, trigram), 1)
        doc_offsets = np.append(0, np.flatnonzero(tokens == END) + 1)
        per_token = {
            "n_known": counts > 0,
            "unigram_score": np.log10(unigram),
            "score": np.log10(probabilities),
        }
        sums = {
            name: row_sums(values, doc_offsets) for name, values in per_token.items()
        }
        return pa.record_batch(
            {
                "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
                "n_tokens": np.diff(doc_offsets),
                **sums,
            }
        )


class _IntermediateTables:
    """A job's materialised intermediate tables. Each is roughly corpus-sized, so it is deleted once no longer needed."""

    def __init__(self, spark: SparkSession):
        self._spark, self._folders = spark, []

    def add(self, df: DataFrame) -> DataFrame:
        self._folders.append(ScratchDirectory(self._spark, "ngram-work"))
        return stored(df, self._folders[-1])

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialise `df`, then delete all earlier tables."""
        df = self.add(df)
        while len(self._folders) > 1:
            self._folders.pop(0).discard()
        return df

    def discard(self) -> None:
        while self._folders:
            self._folders.pop().discard()


def _chunk_documents(docs: DataFrame, chunk_tokens: int) -> DataFrame:
    """Tokenise documents and group them into dictionary-encoded chunks, never splitting a document.

    Each chunk holds its distinct words in hash order, their counts, and its tokens as indices into those words.
    """

    def tokenise(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        words = WordSpans.of(batch["text"], lower=True)
        hashes = np.maximum(words.hashes() >> 1, END + 1).view(np.int64)
        return batch["doc_id"], np.insert(hashes, words.bounds[1:], END)

    def chunk_partition(batches: Batches) -> Batches:
        tokenised = map(tokenise, pieces(batches, min(CHUNK_BYTES, chunk_tokens)))
        for chunk_batches in batch_by_size(
            tokenised, lambda batch: len(batch[1]), chunk_tokens
        ):
            doc_ids, hashes = zip(*chunk_batches)
            doc_ids = pa.concat_arrays(doc_ids)
            hashes = np.concatenate(hashes)
            order, offsets = sort_and_group_entries([hashes])
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(
                        doc_ids, lengths_to_offsets([len(doc_ids)])
                    ),
                    "n_tokens": [len(hashes)],
                    "n_words": [len(offsets) - 1],
                    "tokens": [compress([compute_dense_ranks(order, offsets)])],
                    "hash_gaps": [
                        compress([np.diff(hashes[order[offsets[:-1]]], prepend=0)])
                    ],
                    "counts": [compress([np.diff(offsets)])],
                }
            )

    schema = "doc_ids array<long>, n_tokens long, n_words long, tokens binary, hash_gaps binary, counts binary"
    return map_batches(select_id_and_text(docs), chunk_partition, schema).withColumn(
        "chunk", monotonically_increasing_id()
    )


def _build_message_batch(
    shards: np.ndarray, table: list[np.ndarray] | np.ndarray, **constants: int
) -> pa.RecordBatch:
    """Build one row of compressed entries per run of equal values in `shards`, adding `constants` as columns."""
    offsets = find_run_offsets(shards)
    payloads = [
        compress(field[start:end] for field in table)
        for start, end in itertools.pairwise(offsets)
    ]
    constant_cols = {
        name: np.full(len(payloads), value) for name, value in constants.items()
    }
    return pa.record_batch(
        {
            **constant_cols,
            "shard": shards[offsets[:-1]],
            "entries": pa.array(payloads, pa.binary()),
        }
    )


def _build_shards(
    messages: DataFrame,
    n_shards: int,
    build_shard: Callable[..., pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call `build_shard(shard, tables)` for every shard, even one with no messages, streaming in its tables.

    A shard's file depends only on its entries, so task retries are idempotent.
    """

    def build_partition(batches: Batches) -> Batches:
        for shard, rows in stream_groups(batches, "shard"):
            yield build_shard(
                shard, (decompress(row["entries"]) for row in rows if row["entries"])
            )

    all_shards = messages.sparkSession.range(n_shards, numPartitions=1).toDF("shard")
    messages = messages.select("shard", "entries").unionByName(
        all_shards, allowMissingColumns=True
    )
    partitioned = messages.repartitionById(n_shards, col("shard").cast("int"))
    return map_batches(
        partitioned.sortWithinPartitions("shard"), build_partition, schema
    )


def _query_shards(messages: DataFrame, open_shard: ShardOpener) -> DataFrame:
    """Replace each message's entries with their lookup results.

    Any task can memory-map any shard, so Spark is free to split skewed partitions.
    """

    def query_partition(batches: Batches) -> Batches:
        for shard, rows in stream_groups(batches, "shard"):
            look_up = open_shard(shard)
            for requests in batch_by_size(
                rows, lambda row: len(row["entries"]), CHUNK_BYTES
            ):
                tables = [decompress(row["entries"]) for row in requests]
                results = np.hsplit(
                    look_up(np.hstack(tables)),
                    lengths_to_offsets([table.shape[1] for table in tables])[1:-1],
                )
                yield pa.RecordBatch.from_pylist(
                    [
                        row | {"entries": compress(result)}
                        for row, result in zip(requests, results)
                    ]
                )

    return map_batches(
        messages.hint("rebalance", "shard").sortWithinPartitions("shard"),
        query_partition,
        MESSAGE_SCHEMA,
    )


def _map_chunks(
    chunks: DataFrame, build_messages: Callable[[dict], pa.RecordBatch]
) -> DataFrame:
    def map_partition(batches: Batches) -> Batches:
        for batch in batches:
            yield from (
                build_messages(batch.slice(index, 1).to_pylist()[0])
                for index in range(len(batch))
            )

    return map_batches(chunks, map_partition, MESSAGE_SCHEMA)


def _map_chunks_with_responses(
    chunks: DataFrame,
    responses: DataFrame,
    func: Callable[[dict, np.ndarray], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup each chunk with its responses and call `func(chunk, results)`, with the results in request order."""

    def process_group(chunk: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        results = np.hstack(
            [
                decompress(payload)
                for payload in chunk_responses.sort_by("shard")["entries"].to_pylist()
            ]
        )
        return pa.Table.from_batches([func(chunk.to_pylist()[0], results)])

    return (
        chunks.groupBy("chunk")
        .cogroup(responses.groupBy("chunk"))
        .applyInArrow(process_group, schema)
    )
