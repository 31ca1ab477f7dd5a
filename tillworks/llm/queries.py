"""Queries that run each corpus operator with production settings on full tables in a directory or `catalog:<database>`.

Texts, ids and spans are summarised as counts and digests, so results are compact enough to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tillworks.llm.bpe import encode_documents
from tillworks.llm.chat import INSTRUCT_TEMPLATE, ChatTemplate, format_conversations
from tillworks.llm.classifier import SubwordClassifier
from tillworks.llm.corpus import read_corpus_table, stored
from tillworks.llm.embedding_dedup import find_near_duplicate_vectors
from tillworks.llm.minhash import MinHashConfig, find_near_duplicates
from tillworks.llm.mixing import mix_sources
from tillworks.llm.ngram_model import NgramModel
from tillworks.llm.quality_rules import apply_rules, calibrate_cutoffs
from tillworks.llm.quality_signals import with_signals
from tillworks.llm.secret_scan import PATTERN_KINDS, scan_secrets
from tillworks.llm.token_files import read_token_files, write_token_files

END_OF_DOCUMENT_ID = 2


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of doc_id as a string, modulo `n_folds`, equals `fold`. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def minhash_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a similarity threshold of 0.8 on four-word shingles."""
    clusters = find_near_duplicates(
        read_corpus_table(spark, source, "documents"), MinHashConfig(shingle_words=4)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    encoded = encode_documents(
        read_corpus_table(spark, source, "documents"),
        tokenizer_file,
        packed=True,
        decode=True,
    )
    digests = (
        sha2(column, 256).alias(f"{column}_sha256") for column in ("ids", "decoded")
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def token_file_index(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and return each one's offset, length and checksum."""
    docs = read_corpus_table(spark, source, "documents")
    reloaded = read_token_files(
        spark,
        write_token_files(docs, END_OF_DOCUMENT_ID, target, tokenizer_file),
        packed=True,
    )
    return reloaded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def chat_round_trip(
    conversations: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Format conversations, parse the output, and return digests of the turns and the text included in the loss."""
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed = format_conversations(conversations, template).withColumns(
        {
            "turns": template.parse(col("formatted")),
            "learned": template.unescape(array_join(loss_texts, "")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "final_state",
        "valid",
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Sample one epoch of documents in random order, weighting each source by the square root of its size."""
    return mix_sources(read_corpus_table(spark, source, "documents"))


def embedding_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each embedding's near-duplicate links and cluster, using a cosine similarity threshold of 0.9."""
    return find_near_duplicate_vectors(read_corpus_table(spark, source, "embeddings"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's probability of being good, holding out a third of the labels from training."""
    docs = read_corpus_table(spark, source, "documents")
    is_holdout = in_fold(1, 3)
    model = SubwordClassifier.fit(
        docs, read_corpus_table(spark, source, "labels").filter(~is_holdout), "quality"
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's signals and rule results, with cutoffs calibrated per language. Signals are computed once."""
    docs = with_signals(
        read_corpus_table(spark, source, "documents").select("doc_id", "lang", "text"),
        "signals",
    )
    docs = stored(docs.drop("text"))
    cutoffs = calibrate_cutoffs(
        docs, read_corpus_table(spark, source, "labels"), measured="signals"
    )
    results = apply_rules(docs, cutoffs, measured="signals")
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select("doc_id", *signal_cols, "base_failed", "kept", "failed_rules")


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end` spans, with counts and a digest of the pattern-based findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_corpus_table(spark, source, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def language_model_scores(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return each document's log probability under a trigram model, holding out a seventh of the documents from training."""
    docs = read_corpus_table(spark, source, "documents")
    is_holdout = in_fold(2, 7)
    model = NgramModel.fit(docs.filter(~is_holdout), target)
    return model.score(docs).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )
