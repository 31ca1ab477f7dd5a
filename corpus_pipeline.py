"""Convert raw documents to token ids for training: filter, deduplicate, redact, mix and encode.

    spark-submit --conf spark.checkpoint.dir=hdfs:///work corpus_pipeline.py hdfs:///corpus hdfs:///tokens

Each stage takes (spark, docs, source), where `source` is the directory containing the `documents` and `labels` tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillworks.llm.bpe import encode_documents
from tillworks.llm.corpus import read_corpus_table, stored
from tillworks.llm.minhash import drop_near_duplicates
from tillworks.llm.mixing import mix_sources
from tillworks.llm.quality_rules import calibrate_cutoffs, drop_rejected
from tillworks.llm.secret_scan import redact_secrets
from tillworks.session import create_session
from tillworks.sources.scratch import ScratchDirectory


def filter_by_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Cutoffs are fitted on labelled rows."""
    return drop_rejected(
        docs, calibrate_cutoffs(docs, read_corpus_table(spark, source, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Deduplicate at a Jaccard threshold of 0.8 on five-word shingles, keeping each group's row with the smallest id.

    Exact duplicate rows are removed too. Null, empty and whitespace-only texts are never grouped and are all kept.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute `n_chars`. No rows are dropped; null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size.

    Upsampled copies keep their doc_id and all other columns. A null source is treated as a separate source.
    """
    return mix_sources(docs, annotate=False)


def encode(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Return (doc_id, n_tokens, ids) per row, preserving duplicates and order. Null or empty texts have no tokens."""
    return encode_documents(docs, keep_order=True)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output as Parquet for the next stage to read.

    Texts are never truncated, an empty table gives an empty result, and extra columns pass through
    unchanged until the last stage. After an executor failure, at most part of one stage is recomputed.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = ScratchDirectory(spark, name)
        docs = stored(stage(spark, docs, sf_dir), stage_dir)
        if previous_dir:
            previous_dir.discard()
        previous_dir = stage_dir
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="new folder for the result")
    arguments = parser.parse_args()
    run_pipeline(create_session(), arguments.source).write.parquet(arguments.target)
