"""Shared DataFrame helpers for the corpus operators: input columns, labels and intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit, make_valid_utf8

from tillworks.session import session_conf
from tillworks.sources.scratch import ScratchDirectory
from tillworks.sources.warehouse import parse_catalog_name

# Without this, Spark keeps a finished job's shuffle files until garbage collection runs in Python and the JVM.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read `table` from `source`, either a directory of Parquet tables or a database given as `catalog:<database>`."""
    database = parse_catalog_name(source)
    return (
        spark.table(f"{database}.{table}")
        if database
        else spark.read.parquet(f"{source}/{table}.parquet")
    )


def sanitise_text() -> Column:
    """Return the `text` column used by all operators, with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only doc_id (as long) and the sanitised text, to avoid conflicts with other input columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitise_text().alias("text")
    )


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def get_majority_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return (doc_id, label) by majority vote per document, dropping ties, null ids and votes other than 0 or 1."""
    votes_df = labels.select(
        col("doc_id").cast("long").alias("doc_id"),
        col(label_col).try_cast("int").alias("vote"),
    )
    vote_shares_df = (
        votes_df.dropna()
        .filter(col("vote").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("vote").alias("share"))
    )
    return vote_shares_df.filter(col("share") != 0.5).select(
        "doc_id", (col("share") > 0.5).cast("int").alias("label")
    )


def stored(df: DataFrame, scratch_dir: ScratchDirectory | None = None) -> DataFrame:
    """Write `df` to the shared checkpoint directory so it survives executor loss, and clean up its shuffle files."""
    with session_conf(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return (scratch_dir or ScratchDirectory(df.sparkSession, "corpus")).hold(df)
