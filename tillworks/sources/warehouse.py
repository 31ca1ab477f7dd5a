"""Read warehouse tables and enforce their declared schemas.

A location is either a directory containing `<table>.parquet` on any file system accessible to Spark,
or a database in the session catalog, specified as `catalog:<database>`.
"""

from __future__ import annotations

import hashlib
from types import SimpleNamespace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from tillworks.session import run_in_parallel
from tillworks.sources.schemas import SCHEMAS, require_columns

CATALOG_PREFIX = "catalog:"


class Tables(SimpleNamespace):
    """A job's input DataFrames, accessed by table name, e.g. `tables.order_line`."""


def parse_catalog_name(location: str) -> str | None:
    """Return the database or table name in `location`, or None if it is a file system path."""
    location = str(location)
    return (
        location.removeprefix(CATALOG_PREFIX)
        if location.startswith(CATALOG_PREFIX)
        else None
    )


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select and cast columns to match the table's declared schema, raising if any are missing.

    IDs stored as numbers and dates stored as strings are cast here so that downstream joins need no casts.
    """
    expected_schema = SCHEMAS[table_name]
    require_columns(table_name, df.columns, expected_schema)
    if df.schema == expected_schema:
        return df
    return df.select(
        [
            df[field.name].cast(field.dataType).alias(field.name)
            for field in expected_schema
        ]
    )


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    database = parse_catalog_name(source)
    df = (
        spark.table(f"{database}.{table_name}")
        if database
        else spark.read.parquet(f"{source}/{table_name}.parquet")
    )
    return conform_to_schema(df, table_name)


def read_tables(spark: SparkSession, source: str, *table_names: str) -> Tables:
    """Read and validate all of a job's input tables up front, listing their files in parallel."""
    dfs = run_in_parallel(
        spark, lambda table_name: read_table(spark, source, table_name), table_names
    )
    return Tables(**dict(zip(table_names, dfs)))


def compute_fingerprint(*dfs: DataFrame) -> str:
    """Return a short hash of the input files' paths, sizes and modification times, without reading their contents.

    Falls back to the row count for DataFrames with no input files.
    """
    input_files = [df.inputFiles() for df in dfs]
    hash_inputs = [df.count() for df, files in zip(dfs, input_files) if not files]
    if paths := sorted({unquote(path) for files in input_files for path in files}):
        files_df = dfs[0].sparkSession.read.format("binaryFile").load(paths)
        hash_inputs += files_df.agg(
            count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
    return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()[:16]
