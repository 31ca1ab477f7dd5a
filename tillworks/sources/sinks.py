"""Full-refresh sinks: a Parquet directory, or a table specified as `catalog:<database>.<table>`."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.folders import SUCCESS_MARKER_OPTIONS, StoragePath
from tillworks.sources.schemas import SCHEMAS
from tillworks.sources.scratch import get_target_or_scratch
from tillworks.sources.warehouse import parse_catalog_name

# Writes a DataFrame under the given table name and returns the written table.
TableWriter = Callable[[DataFrame, str], DataFrame]


def resolve_output_location(
    spark: SparkSession, source: str, target: str | None, label: str
) -> str:
    """Return `target`, or a scratch directory if it is unset. Reject targets that are part of the source warehouse."""
    database = parse_catalog_name(source)
    table = parse_catalog_name(target or "")
    if database and table:
        in_source = table.lower() in {f"{database}.{name}".lower() for name in SCHEMAS}
    else:
        in_source = (
            target
            and not (database or table)
            and StoragePath(spark, source).contains(StoragePath(spark, target))
        )
    if in_source:
        raise ValueError(f"the target {target} lies within the source {source}")
    return get_target_or_scratch(spark, target, label)


def _validate_overwrite_target(
    target_dir: StoragePath, partition_by: Sequence[str]
) -> None:
    """Guard against overwriting a mistyped target, such as a directory containing several tables."""
    if target_dir.is_complete():
        return
    valid_prefixes = ("part-", "_", *(f"{column}=" for column in partition_by))
    unexpected_entries = [
        name
        for name in target_dir.names()
        if not name.removeprefix(".").startswith(valid_prefixes)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{target_dir.path} is not an output table: it holds {unexpected_entries[0]}"
        )


def overwrite_table(
    df: DataFrame, target: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or fully overwrite `target` with `df` and return the written table.

    Any output left by an earlier or interrupted write is also replaced.
    """
    spark = df.sparkSession
    table = parse_catalog_name(target)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static"
        )
    if table:
        writer.saveAsTable(table)
    else:
        _validate_overwrite_target(StoragePath(spark, target), partition_by)
        writer.options(**SUCCESS_MARKER_OPTIONS).save(target)
    written_df = (
        spark.table(table) if table else spark.read.schema(df.schema).parquet(target)
    )
    return written_df.select(df.columns) if partition_by else written_df


def get_table_location(target: str, table_name: str) -> str:
    """Return the location of `table_name` within `target`, which is a directory or `catalog:<database>`."""
    return f"{target}{'.' if parse_catalog_name(target) else '/'}{table_name}"


def make_table_writer(target: str) -> TableWriter:
    return lambda df, table_name: overwrite_table(
        df, get_table_location(target, table_name)
    )
