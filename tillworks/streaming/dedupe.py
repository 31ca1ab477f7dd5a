"""Deduplicate order lines redelivered by the source, with no time limit on duplicates.

A digest of every processed line is stored in a table partitioned by payment day. A duplicate has the same day
as its original, so each batch reads only the digests for its own days, and the query itself is stateless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, sha2, to_json, unhex
from pyspark.sql.streaming import DataStreamWriter

from tillworks.sources.incremental import (
    IncrementalTable,
    collect_distinct_days,
    epoch_day,
)
from tillworks.sources.sinks import overwrite_table
from tillworks.sources.warehouse import read_table
from tillworks.streaming.home import StreamWorkspace


def _with_digest(lines: DataFrame) -> DataFrame:
    """Add the payment day and a SHA-256 row digest. JSON keeps nulls, empty strings and delimiters unambiguous."""
    row_json = to_json(array(*(col(column).cast("string") for column in lines.columns)))
    return lines.withColumns(
        {"day": epoch_day("payment_confirm_time"), "digest": unhex(sha2(row_json, 256))}
    )


def writer(workspace: StreamWorkspace) -> DataStreamWriter:
    """Build an idempotent writer: each batch writes new lines to its own partition before recording their digests."""
    digest_table = IncrementalTable(
        workspace.spark,
        f"{workspace.folder.path}/seen",
        "day int, digest binary",
        by_day=True,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) not in digest_table.batches():
            existing_digests = digest_table.read(
                collect_distinct_days(_with_digest(batch_df), "day")
            )
            new_lines = (
                _with_digest(batch_df.distinct())
                .join(existing_digests, "digest", "left_anti")
                .select(batch_df.columns)
            )
            digest_table.append(
                batch_id,
                _with_digest(
                    overwrite_table(new_lines, f"{workspace.table}/batch={batch_id}")
                ),
            )

    return (
        workspace.feed("order_line")
        .drop("load_time")
        .writeStream.foreachBatch(write_batch)
    )


def stream_line_dedupe(
    spark: SparkSession, source: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Backfill the job from all stored order lines and return the deduplicated lines, without `load_time`."""
    order_line = read_table(spark, source, "order_line")
    workspace = StreamWorkspace(spark, target)
    workspace.backfill(writer(workspace), batches, order_line=order_line)
    return workspace.read_table(order_line.drop("load_time").schema).drop("batch")
