"""Maintain one row of lifetime totals per member account. Order lines may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from tillworks.functions.filters import is_member_purchase
from tillworks.functions.measures import sum_sales, total
from tillworks.plans.lines import live_sales_lines
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.incremental import IncrementalTable
from tillworks.sources.warehouse import read_table
from tillworks.streaming.home import StreamWorkspace

SCHEMA = """kyid string, first_payment_time timestamp_ntz, last_payment_time timestamp_ntz, first_order_id string,
    order_count bigint, total_sales decimal(28,2)"""


def table(workspace: StreamWorkspace) -> IncrementalTable:
    return IncrementalTable(
        workspace.spark, workspace.table, SCHEMA, _aggregate_member_totals
    )


def _aggregate_member_totals(rows: DataFrame) -> DataFrame:
    first_order = F.min(
        when(
            col("first_order_id").isNotNull(),
            struct("first_payment_time", "first_order_id"),
        )
    )
    return rows.groupBy("kyid").agg(
        first_order["first_payment_time"].alias("first_payment_time"),
        F.max("last_payment_time").alias("last_payment_time"),
        first_order["first_order_id"].alias("first_order_id"),
        total("order_count").alias("order_count"),
        sum_sales("total_sales").alias("total_sales"),
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update output mode.

    `dropDuplicates` would shuffle every duplicate of a row to one task. An aggregation combines them
    before the shuffle, and a row is new if and only if its min and max batch timestamps are equal.
    """
    grouped = stream.withColumn("_batch_time", current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def writer(
    workspace: StreamWorkspace, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Build a writer that updates payment times and sales from every line, and counts each order once.

    Deduplication state is keyed by (account, order), so no single state entry holds all of an account's orders.
    """
    totals_table = table(workspace)

    def upsert_batch(rows: DataFrame, batch_id: int) -> None:
        if not totals_table.append(batch_id, _aggregate_member_totals(rows)):
            # Streaming state is only committed if the batch is consumed, even when it is a replay.
            rows.write.format("noop").mode("append").save()

    lines = live_sales_lines(workspace.feed("order_line"), settings).filter(
        is_member_purchase()
    )
    purchases = lines.select(
        "kyid",
        col("payment_confirm_time").alias("first_payment_time"),
        col("payment_confirm_time").alias("last_payment_time"),
        col("parent_order_id").alias("first_order_id"),
        col("order_rrp_amount").alias("total_sales"),
    )
    new_orders = deduplicate_stream(lines.select("kyid", "parent_order_id")).select(
        "kyid", lit(1).alias("order_count")
    )
    changes = purchases.unionByName(new_orders, allowMissingColumns=True)
    return changes.writeStream.outputMode("update").foreachBatch(upsert_batch)


def stream_member_totals_upsert(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Backfill the job from all stored order lines and return lifetime totals per member."""
    order_line = read_table(spark, source, "order_line")
    workspace = StreamWorkspace(spark, target)
    workspace.backfill(writer(workspace, settings), batches, order_line=order_line)
    return table(workspace).read()
