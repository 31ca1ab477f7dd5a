"""Incrementally aggregate daily sales per product line. Late-arriving order lines are always included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tillworks.functions.measures import sum_sales, total
from tillworks.operators.lookups import with_product
from tillworks.plans.lines import live_sales_lines
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.incremental import IncrementalTable
from tillworks.sources.warehouse import read_tables
from tillworks.streaming.home import StreamWorkspace

SCHEMA = "payment_confirm_date date, cn_line string, line_count bigint, pieces bigint, total_sales decimal(28,2)"


def table(workspace: StreamWorkspace) -> IncrementalTable:
    return IncrementalTable(
        workspace.spark, workspace.table, SCHEMA, _aggregate_daily_sales
    )


def _aggregate_daily_sales(rows: DataFrame) -> DataFrame:
    return rows.groupBy("payment_confirm_date", "cn_line").agg(
        total("line_count").alias("line_count"),
        total("pieces").alias("pieces"),
        sum_sales("total_sales").alias("total_sales"),
    )


def writer(
    workspace: StreamWorkspace, product: DataFrame, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Build a writer that merges each batch's totals into the table exactly once, so no streaming state is needed."""
    sales_table = table(workspace)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales_table.append(batch_id, _aggregate_daily_sales(batch_df))

    lines = live_sales_lines(workspace.feed("order_line"), settings).filter(
        col("kyid").isNotNull()
    )
    measures = {
        "line_count": lit(1),
        "pieces": col("piece_cnt"),
        "total_sales": col("order_rrp_amount"),
    }
    enriched_lines = with_product(lines, product, "cn_line").withColumns(measures)
    return enriched_lines.select(
        "payment_confirm_date", "cn_line", *measures
    ).writeStream.foreachBatch(upsert_batch)


def stream_daily_sales(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Backfill the job from all stored order lines and return sales per day and product line."""
    tables = read_tables(spark, source, "order_line", "product")
    workspace = StreamWorkspace(spark, target)
    workspace.backfill(
        writer(workspace, tables.product, settings),
        batches,
        order_line=tables.order_line,
    )
    return table(workspace).read()
