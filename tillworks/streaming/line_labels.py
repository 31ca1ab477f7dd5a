"""Enrich incoming marketplace order lines with the lookups used by the product reports. The query is stateless."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tillworks.operators.lookups import with_retail_period
from tillworks.plans import product_sales
from tillworks.plans.lines import live_sales_lines
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.warehouse import Tables, read_tables
from tillworks.streaming.home import StreamWorkspace


def label_order_lines(
    order_line: DataFrame, lookups: Tables, settings: Settings
) -> DataFrame:
    lines = live_sales_lines(order_line, settings).filter(col("kyid").isNotNull())
    return product_sales.with_products(
        with_retail_period(lines, lookups.retail_calendar), lookups
    ).select(
        "parent_order_id",
        "kyid",
        "payment_confirm_time",
        "sku_id",
        "order_rrp_amount",
        "cn_line",
        "adult_sku_flag",
        "focus_sku_flag",
        "trans_year",
        "trans_month",
    )


def writer(
    workspace: StreamWorkspace, lookups: Tables, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Build a writer that appends to a Parquet sink, whose metadata log gives Spark readers exactly-once output."""
    return (
        label_order_lines(workspace.feed("order_line"), lookups, settings)
        .writeStream.format("parquet")
        .option("path", workspace.table)
    )


def stream_sku_line_labels(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Backfill the job from all stored order lines and return the labelled lines."""
    tables = read_tables(spark, source, *product_sales.SOURCES)
    workspace = StreamWorkspace(spark, target)
    workspace.backfill(
        writer(workspace, tables, settings), batches, order_line=tables.order_line
    )
    return workspace.read_table(
        label_order_lines(tables.order_line, tables, settings).schema
    )
