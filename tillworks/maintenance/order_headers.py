"""Maintain the latest header for each order from a feed with duplicate, updated and late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillworks.sources.incremental import IncrementalTable
from tillworks.sources.loads import sync_changed_days, compute_load_boundaries
from tillworks.sources.sinks import resolve_output_location
from tillworks.sources.warehouse import read_table

SCHEMA = """parent_order_id string, city string, payment_confirm_time timestamp_ntz,
    load_time timestamp_ntz, first_load_time timestamp_ntz"""


def header_table(spark: SparkSession, path: str) -> IncrementalTable:
    """Return the incremental table that stores one header per order."""
    return IncrementalTable(spark, path, SCHEMA, _get_latest_headers)


def _get_latest_headers(headers: DataFrame) -> DataFrame:
    """Return the most recently loaded header for each order.

    Ties are broken by city, then payment time, so the result does not depend on batch order.
    """
    latest_header = F.max(struct("load_time", "city", "payment_confirm_time")).alias(
        "winner"
    )
    orders = headers.groupBy("parent_order_id").agg(
        latest_header, F.min("first_load_time").alias("first_load_time")
    )
    return orders.select("parent_order_id", "winner.*", "first_load_time")


def header_changes(order_head: DataFrame) -> DataFrame:
    """Return the rows to upsert for a batch of headers. An older header never replaces a newer one."""
    return _get_latest_headers(
        order_head.withColumn("first_load_time", col("load_time"))
    )


def order_head_upsert(
    spark: SparkSession, source: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the headers loaded since the last run, and return the current headers.

    A new table is backfilled by load time, in the number of batches given by `batches`.
    """
    order_head = read_table(spark, source, "order_head")
    table = header_table(
        spark, resolve_output_location(spark, source, target, "headers")
    )
    sync_changed_days(
        table, order_head, compute_load_boundaries(order_head, batches), header_changes
    )
    return table.read()
