"""Maintain the earliest payment time for each video-shop order from the two live order feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tillworks.plans.video import B2B_FEED, MAIN_FEED, payments
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.incremental import IncrementalTable
from tillworks.sources.warehouse import Tables, read_tables
from tillworks.streaming.home import StreamWorkspace

SCHEMA = "parent_order_id string, payment_confirm_time timestamp_ntz, feeds string"
FEEDS = ("order_line", "order_line_b2b")


def table(workspace: StreamWorkspace) -> IncrementalTable:
    return IncrementalTable(
        workspace.spark, workspace.table, SCHEMA, _aggregate_earliest_payments
    )


def _aggregate_earliest_payments(rows: DataFrame) -> DataFrame:
    single_feed_labels = (
        when(bool_and(col("feeds") == feed), feed) for feed in (MAIN_FEED, B2B_FEED)
    )
    return rows.groupBy("parent_order_id").agg(
        F.min("payment_confirm_time").alias("payment_confirm_time"),
        coalesce(*single_feed_labels, lit("both")).alias("feeds"),
    )


def writer(
    workspace: StreamWorkspace, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Build a writer that upserts each order's earliest payment into the table, so no streaming state is needed."""
    payment_table = table(workspace)

    def upsert_batch(rows: DataFrame, batch_id: int) -> None:
        payment_table.append(batch_id, _aggregate_earliest_payments(rows))

    payment_stream = payments(
        Tables(**{feed: workspace.feed(feed) for feed in FEEDS}),
        settings,
        paid_before=None,
    )
    return payment_stream.withColumnRenamed("feed", "feeds").writeStream.foreachBatch(
        upsert_batch
    )


def stream_video_payment_time(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Backfill the job from both stored order feeds and return the earliest payment time per order."""
    tables = read_tables(spark, source, *FEEDS)
    workspace = StreamWorkspace(spark, target)
    workspace.backfill(writer(workspace, settings), batches, **vars(tables))
    return table(workspace).read()
