"""Stream-stream join of order lines with order headers to add the delivery city.

A line matches headers loaded up to 72 hours before or after it, and is emitted with a null city
if none arrives. State is evicted once both feeds have passed that window, so it does not grow
with history. Feeds must arrive in load-time order, within `WATERMARK_DELAY`. Lines and headers that
arrive later can no longer be joined, and are stored separately (see `read_late_rows`).

The watermark only advances when rows arrive. If the feeds go idle or end, call `mark_input_complete`.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, timestamp_millis, when
from pyspark.sql.streaming import DataStreamWriter

from tillworks.functions.times import to_utc_instant, time_literal
from tillworks.operators.sizing import broadcast_if_small
from tillworks.operators.skew import HotKeys
from tillworks.plans.lines import live_sales_lines
from tillworks.session import session_conf
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.scratch import ScratchDirectory
from tillworks.sources.sinks import overwrite_table
from tillworks.sources.warehouse import read_tables
from tillworks.streaming.home import StreamWorkspace

SCHEMA = """parent_order_id string, sku_id bigint, order_rrp_amount decimal(18,2), line_load_time timestamp_ntz,
    delivery_city string, head_load_time timestamp_ntz"""
JOIN_KEY = "parent_order_id"
MAX_WAIT = timedelta(hours=72)
WATERMARK_DELAY = timedelta(hours=24)


def mark_input_complete(workspace: StreamWorkspace, complete_through: datetime) -> None:
    """Write a heartbeat that advances the watermark to `complete_through`, flushing expired unmatched lines."""
    heartbeat = time_literal(complete_through + WATERMARK_DELAY).alias("load_time")
    workspace.spark.range(0, 1, 1, 1).select(heartbeat).write.mode("append").parquet(
        workspace.landing("heartbeat").path
    )


def read_late_rows(workspace: StreamWorkspace) -> DataFrame:
    """Read the lines and headers that arrived too late to join. The non-null load time identifies the row type."""
    return (
        workspace.spark.read.schema(SCHEMA)
        .parquet((workspace.folder / "late").create().path)
        .drop("batch")
    )


def record_skewed_orders(workspace: StreamWorkspace, order_line: DataFrame) -> None:
    """Persist the skewed order keys to salt. No-op once a checkpoint exists, as the join state depends on them."""
    if not (workspace.folder / "checkpoint").exists():
        for skewed_orders in HotKeys.find(order_line, JOIN_KEY).pieces.values():
            overwrite_table(skewed_orders, f"{workspace.folder.path}/hot_orders")


def _with_heartbeat_watermark(
    df: DataFrame,
    heartbeats: DataFrame,
    load_time_col: str,
    event_time_col: str,
    join_keys: list[str],
) -> DataFrame:
    """Add a watermarked `event_time_col` advanced by both data rows and heartbeats, then filter out the heartbeats.

    The optimiser pushes filters below a watermark unless they reference its column. Heartbeats
    therefore get non-null join keys, and are removed by a predicate on the event-time column.
    """
    load_time_utc = to_utc_instant(col(load_time_col))
    dtypes = dict(df.dtypes)
    # A plain literal would make the state store key non-nullable if the first batch had only heartbeats.
    placeholder_key = when(col("load_time").isNotNull(), 0)
    keyed_heartbeats = heartbeats.select(
        to_utc_instant(col("load_time")).alias(event_time_col),
        *(placeholder_key.cast(dtypes[key]).alias(key) for key in join_keys),
    )
    combined = df.withColumn(event_time_col, load_time_utc).unionByName(
        keyed_heartbeats, allowMissingColumns=True
    )
    return combined.withWatermark(
        event_time_col, f"{WATERMARK_DELAY.total_seconds()} seconds"
    ).filter(col(event_time_col).eqNullSafe(load_time_utc))


def build_stream_writer(
    workspace: StreamWorkspace, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Build a writer that appends matched rows immediately, and unmatched lines once their join window expires."""
    lines = live_sales_lines(workspace.feed("order_line"), settings).select(
        JOIN_KEY, "sku_id", "order_rrp_amount", col("load_time").alias("line_load_time")
    )
    headers = workspace.feed("order_head").select(
        JOIN_KEY,
        col("city").alias("delivery_city"),
        col("load_time").alias("head_load_time"),
    )
    input_rows = lines.unionByName(headers, allowMissingColumns=True)
    input_rows = input_rows.withColumn(
        "arrived", to_utc_instant(coalesce("line_load_time", "head_load_time"))
    )
    join_keys, hot_orders_dir = [JOIN_KEY], workspace.folder / "hot_orders"
    if hot_orders_dir.is_complete():
        hot_keys = HotKeys(
            {
                JOIN_KEY: broadcast_if_small(
                    workspace.spark.read.parquet(hot_orders_dir.path)
                )
            }
        )
        lines, headers, join_keys = (
            hot_keys.salted(lines, JOIN_KEY),
            hot_keys.copied(headers, JOIN_KEY),
            [JOIN_KEY, "_salt"],
        )
    heartbeats = workspace.feed("heartbeat", "load_time timestamp_ntz")
    lines = _with_heartbeat_watermark(
        lines, heartbeats, "line_load_time", "line_clock", join_keys
    ).alias("line")
    headers = _with_heartbeat_watermark(
        headers, heartbeats, "head_load_time", "head_clock", join_keys
    ).alias("head")
    key_conditions = [col(f"line.{key}") == col(f"head.{key}") for key in join_keys]
    within_window = col("head_clock").between(
        col("line_clock") - lit(MAX_WAIT), col("line_clock") + lit(MAX_WAIT)
    )
    # The join captures the session time zone when it is defined. Use UTC to avoid 23- or 25-hour DST days.
    with session_conf(workspace.spark, {"spark.sql.session.timeZone": "UTC"}):
        joined = lines.join(headers, [*key_conditions, within_window], "left").select(
            f"line.{JOIN_KEY}",
            "sku_id",
            "order_rrp_amount",
            "line_load_time",
            "delivery_city",
            "head_load_time",
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_late = col("arrived") <= timestamp_millis(
            lit(workspace.watermark_millis(batch_id))
        )
        scratch_dir = ScratchDirectory(workspace.spark, "paired")
        materialized = scratch_dir.hold(batch_df.filter(isnull("arrived") | is_late))
        overwrite_table(
            materialized.filter(isnull("arrived")).drop("arrived"),
            f"{workspace.table}/batch={batch_id}",
        )
        if not materialized.filter(is_late).isEmpty():
            overwrite_table(
                materialized.filter(is_late).drop("arrived"),
                f"{workspace.folder.path}/late/batch={batch_id}",
            )
        scratch_dir.discard()

    return joined.unionByName(
        input_rows, allowMissingColumns=True
    ).writeStream.foreachBatch(write_batch)


def stream_line_city_join(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    batches: int = 3,
    stay_open: bool = False,
) -> DataFrame:
    """Backfill the job from all stored lines and headers and return the joined lines.

    The input is then marked complete, which flushes the remaining unmatched lines. Pass `stay_open`
    if a live job will take over, so that those lines stay in state and can still match their headers.
    """
    tables = read_tables(spark, source, "order_line", "order_head")
    workspace = StreamWorkspace(spark, target)

    def flush_unmatched_lines() -> None:
        max_load_time = tables.order_line.agg(F.max("load_time")).first()[0]
        if max_load_time:
            mark_input_complete(workspace, max_load_time + 2 * MAX_WAIT)

    record_skewed_orders(workspace, tables.order_line)
    workspace.backfill(
        build_stream_writer(workspace, settings),
        batches,
        None if stay_open else flush_unmatched_lines,
        **vars(tables),
    )
    return workspace.read_table(SCHEMA).drop("batch")
