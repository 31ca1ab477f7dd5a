"""Detect accounts that place several orders within minutes, a sign of scalping.

A line can arrive a year late and merge two sessions, so no session is ever final and no watermark
can close it. Payments and session boundaries are instead stored in two tables partitioned by day.
Each batch recomputes only the sessions affected by its lines, and reads only the days that they span.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, floor, lit, sequence
from pyspark.sql.streaming import DataStreamWriter

from tillworks.functions.measures import total
from tillworks.functions.times import epoch_seconds
from tillworks.operators.sessions import with_session_start
from tillworks.operators.sizing import broadcast_if_small
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.incremental import (
    IncrementalTable,
    collect_distinct_days,
    epoch_day,
)
from tillworks.sources.scratch import ScratchDirectory
from tillworks.sources.warehouse import read_table
from tillworks.streaming.home import StreamWorkspace

EVENT_TIME_COLUMN = "payment_confirm_time"
PAYMENTS_SCHEMA = f"kyid string, {EVENT_TIME_COLUMN} timestamp_ntz, parent_order_id string, day int, pieces bigint"
# A session has one row per day that it spans. A later row with `sign` = -1 retracts it.
SESSIONS_SCHEMA = """kyid string, burst_start timestamp_ntz, burst_end timestamp_ntz, order_count bigint, pieces bigint,
    day int, sign bigint"""
SESSION_GAP = timedelta(seconds=600)
MIN_BURST_ORDERS = 3


def _get_session_table(workspace: StreamWorkspace) -> IncrementalTable:
    def apply_retractions(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(df.drop("sign").columns)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign != 0")
        )

    return IncrementalTable(
        workspace.spark,
        workspace.table,
        SESSIONS_SCHEMA,
        apply_retractions,
        by_day=True,
    )


def read_bursts(workspace: StreamWorkspace) -> DataFrame:
    """Return the current sessions with at least `MIN_BURST_ORDERS` orders."""
    is_burst = (col("order_count") >= MIN_BURST_ORDERS) & (
        col("day") == epoch_day("burst_start")
    )
    return _get_session_table(workspace).read().filter(is_burst).drop("day", "sign")


def _explode_day_range(start: Column, end: Column) -> Column:
    return explode(sequence(epoch_day(start), epoch_day(end)))


def _sessionize_payments(payments: DataFrame) -> DataFrame:
    return (
        with_session_start(payments, "kyid", EVENT_TIME_COLUMN, SESSION_GAP)
        .groupBy("kyid", col("session_start").alias("burst_start"))
        .agg(
            F.max(EVENT_TIME_COLUMN).alias("burst_end"),
            count_distinct("parent_order_id").alias("order_count"),
            total("pieces").alias("pieces"),
        )
        .withColumn("day", _explode_day_range(col("burst_start"), col("burst_end")))
    )


def _find_affected_sessions(
    session_table: IncrementalTable, new_payments: DataFrame
) -> DataFrame:
    """Return the stored sessions within `SESSION_GAP` of a new payment. An account has at most 144 time buckets and sessions a day."""
    time_buckets = new_payments.groupBy(
        "kyid", floor(epoch_seconds(col(EVENT_TIME_COLUMN)) / SESSION_GAP.seconds)
    )
    search_ranges = time_buckets.agg(
        (F.min(EVENT_TIME_COLUMN) - lit(SESSION_GAP)).alias("earliest"),
        (F.max(EVENT_TIME_COLUMN) + lit(SESSION_GAP)).alias("latest"),
    )
    search_ranges = search_ranges.withColumn(
        "day", _explode_day_range(col("earliest"), col("latest"))
    )
    stored_sessions = session_table.read(collect_distinct_days(search_ranges, "day"))
    overlapping = stored_sessions.join(search_ranges, ["kyid", "day"]).filter(
        "burst_start <= latest AND burst_end >= earliest"
    )
    affected_sessions = overlapping.select(
        stored_sessions.drop("day", "sign").columns
    ).distinct()
    return affected_sessions.withColumn(
        "day", _explode_day_range(col("burst_start"), col("burst_end"))
    )


def writer(
    workspace: StreamWorkspace, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Build an idempotent writer: each batch replaces the affected sessions before appending its payments."""
    session_table = _get_session_table(workspace)
    payment_table = IncrementalTable(
        workspace.spark,
        f"{workspace.folder.path}/payments",
        PAYMENTS_SCHEMA,
        by_day=True,
    )
    payment_keys = ["kyid", EVENT_TIME_COLUMN, "parent_order_id"]

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        scratch_dirs = [ScratchDirectory(workspace.spark, "bursts") for _ in range(2)]
        new_payments = scratch_dirs[0].hold(
            batch_df.groupBy(*payment_keys, "day").agg(
                total("piece_cnt").alias("pieces")
            )
        )
        affected_sessions = scratch_dirs[1].hold(
            _find_affected_sessions(session_table, new_payments)
        )
        existing_payments = (
            payment_table.read(collect_distinct_days(affected_sessions, "day"))
            .join(broadcast_if_small(affected_sessions.drop("pieces")), ["kyid", "day"])
            .filter(
                col(EVENT_TIME_COLUMN).between(col("burst_start"), col("burst_end"))
            )
        )
        recomputed_sessions = _sessionize_payments(
            new_payments.union(existing_payments.select(new_payments.columns))
        ).withColumn("sign", lit(1))
        session_table.append(
            batch_id,
            recomputed_sessions.unionByName(
                affected_sessions.withColumn("sign", lit(-1))
            ),
        )
        payment_table.append(batch_id, new_payments)
        for scratch_dir in scratch_dirs:
            scratch_dir.discard()

    lines = workspace.feed("order_line").filter(
        col("platformid") == settings.marketplace_platform
    )
    paid_lines = lines.select(
        *payment_keys, epoch_day(EVENT_TIME_COLUMN).alias("day"), "piece_cnt"
    ).dropna(subset=payment_keys)
    return paid_lines.writeStream.foreachBatch(update_sessions)


def stream_order_bursts(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Backfill the job from all stored order lines and return the detected bursts."""
    order_line = read_table(spark, source, "order_line")
    workspace = StreamWorkspace(spark, target)
    workspace.backfill(writer(workspace, settings), batches, order_line=order_line)
    return read_bursts(workspace)
