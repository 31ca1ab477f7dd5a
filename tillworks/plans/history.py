"""Shopper purchase history for either channel: active years and lifetime order ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, to_date

from tillworks.operators.lookups import with_retail_period
from tillworks.operators.ranking import with_row_number
from tillworks.operators.skew import HotKeys


def order_days(lines_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Aggregate lines to the earliest payment per shopper, order and day, as input for cohorts and ranks.

    Both read the same columns of the result, so a plan that uses both scans and shuffles the lines once.
    """
    payments_df = lines_df.filter(col("parent_order_id").isNotNull()).select(
        "kyid", "parent_order_id", "payment_confirm_time"
    )
    grouped = hot_keys.cluster(payments_df, "kyid").groupBy(
        "kyid", "parent_order_id", to_date("payment_confirm_time").alias("_day")
    )
    first_payments_df = grouped.agg(
        F.min("payment_confirm_time").alias("payment_confirm_time")
    ).drop("_day")
    return first_payments_df.withColumn(
        "payment_confirm_date", to_date("payment_confirm_time")
    )


def shopper_years(lines_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Return distinct (kyid, trans_year) pairs. Dates missing from the calendar produce a null year."""
    return (
        with_retail_period(lines_df, calendar_df)
        .select("kyid", "trans_year")
        .distinct()
    )


def years_per_shopper(lines_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Return one row per kyid with `shopping_years`, an array bounded by the number of years in the calendar.

    Keying by kyid alone lets the cohort join share one shuffle of the lines with the other shopper lookups.
    """
    return (
        with_retail_period(lines_df, calendar_df)
        .groupBy("kyid")
        .agg(collect_set("trans_year").alias("shopping_years"))
    )


def shopper_orders(lines_df: DataFrame, *measures: Column) -> DataFrame:
    """Return one row per (kyid, parent_order_id) with `porder_time` (earliest payment) and any extra measures."""
    return lines_df.groupBy("kyid", "parent_order_id").agg(
        F.min("payment_confirm_time").alias("porder_time"), *measures
    )


def rank_orders(
    orders_df: DataFrame, hot_keys: HotKeys, look_ahead: Sequence[str] = ()
) -> DataFrame:
    """Add `rnk_in_life`, ranking each shopper's orders by time with nulls last and ties broken by order ID."""
    return with_row_number(
        orders_df,
        "kyid",
        ["porder_time", "parent_order_id"],
        "rnk_in_life",
        hot_keys,
        look_ahead,
    )
