"""Filtered order line datasets used as job inputs.

Each marketplace dataset is a subset of the previous one, and all include `payment_confirm_date`:

    sales_lines     delivered and paid before the cutoff, excluding gifts and add-ons
    shopper_lines   sales lines with a known account
    member_lines    shopper lines purchased as a member

`history_lines` are the member lines used to build cohorts and lifetime ranks. They differ only in
which gift flag is applied, so a member line can belong to an order without a rank.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.functions import filters
from tillworks.settings import Settings


def _filter_sales_lines(
    order_line: DataFrame, settings: Settings, cutoff: date | None, gift_flag: str
) -> DataFrame:
    filtered_df = order_line.filter(
        filters.all_of(filters.build_sale_filters(settings, cutoff, gift_flag).values())
    )
    return filtered_df.withColumn(
        "payment_confirm_date", col("payment_confirm_time").cast("date")
    )


def sales_lines(order_line: DataFrame, settings: Settings) -> DataFrame:
    return _filter_sales_lines(
        order_line, settings, settings.cutoff, filters.PRICE_BASED_GIFT_FLAG
    )


def live_sales_lines(order_line: DataFrame, settings: Settings) -> DataFrame:
    """Return sales lines without a cutoff, for streaming jobs."""
    return _filter_sales_lines(
        order_line, settings, None, filters.PRICE_BASED_GIFT_FLAG
    )


def shopper_lines(order_line: DataFrame, settings: Settings) -> DataFrame:
    return sales_lines(order_line, settings).filter(col("kyid").isNotNull())


def member_lines(order_line: DataFrame, settings: Settings) -> DataFrame:
    return sales_lines(order_line, settings).filter(filters.is_member_purchase())


def history_lines(order_line: DataFrame, settings: Settings) -> DataFrame:
    return _filter_sales_lines(
        order_line, settings, settings.cutoff, filters.SOURCE_GIFT_FLAG
    ).filter(filters.is_member_purchase())


def live_history_lines(order_line: DataFrame, settings: Settings) -> DataFrame:
    """Return history lines without a cutoff, for streaming jobs."""
    return _filter_sales_lines(
        order_line, settings, None, filters.SOURCE_GIFT_FLAG
    ).filter(filters.is_member_purchase())


def video_member_lines(dy_line: DataFrame, settings: Settings) -> DataFrame:
    """Return video-shop member lines before the cutoff, with columns renamed to match the marketplace.

    The video shop identifies members rather than accounts, so `kyid` holds a membership ID.
    `payment_confirm_date` holds the order's booking date.
    """
    filtered_df = dy_line.filter(
        filters.is_video_member_purchase()
        & filters.is_before("date_id", settings.cutoff)
    )
    return filtered_df.withColumnsRenamed(
        {"eff_member_detail_id": "kyid", "date_id": "payment_confirm_date"}
    )
