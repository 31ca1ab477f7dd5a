"""Row filter predicates. String comparisons are exact, and nulls never pass a filter."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from tillworks.settings import DateRange, Settings

# The warehouse has two gift-with-purchase flags, and they disagree on some lines.
# Sales use the flag derived from the price; purchase histories use the flag set by the shop.
PRICE_BASED_GIFT_FLAG = "is_gwp_via_gmv"
SOURCE_GIFT_FLAG = "is_gwp"


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def is_before(column: str, cutoff: date | None) -> Column:
    """Check that a date or timestamp is before `cutoff`. Without a cutoff, any non-null value passes."""
    return col(column) < lit(cutoff) if cutoff else col(column).isNotNull()


def is_in_ranges(column: Column, *ranges: DateRange) -> Column:
    """Check that a date or timestamp falls in any of the end-exclusive ranges."""
    return reduce(
        operator.or_,
        (
            (column >= lit(date_range.start)) & (column < lit(date_range.end))
            for date_range in ranges
        ),
    )


def build_sale_filters(
    settings: Settings, cutoff: date | None, gift_flag: str = PRICE_BASED_GIFT_FLAG
) -> dict[str, Column]:
    """Return the filters that define a marketplace sale, keyed by name in reporting order."""
    return {
        "platform": col("platformid") == settings.marketplace_platform,
        "cutoff": is_before("payment_confirm_time", cutoff),
        "delivery": col("is_delivered") == "Y",
        "gift": col(gift_flag) == "N",
        "paid_price": col("sku_gmv_price") >= settings.min_paid_price,
        "list_price": col("sku_rrp_price") > 0,
    }


def build_member_filters() -> dict[str, Column]:
    """Return the additional filters a marketplace sale must pass to count as a member sale."""
    return {"shopper": col("kyid").isNotNull(), "membership": col("is_member") == 1}


def is_member_purchase() -> Column:
    """Check that a marketplace line is a member purchase with a non-null account ID."""
    return all_of(build_member_filters().values())


def is_video_member_purchase() -> Column:
    """Check that a video-shop line is a member purchase with a non-null member ID."""
    return (col("mbr_purchase_flag_ext") == 1) & col("eff_member_detail_id").isNotNull()


def is_video_payment(settings: Settings, paid_before: date | None) -> Column:
    """Check that a row from either order feed records a payment for a video-shop order."""
    return (
        (col("platformid") == settings.video_platform)
        & (col("is_delivered") == "Y")
        & (col(SOURCE_GIFT_FLAG) == "N")
        & is_before("payment_confirm_time", paid_before)
    )
