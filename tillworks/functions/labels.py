"""Label expressions for order lines. Lines that match no category get a fallback label and are never dropped."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    datediff,
    lit,
    when,
)

from tillworks.functions.filters import is_in_ranges
from tillworks.settings import PriceBands, Settings, YearToDate

# Downstream dashboards depend on these label values.
UNCLASSIFIED = "exception"
FULL_YEAR_SUFFIX = "_fy"
YEAR_TO_DATE_SUFFIX = "_ytd"
LOW_PRICE = "lpp"
MIDDLE_PRICE = "mpp"
HIGH_PRICE = "hpp"
NAMED_CITY_TIERS = ("Tier 1", "Tier 2", "Tier 3")
LOWER_CITY_TIERS = "Tier 4+"
OTHER_CITY_TYPE = "4_others"
GENDERS = {0: "u", 1: "m", 2: "f"}


def to_yes_no_flag(condition: Column) -> Column:
    """Return 'y' when the condition is true and 'n' when it is false or null."""
    return when(condition, "y").otherwise("n")


def price_tier(price: Column, is_adult: Column, settings: Settings) -> Column:
    """Classify a price as low, middle or high. Products for adults use separate, higher price bands."""

    def classify_price(bands: PriceBands) -> Column:
        return (
            when(price >= bands.high_from, HIGH_PRICE)
            .when(price >= bands.middle_from, MIDDLE_PRICE)
            .otherwise(LOW_PRICE)
        )

    return (
        when(price.isNull(), UNCLASSIFIED)
        .when(is_adult, classify_price(settings.adult_price_bands))
        .otherwise(classify_price(settings.child_price_bands))
    )


def city_tier(listed_tier: Column) -> Column:
    """Keep the top three tiers and group lower tiers and unlisted cities into one category."""
    return when(listed_tier.isin(*NAMED_CITY_TIERS), listed_tier).otherwise(
        LOWER_CITY_TIERS
    )


def city_type(listed_type: Column) -> Column:
    """Return the city's marketing type, defaulting to `OTHER_CITY_TYPE` for unlisted cities."""
    return coalesce(listed_type, lit(OTHER_CITY_TYPE))


def _period_label(in_period: Column, retail_year: Column, suffix: str) -> Column:
    return when(in_period, concat(retail_year.cast("string"), lit(suffix))).otherwise(
        UNCLASSIFIED
    )


def full_year_period(retail_year: Column, report_years: Sequence[int]) -> Column:
    """Return a label like '2023_fy'. Non-report years and dates missing from the retail calendar are unclassified."""
    return _period_label(retail_year.isin(*report_years), retail_year, FULL_YEAR_SUFFIX)


def year_to_date_period(
    date_col: Column, retail_year: Column, windows: Sequence[YearToDate]
) -> Column:
    """Return a label like '2024_ytd', or null for an in-window date missing from the retail calendar."""
    return _period_label(
        is_in_ranges(date_col, *(window.days for window in windows)),
        retail_year,
        YEAR_TO_DATE_SUFFIX,
    )


def month_index(year: Column, month: Column) -> Column:
    """Convert a retail year and month to a sequential index for comparison and subtraction."""
    return year * 12 + month - 1


def life_stage(
    registration_period: Column, purchase_period: Column, shopped_last_year: Column
) -> Column:
    """Classify a member's lifecycle stage from the registration and purchase periods (years or months).

    'new' members registered in the period of the purchase. Those who registered earlier are
    'retained' if they shopped in the previous retail year and 'other' if not. A later or
    unknown registration is unclassified.
    """
    existing_member_stage = when(shopped_last_year, "retained").otherwise("other")
    return (
        when(registration_period < purchase_period, existing_member_stage)
        .when(registration_period == purchase_period, "new")
        .otherwise(UNCLASSIFIED)
    )


def life_stages(shopping_years: Column) -> dict[str, Column]:
    """Build the yearly and monthly lifecycle stage columns from the `reg_` and `trans_` period columns."""
    reg_year = col("reg_year")
    trans_year = col("trans_year")
    shopped_last_year = array_contains(shopping_years, trans_year - 1)
    reg_month_index = month_index(reg_year, col("reg_month"))
    trans_month_index = month_index(trans_year, col("trans_month"))
    return {
        "life_stage_fy": life_stage(reg_year, trans_year, shopped_last_year),
        "life_stage_ytd": life_stage(
            reg_month_index, trans_month_index, shopped_last_year
        ),
    }


def gender(code: Column) -> Column:
    return coalesce(
        *(when(code == value, label) for value, label in GENDERS.items()),
        lit(UNCLASSIFIED),
    )


def age(birthday: Column, as_of_date: date) -> Column:
    """Return the age in 365-day years, truncated toward zero, with no adjustment for leap days."""
    return (datediff(lit(as_of_date), birthday) / 365).cast("int")
