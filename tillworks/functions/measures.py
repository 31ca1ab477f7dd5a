"""Aggregates and ratios. Money is summed as decimals, so totals do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

MONEY_TOTAL_TYPE = "decimal(28,2)"


def coalesce_to_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to `MONEY_TOTAL_TYPE`."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL_TYPE)


def _null_unless(column: Column | str, where: Column | None) -> Column:
    value = col(column) if isinstance(column, str) else column
    return value if where is None else when(where, value)


def sum_sales(
    amount: Column | str = "order_rrp_amount", where: Column | None = None
) -> Column:
    """Sum an amount (sales at list price by default), returning 0 if there are no values."""
    return coalesce_to_zero(F.sum(_null_unless(amount, where)))


def total(column: Column | str, where: Column | None = None) -> Column:
    """Sum an integer column, returning 0 if there are no values."""
    return coalesce(F.sum(_null_unless(column, where)), lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null on division by zero."""
    return try_divide(
        _null_unless(numerator, None).cast("double"),
        _null_unless(denominator, None).cast("double"),
    )
