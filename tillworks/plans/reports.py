"""Shared sales report helpers for labelling periods, aggregating sales and writing report packs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillworks.functions import labels
from tillworks.functions.filters import is_in_ranges
from tillworks.functions.measures import MONEY_TOTAL_TYPE
from tillworks.operators.lookups import with_retail_period
from tillworks.session import run_in_parallel
from tillworks.settings import DateRange, Settings
from tillworks.sources.scratch import ScratchDirectory
from tillworks.sources.sinks import TableWriter

FULL_YEAR = "trans_period_fy"
YEAR_TO_DATE = "trans_period_ytd"
BOTH_PERIODS = (FULL_YEAR, YEAR_TO_DATE)


@dataclass(frozen=True)
class Report:
    """Definition of a sales report, grouped by `period` and `keys` and filtered by the SQL predicate `where`."""

    name: str
    period: str
    keys: tuple[str, ...] = ()
    where: str = "true"


def with_sales_periods(lines_df: DataFrame, settings: Settings) -> DataFrame:
    """Add the full-year and year-to-date labels to lines with `trans_year`."""
    year = col("trans_year")
    return lines_df.withColumns(
        {
            FULL_YEAR: labels.full_year_period(year, settings.report_years),
            YEAR_TO_DATE: labels.year_to_date_period(
                col("payment_confirm_date"), year, settings.ytd_windows
            ),
        }
    )


def reported_lines(
    lines_df: DataFrame,
    calendar_df: DataFrame,
    period_cols: Sequence[str],
    settings: Settings,
) -> DataFrame:
    """Filter lines to the reporting periods of any of `period_cols`, adding the retail period and both labels.

    The filter uses payment times rather than the labels so that predicate pushdown can skip files.
    """
    year = col("trans_year")
    payment_time = col("payment_confirm_time")
    windows = settings.ytd_windows
    in_report_period = lit(False)
    if FULL_YEAR in period_cols:
        in_report_period |= _in_year_range(
            settings.report_years, payment_time, calendar_df
        ) & year.isin(*settings.report_years)
    if YEAR_TO_DATE in period_cols:
        in_window = is_in_ranges(payment_time, *(window.days for window in windows))
        in_report_period |= in_window & year.isin(*(window.year for window in windows))
    return with_sales_periods(
        with_retail_period(lines_df, calendar_df), settings
    ).filter(in_report_period)


def _in_year_range(
    years: Sequence[int], timestamp: Column, calendar_df: DataFrame
) -> Column:
    dates = [
        row[0]
        for row in calendar_df.filter(col("cur_year").isin(*years))
        .select("cur_date")
        .dropna()
        .collect()
    ]
    return (
        is_in_ranges(timestamp, DateRange(min(dates), max(dates) + timedelta(days=1)))
        if dates
        else lit(False)
    )


def period_labels(period_col: str, settings: Settings) -> list[str]:
    if period_col == FULL_YEAR:
        return [f"{year}{labels.FULL_YEAR_SUFFIX}" for year in settings.report_years]
    return [
        f"{window.year}{labels.YEAR_TO_DATE_SUFFIX}" for window in settings.ytd_windows
    ]


def pre_aggregate(fact_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate a fact table by `keys`. Reports on those keys give the same results as on the full table."""
    return fact_df.groupBy(*keys).agg(
        F.sum("order_rrp_amount").alias("order_rrp_amount")
    )


def sales_by(fact_df: DataFrame, report: Report, settings: Settings) -> DataFrame:
    """Sum sales in a labelled fact table, sorted by period and keys with nulls last. Null keys form their own group."""
    group_cols = [report.period, *report.keys]
    filtered_df = fact_df.filter(
        col(report.period).isin(period_labels(report.period, settings))
    ).filter(report.where)
    totals_df = filtered_df.groupBy(*group_cols).agg(
        F.sum("order_rrp_amount").cast(MONEY_TOTAL_TYPE).alias("total_sales")
    )
    return totals_df.orderBy(
        *(col(col_name).asc_nulls_last() for col_name in group_cols)
    )


def write_reports(
    summary_df: DataFrame,
    reports: Sequence[Report],
    settings: Settings,
    writer: TableWriter,
) -> dict[Report, DataFrame]:
    """Write each report under its name, materialising the shared `summary_df` once."""
    spark = summary_df.sparkSession
    scratch_dir = ScratchDirectory(summary_df.sparkSession, "summary")
    try:
        materialised_df = scratch_dir.hold(summary_df)
        report_dfs = run_in_parallel(
            spark,
            lambda report: writer(
                sales_by(materialised_df, report, settings), report.name
            ),
            reports,
        )
        return dict(zip(reports, report_dfs))
    finally:
        scratch_dir.discard()
