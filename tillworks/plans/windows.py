"""Derive the reporting windows for a given cutoff date."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.settings import DEFAULTS, DateRange, Settings, YearToDate

# Products launched in the last week of the previous year count as new products in the current year.
LAUNCH_LEAD = timedelta(days=7)


def derive_settings(
    calendar: DataFrame, cutoff: date, base_settings: Settings = DEFAULTS
) -> Settings:
    """Return a copy of `base_settings` with all dates derived from `cutoff` and the retail calendar.

    The two previous retail years are reported in full, the current year to date is compared with the
    same number of days last year, and ages are computed as of the last retail month end.
    """
    months = (
        calendar.groupBy("cur_year", "cur_month")
        .agg(F.min("cur_date"), F.max("cur_date"))
        .collect()
    )
    month_starts = sorted(
        (start, year) for year, _, start, _ in months if start < cutoff
    )
    year_starts = {year: start for start, year in reversed(month_starts)}
    year = max(year_starts, default=0)
    if year - 1 not in year_starts or cutoff > max(
        end for *_, end in months
    ) + timedelta(days=1):
        raise ValueError(
            f"retail_calendar does not cover the year up to {cutoff} and the year before it"
        )
    elapsed = cutoff - year_starts[year]
    return replace(
        base_settings,
        cutoff=cutoff,
        run_date=cutoff,
        report_years=(year - 2, year - 1),
        ytd_windows=tuple(
            YearToDate(y, DateRange(year_starts[y], year_starts[y] + elapsed))
            for y in (year - 1, year)
        ),
        launch_window=DateRange(year_starts[year] - LAUNCH_LEAD, cutoff),
        age_date=max(end for *_, end in months if end < cutoff),
    )
