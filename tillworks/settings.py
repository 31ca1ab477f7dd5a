"""The dates, thresholds and channel codes that configure a reporting run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class DateRange:
    """A date range from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(f"the range {self.start} to {self.end} holds no day")


@dataclass(frozen=True)
class YearToDate:
    """The year-to-date window of a retail year, used for year-over-year comparisons."""

    year: int
    days: DateRange


@dataclass(frozen=True)
class PriceBands:
    """The minimum retail prices of the middle and high price tiers."""

    middle_from: int
    high_from: int


@dataclass(frozen=True)
class Settings:
    """Configuration for a reporting run. The defaults describe the run of 21 February 2024.

    cutoff: exclusive end date for sales, ranks, cohorts and registrations.
    run_date: logical run date; only profile responses and video payments before it are included.
        It is configured rather than read from the system clock so that runs are reproducible.
    report_years: retail years covered by the full-year reports.
    ytd_windows: periods covered by the year-to-date reports. The latest is `this_year`.
    launch_window: products launched in this range count as new products for the current year.
    age_date: as-of date for computing member ages.
    min_paid_price: minimum paid unit price; lines below it are add-ons and are excluded from sales.
    """

    cutoff: date = date(2024, 2, 21)
    run_date: date = date(2024, 2, 21)
    report_years: tuple[int, ...] = (2022, 2023)
    ytd_windows: tuple[YearToDate, ...] = (
        YearToDate(2023, DateRange(date(2023, 1, 2), date(2023, 2, 22))),
        YearToDate(2024, DateRange(date(2024, 1, 1), date(2024, 2, 21))),
    )
    launch_window: DateRange = DateRange(date(2023, 12, 25), date(2024, 2, 21))
    age_date: date = date(2024, 1, 28)
    min_paid_price: int = 59
    adult_price_bands: PriceBands = PriceBands(499, 1600)
    child_price_bands: PriceBands = PriceBands(399, 1000)
    marketplace_platform: str = "taobao"
    video_platform: str = "douyin"
    brand_store: str = "dy-brand-store"
    family_store: str = "dy-family-store"

    def __post_init__(self) -> None:
        if not self.report_years or not self.ytd_windows:
            raise ValueError(
                "a run needs at least one report year and one year-to-date window"
            )

    @property
    def this_year(self) -> YearToDate:
        return max(self.ytd_windows, key=lambda window: window.year)


DEFAULTS = Settings()
