"""Retail member analytics on Spark: labelled order lines, sales reports and supporting jobs."""

from tillworks.settings import DEFAULTS, DateRange, PriceBands, Settings, YearToDate

__all__ = ["DEFAULTS", "DateRange", "PriceBands", "Settings", "YearToDate"]
