"""Marketplace sales by delivery city, including anonymous shoppers.

An order with headers for two cities is counted in full in both. The reports aggregate by order
before joining to cities, so even a very large order contributes only a few rows to the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from tillworks.functions.filters import is_before
from tillworks.functions.labels import OTHER_CITY_TYPE
from tillworks.operators import lookups
from tillworks.operators.bloom import apply_bloom_filter
from tillworks.operators.skew import HotKeys
from tillworks.plans import reports
from tillworks.plans.lines import sales_lines
from tillworks.plans.reports import BOTH_PERIODS, FULL_YEAR, YEAR_TO_DATE, Report
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.sinks import resolve_output_location, make_table_writer
from tillworks.sources.warehouse import Tables, read_tables

SOURCES = ("order_line", "order_head", "city_list", "retail_calendar")
COLUMNS = (
    "delivery_city",
    "city_type",
    "order_rrp_amount",
    "payment_confirm_date",
    *BOTH_PERIODS,
)
CLASSIFIED_CITY_FILTER = f"city_type != '{OTHER_CITY_TYPE}'"

FY_BY_CITY_TYPE = Report("fy_sales_by_city_type", FULL_YEAR, ("city_type",))
YTD_BY_CITY_TYPE = Report("ytd_sales_by_city_type", YEAR_TO_DATE, ("city_type",))
FY_BY_CITY = Report(
    "fy_sales_by_city",
    FULL_YEAR,
    ("city_type", "delivery_city"),
    CLASSIFIED_CITY_FILTER,
)
YTD_BY_CITY = Report(
    "ytd_sales_by_city",
    YEAR_TO_DATE,
    ("city_type", "delivery_city"),
    CLASSIFIED_CITY_FILTER,
)

PACK_SECTIONS = {
    "city_type": (FY_BY_CITY_TYPE, YTD_BY_CITY_TYPE),
    "city": (FY_BY_CITY, YTD_BY_CITY),
}
REPORTS = tuple(report for section in PACK_SECTIONS.values() for report in section)


def paid_headers(order_head: DataFrame, settings: Settings) -> DataFrame:
    """Return (parent_order_id, delivery_city) for each header paid before the cutoff, including duplicates."""
    paid = order_head.filter(is_before("payment_confirm_time", settings.cutoff))
    return paid.select("parent_order_id", col("city").alias("delivery_city"))


def order_cities(
    order_head: DataFrame, settings: Settings, min_partitions: int | None = None
) -> DataFrame:
    """Return distinct (parent_order_id, delivery_city) rows, treating a null city as a separate value.

    When joining to lines from `bounded_clusters`, pass their partition count as `min_partitions` for the headers.
    """
    headers = paid_headers(order_head, settings)
    hot_keys = HotKeys.find(headers.select("parent_order_id"), "parent_order_id")
    if min_partitions is None:
        return hot_keys.cluster(headers, "parent_order_id").distinct()
    header_dfs = hot_keys.bounded_clusters(
        headers, "parent_order_id", at_least=min_partitions
    )
    return reduce(DataFrame.union, (df.distinct() for df in header_dfs))


def line_fact(tables: Tables, settings: Settings) -> DataFrame:
    """Return `COLUMNS` with one row per sales line, delivery city and city type entry."""
    hot_keys = HotKeys.find(tables.order_line, "parent_order_id")
    cities = order_cities(tables.order_head, settings)
    lines = hot_keys.join(
        sales_lines(tables.order_line, settings), cities, on="parent_order_id"
    )
    lines = lookups.with_retail_period(
        lookups.with_city_type(lines, tables.city_list), tables.retail_calendar
    )
    return reports.with_sales_periods(lines, settings).select(*COLUMNS)


def order_fact(tables: Tables, settings: Settings, periods: Sequence[str]) -> DataFrame:
    """Return sales per order, period, city and city type, for the lines reported under `periods`."""
    lines = reports.reported_lines(
        sales_lines(tables.order_line, settings),
        tables.retail_calendar,
        periods,
        settings,
    )
    headers = tables.order_head
    if FULL_YEAR not in periods:
        # A few weeks of orders match few headers. Header timestamps cannot identify them, so prune by order ID.
        headers = apply_bloom_filter(headers, lines, "parent_order_id")
    hot_keys = HotKeys.find(lines.select("parent_order_id"), "parent_order_id")
    orders = reports.pre_aggregate(
        hot_keys.cluster(lines, "parent_order_id"), "parent_order_id", *periods
    )
    orders = orders.join(order_cities(headers, settings), "parent_order_id", "left")
    return lookups.with_city_type(orders, tables.city_list)


def pack_summary(tables: Tables, settings: Settings) -> DataFrame:
    """Compute the subtotals for all four reports. Only classified cities are broken out, which bounds the size."""
    classified_city = when(expr(CLASSIFIED_CITY_FILTER), col("delivery_city")).alias(
        "delivery_city"
    )
    return reports.pre_aggregate(
        order_fact(tables, settings, BOTH_PERIODS),
        *BOTH_PERIODS,
        "city_type",
        classified_city,
    )


def _run_report(
    report: Report, spark: SparkSession, source: str, settings: Settings
) -> DataFrame:
    fact = order_fact(read_tables(spark, source, *SOURCES), settings, [report.period])
    return reports.sales_by(fact, report, settings)


def order_delivery_cities(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each order's delivery cities with their tier and marketing type."""
    tables = read_tables(spark, source, "order_head", "city_list")
    cities = lookups.with_city_tier(
        order_cities(tables.order_head, settings), tables.city_list
    )
    return lookups.with_city_type(cities, tables.city_list)


def city_line_fact(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the detail for the city reports: all sales lines with delivery city, city type and sales periods."""
    return line_fact(read_tables(spark, source, *SOURCES), settings)


def city_report_pack(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Write all four city reports under `target` from a single scan, and return them as one long-format table."""
    summary = pack_summary(read_tables(spark, source, *SOURCES), settings)
    write_table = make_table_writer(
        resolve_output_location(spark, source, target, "city-reports")
    )
    written_reports = reports.write_reports(summary, REPORTS, settings, write_table)
    report_dfs = (
        written_reports[report]
        .withColumnRenamed(report.period, "period")
        .withColumn("report", lit(section))
        for section, section_reports in PACK_SECTIONS.items()
        for report in section_reports
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
    return combined.select(
        "report", "period", "city_type", "delivery_city", "total_sales"
    )


def fy_sales_by_city_type(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return full-year sales by marketing city type."""
    return _run_report(FY_BY_CITY_TYPE, spark, source, settings)


def ytd_sales_by_city_type(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return year-to-date sales by marketing city type."""
    return _run_report(YTD_BY_CITY_TYPE, spark, source, settings)


def fy_sales_by_city(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return full-year sales for each city that marketing has classified."""
    return _run_report(FY_BY_CITY, spark, source, settings)


def ytd_sales_by_city(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return year-to-date sales for each city that marketing has classified."""
    return _run_report(YTD_BY_CITY, spark, source, settings)
