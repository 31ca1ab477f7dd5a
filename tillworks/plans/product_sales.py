"""Marketplace sales by product, for both members and non-members.

All lookup tables are small, so each report needs one scan and shuffles only partial aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from tillworks.operators import lookups
from tillworks.plans import reports
from tillworks.plans.lines import shopper_lines
from tillworks.plans.reports import BOTH_PERIODS, FULL_YEAR, YEAR_TO_DATE, Report
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.sinks import resolve_output_location, make_table_writer
from tillworks.sources.warehouse import Tables, read_tables

SOURCES = ("order_line", "product", "sku_list", "retail_calendar")
COLUMNS = (
    "kyid",
    "payment_confirm_date",
    "trans_year",
    "trans_month",
    "payment_confirm_time",
    "parent_order_id",
    "piece_cnt",
    "order_rrp_amount",
    "sku_id",
    "cn_line",
    "sku_name",
    "adult_sku_flag",
    "focus_sku_flag",
    *BOTH_PERIODS,
)
FOCUS_SKU_FILTER = "focus_sku_flag = 'y'"

FY_BY_PRODUCT_LINE = Report("fy_sales_by_product_line", FULL_YEAR, ("cn_line",))
YTD_BY_PRODUCT_LINE = Report("ytd_sales_by_product_line", YEAR_TO_DATE, ("cn_line",))
FY_BY_FOCUS_SKU = Report(
    "fy_sales_by_focus_sku", FULL_YEAR, ("sku_id",), FOCUS_SKU_FILTER
)
YTD_BY_FOCUS_SKU = Report(
    "ytd_sales_by_focus_sku", YEAR_TO_DATE, ("sku_id",), FOCUS_SKU_FILTER
)
FY_BY_ADULT_FLAG = Report("fy_sales_by_adult_flag", FULL_YEAR, ("adult_sku_flag",))
YTD_BY_ADULT_FLAG = Report("ytd_sales_by_adult_flag", YEAR_TO_DATE, ("adult_sku_flag",))
FY_TOTAL = Report("fy_sales_total", FULL_YEAR)
YTD_TOTAL = Report("ytd_sales_total", YEAR_TO_DATE)

PACK_SECTIONS = {
    "product_line": (FY_BY_PRODUCT_LINE, YTD_BY_PRODUCT_LINE),
    "focus_sku": (FY_BY_FOCUS_SKU, YTD_BY_FOCUS_SKU),
    "adult_flag": (FY_BY_ADULT_FLAG, YTD_BY_ADULT_FLAG),
    "total": (FY_TOTAL, YTD_TOTAL),
}
REPORTS = tuple(report for section in PACK_SECTIONS.values() for report in section)


def with_products(lines_df: DataFrame, tables: Tables) -> DataFrame:
    """Add product line, product name and both list flags to batch or streaming lines."""
    return lookups.with_list_flags(
        lookups.with_product(lines_df, tables.product, "cn_line", "sku_name"),
        tables.sku_list,
    )


def line_fact(tables: Tables, settings: Settings) -> DataFrame:
    """Return `COLUMNS` for every shopper line, with one row per matching product row, adult entry and focus window."""
    lines_df = lookups.with_retail_period(
        shopper_lines(tables.order_line, settings), tables.retail_calendar
    )
    return with_products(reports.with_sales_periods(lines_df, settings), tables).select(
        *COLUMNS
    )


def _build_report_fact(
    tables: Tables, settings: Settings, period_cols: Sequence[str]
) -> DataFrame:
    lines_df = shopper_lines(tables.order_line, settings)
    return with_products(
        reports.reported_lines(lines_df, tables.retail_calendar, period_cols, settings),
        tables,
    )


def pack_summary(tables: Tables, settings: Settings) -> DataFrame:
    """Pre-aggregate sales for all eight reports. Only focus SKUs keep their `sku_id`, which bounds the result size."""
    fact_df = _build_report_fact(tables, settings, BOTH_PERIODS)
    focus_sku = when(expr(FOCUS_SKU_FILTER), col("sku_id")).alias("sku_id")
    return reports.pre_aggregate(
        fact_df, *BOTH_PERIODS, "cn_line", "adult_sku_flag", "focus_sku_flag", focus_sku
    )


def _run_report(
    report: Report, spark: SparkSession, source: str, settings: Settings
) -> DataFrame:
    fact_df = _build_report_fact(
        read_tables(spark, source, *SOURCES), settings, [report.period]
    )
    return reports.sales_by(fact_df, report, settings)


def sku_line_fact(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the product reports' fact table: shopper lines with product attributes, list flags and sales periods."""
    return line_fact(read_tables(spark, source, *SOURCES), settings)


def sku_report_pack(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Write all eight product reports under `target` from one scan, and return their union in long format."""
    summary_df = pack_summary(read_tables(spark, source, *SOURCES), settings)
    writer = make_table_writer(
        resolve_output_location(spark, source, target, "product-reports")
    )
    report_dfs = reports.write_reports(summary_df, REPORTS, settings, writer)
    long_format_dfs = (
        report_dfs[report].select(
            lit(section).alias("report"),
            col(report.period).alias("period"),
            (col(*report.keys) if report.keys else lit(None))
            .cast("string")
            .alias("group_value"),
            "total_sales",
        )
        for section, section_reports in PACK_SECTIONS.items()
        for report in section_reports
    )
    return reduce(DataFrame.unionByName, long_format_dfs)


def fy_sales_by_product_line(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return full-year sales by product line. SKUs without a product line are grouped under null."""
    return _run_report(FY_BY_PRODUCT_LINE, spark, source, settings)


def ytd_sales_by_product_line(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return year-to-date sales by product line. SKUs without a product line are grouped under null."""
    return _run_report(YTD_BY_PRODUCT_LINE, spark, source, settings)


def fy_sales_by_focus_sku(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return full-year sales for each focus SKU within its focus windows."""
    return _run_report(FY_BY_FOCUS_SKU, spark, source, settings)


def ytd_sales_by_focus_sku(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return year-to-date sales for each focus SKU within its focus windows."""
    return _run_report(YTD_BY_FOCUS_SKU, spark, source, settings)


def fy_sales_by_adult_flag(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return full-year sales split into products for adults and for children."""
    return _run_report(FY_BY_ADULT_FLAG, spark, source, settings)


def ytd_sales_by_adult_flag(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return year-to-date sales split into products for adults and for children."""
    return _run_report(YTD_BY_ADULT_FLAG, spark, source, settings)


def fy_sales_total(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return total full-year sales. Equals the sum of the product line report, including join fan-out."""
    return _run_report(FY_TOTAL, spark, source, settings)


def ytd_sales_total(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return total year-to-date sales. Equals the sum of the product line report, including join fan-out."""
    return _run_report(YTD_TOTAL, spark, source, settings)
