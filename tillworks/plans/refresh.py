"""Entry point for a full refresh of both member tables and all twelve sales reports."""

from __future__ import annotations

import hashlib
import warnings
from functools import partial, reduce
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count, count_distinct, lit

from tillworks.functions.measures import sum_sales
from tillworks.plans import city_sales, marketplace, product_sales, video
from tillworks.plans.reports import write_reports
from tillworks.session import run_in_parallel
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.folders import StoragePath
from tillworks.sources.schemas import SCHEMAS
from tillworks.sources.sinks import (
    get_table_location,
    resolve_output_location,
    overwrite_table,
)
from tillworks.sources.warehouse import (
    Tables,
    parse_catalog_name,
    compute_fingerprint,
    read_tables,
)

MEMBER_TABLES = {
    "marketplace_members": marketplace.member_table,
    "video_members": video.member_table,
}
PARTITIONS = {"marketplace_members": marketplace.PARTITION_BY}
REPORT_PACKS = (product_sales, city_sales)
OUTPUTS = (
    *MEMBER_TABLES,
    *(report.name for pack in REPORT_PACKS for report in pack.REPORTS),
)


class _RefreshRun:
    """Write and track one run's outputs. Each finished output gets a completion marker, as a file or table property.

    The marker is specific to the run. Any later write to the output removes it, so it cannot become stale.
    """

    def __init__(self, spark: SparkSession, target: str, *run_key_parts: object):
        self._spark, self._target = spark, target
        self._stamp = (
            f"_finished-{hashlib.sha256(repr(run_key_parts).encode()).hexdigest()[:16]}"
        )
        self.built: dict[str, DataFrame] = {}

    def is_finished(self, output: str) -> bool:
        location = get_table_location(self._target, output)
        if not (table := parse_catalog_name(location)):
            return (StoragePath(self._spark, location) / self._stamp).exists()
        if not self._spark.catalog.tableExists(table):
            return False
        return self._stamp in dict(
            self._spark.sql("SHOW TBLPROPERTIES IDENTIFIER(?)", [table]).collect()
        )

    def write(self, df: DataFrame, output: str) -> DataFrame:
        location = get_table_location(self._target, output)
        self.built[output] = overwrite_table(df, location, PARTITIONS.get(output, ()))
        if table := parse_catalog_name(location):
            self._spark.sql(
                f"ALTER TABLE IDENTIFIER(?) SET TBLPROPERTIES ('{self._stamp}' = 'true')",
                [table],
            )
        else:
            (StoragePath(self._spark, location) / self._stamp).create()
        return self.built[output]

    def _stored(self, output: str) -> DataFrame:
        location = get_table_location(self._target, output)
        return (
            self._spark.table(table)
            if (table := parse_catalog_name(location))
            else self._spark.read.parquet(location)
        )

    def describe(self, output: str) -> DataFrame:
        is_built = output in self.built
        df = self.built[output] if is_built else self._stored(output)
        return df.agg(
            lit(output).alias("output"),
            lit("built" if is_built else "kept").alias("status"),
            count("*").alias("row_count"),
            sum_sales(
                "order_rrp_amount" if output in MEMBER_TABLES else "total_sales"
            ).alias("total_sales"),
        )


def _check_calendar(calendar_df: DataFrame, settings: Settings) -> None:
    """Raise on duplicate calendar dates, which would double-count sales, and warn about missing report years."""
    row_count, date_count, years = calendar_df.agg(
        count("*"), count_distinct("cur_date"), collect_set("cur_year")
    ).first()
    if row_count != date_count:
        raise ValueError(f"retail_calendar has {row_count} rows for {date_count} days")
    missing_years = {
        *settings.report_years,
        *(window.year for window in settings.ytd_windows),
    } - set(years)
    if missing_years:
        warnings.warn(
            f"retail_calendar lacks {sorted(missing_years)}, so no sales are reported there",
            stacklevel=3,
        )


def _refresh_table(
    output: str, run: _RefreshRun, tables: Tables, settings: Settings
) -> None:
    if not run.is_finished(output):
        run.write(MEMBER_TABLES[output](tables, settings), output)


def _refresh_pack(
    pack: ModuleType, run: _RefreshRun, tables: Tables, settings: Settings
) -> None:
    pending_reports = [
        report for report in pack.REPORTS if not run.is_finished(report.name)
    ]
    if pending_reports:
        write_reports(
            pack.pack_summary(tables, settings), pending_reports, settings, run.write
        )


def full_refresh_run(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    run_id: str = "",
) -> DataFrame:
    """Validate all sources, rebuild all outputs in `target`, and return each output's row count and total sales.

    `target` is a directory or `catalog:<database>`. Rerunning the same call skips completed outputs. Changing
    the settings, any source file or `run_id` starts a new run, which rebuilds everything.
    """
    tables = read_tables(spark, source, *SCHEMAS)
    _check_calendar(tables.retail_calendar, settings)
    location = resolve_output_location(spark, source, target, "refresh")
    run = _RefreshRun(
        spark,
        location,
        str(source),
        compute_fingerprint(*vars(tables).values()),
        settings,
        run_id,
    )
    steps = [partial(_refresh_table, output) for output in MEMBER_TABLES]
    steps += [partial(_refresh_pack, pack) for pack in REPORT_PACKS]
    run_in_parallel(spark, lambda step: step(run, tables, settings), steps)
    return reduce(DataFrame.unionByName, map(run.describe, OUTPUTS))
