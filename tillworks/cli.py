"""Command-line interface: `python -m tillworks <job> --source <warehouse> [options]`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs import JOBS
from tillworks.maintenance.export_load import load_order_lines
from tillworks.plans.windows import derive_settings
from tillworks.session import create_session
from tillworks.settings import DEFAULTS, DateRange, Settings, YearToDate
from tillworks.sources.sinks import resolve_output_location, overwrite_table
from tillworks.sources.warehouse import read_table

COMMANDS = {**JOBS, "load_order_lines": load_order_lines}
OPTION_TYPES = {"int": int, "float": float, "str": str, "date": date.fromisoformat}


def day_range(text: str) -> DateRange:
    start, end = text.split(":")
    return DateRange(date.fromisoformat(start), date.fromisoformat(end))


def ytd_window(text: str) -> YearToDate:
    year, range_text = text.split("=")
    return YearToDate(int(year), day_range(range_text))


def run_day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    description = "Days are YYYY-MM-DD; START:END leaves out END. Dates not given follow from the cutoff and the calendar."
    group = parser.add_argument_group("reporting run", description)
    group.add_argument(
        "--cutoff", type=run_day, help=f"first day left out (default {DEFAULTS.cutoff})"
    )
    group.add_argument(
        "--run-date", type=run_day, help="a day or 'today' (default: the cutoff)"
    )
    group.add_argument(
        "--report-years",
        type=int,
        nargs="+",
        metavar="YEAR",
        help="years of the full-year reports",
    )
    group.add_argument(
        "--ytd-windows", type=ytd_window, nargs="+", metavar="YEAR=START:END"
    )
    group.add_argument(
        "--launch-window",
        type=day_range,
        metavar="START:END",
        help="launch days of novelties",
    )
    group.add_argument(
        "--age-date", type=run_day, help="the day on which ages are taken"
    )
    group.add_argument(
        "--min-paid-price", type=int, help="lowest price paid that counts as a sale"
    )


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in ("spark", "source", "settings")
    ]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    if option.name == "target":
        parser.add_argument(
            flag, required=True, help="where the job keeps what it writes"
        )
    elif option.annotation == "bool":
        parser.add_argument(flag, action="store_true")
    else:
        option_type = OPTION_TYPES[option.annotation.removesuffix(" | None")]
        parser.add_argument(
            flag, type=option_type, default=option.default, help="default: %(default)r"
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Retail member analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument(
            "--source", required=True, help="a folder, or catalog:<database>"
        )
        subparser.add_argument(
            "--output", help="store the returned rows in this folder or catalog:<table>"
        )
        subparser.add_argument(
            "--show",
            type=int,
            metavar="ROWS",
            help="print rows; they may hold personal data",
        )
        subparser.add_argument(
            "--master", help="Spark master, if not started by spark-submit"
        )
        for option in _get_job_options(job):
            _add_option(subparser, option)
        if "settings" in inspect.signature(job).parameters:
            _add_settings_arguments(subparser)
    return parser


def build_settings(args: argparse.Namespace, spark: SparkSession) -> Settings:
    base_settings = DEFAULTS
    if args.cutoff:
        base_settings = derive_settings(
            read_table(spark, args.source, "retail_calendar"), args.cutoff
        )
    cli_values = {
        field.name: getattr(args, field.name, None) for field in fields(Settings)
    }
    overrides = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in cli_values.items()
    }
    return replace(
        base_settings,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    job = COMMANDS[args.job]
    spark = create_session(args.master)
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    if "settings" in inspect.signature(job).parameters:
        options["settings"] = build_settings(args, spark)
    result_df = job(spark, args.source, **options)
    if args.output:
        result_df = overwrite_table(
            result_df,
            resolve_output_location(spark, args.source, args.output, "output"),
        )
    print(f"{args.job}: {result_df.count()} rows")
    if args.show:
        result_df.show(args.show, truncate=40)
