"""Tests for the command-line interface."""

import pytest

from tests.support import collect_sorted_rows
from tests.warehouses import make_order_line
from tillworks import cli


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.COMMANDS)


def test_write_job_requires_target(capsys):
    with pytest.raises(SystemExit):
        cli.main(["marketplace_member_table_build", "--source", "anywhere"])
    assert "--target" in capsys.readouterr().err


def test_explicit_dates_override_defaults_derived_from_cutoff(
    spark, warehouse, tmp_path, capsys
):
    source = warehouse(
        order_line=[
            make_order_line(paid=day)
            for day in ("2021-06-01", "2022-02-01", "2023-02-01", "2023-03-01")
        ]
    )
    common_args = ["--source", source, "--cutoff", "2023-03-01"]
    cli.main(["fy_sales_total", *common_args, "--output", str(tmp_path / "years")])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "years"))) == [
        ("2021_fy", 100),
        ("2022_fy", 100),
    ]
    cli.main(
        [
            "sku_report_pack",
            *common_args,
            "--target",
            str(tmp_path),
            "--ytd-windows",
            "2023=2023-01-02:2023-06-01",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "ytd_sales_total"))
    ) == [("2023_ytd", 100)]
    assert "fy_sales_total: 2 rows" in capsys.readouterr().out
