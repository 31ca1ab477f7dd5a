"""Test the sales reports, the report packs that write them, and the full refresh job."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import sort_rows, collect_sorted_rows
from tests.warehouses import (
    make_video_order_line,
    make_retail_calendar,
    make_order_header,
    make_order_line,
    write_table,
)
from tillworks import DEFAULTS, DateRange, YearToDate
from tillworks.jobs import JOBS
from tillworks.plans import city_sales, product_sales, refresh
from tillworks.plans.views import create_views
from tillworks.plans.windows import derive_settings
from tillworks.sources.schemas import MissingColumnsError
from tillworks.sources.warehouse import read_table


def test_sales_include_only_lines_passing_all_filters(spark, warehouse):
    invalid_overrides = [
        {"platformid": "Taobao"},
        {"is_delivered": "Y "},
        {"is_gwp_via_gmv": None},
        {"sku_gmv_price": "58.99"},
        {"sku_rrp_price": 0},
        {"paid": None},
        {"paid": "2024-02-21"},
    ]
    valid_overrides = [
        {"sku_gmv_price": 59},
        {"is_member": 0},
        {"is_gwp": "Y"},
        {"paid": "2024-02-20 23:59:59.999999"},
    ]
    lines = [
        make_order_line(**{"paid": "2024-01-05", **overrides})
        for overrides in [*invalid_overrides, *valid_overrides, {"kyid": None}]
    ]
    source = warehouse(order_line=lines)
    assert collect_sorted_rows(product_sales.ytd_sales_total(spark, source)) == [
        ("2024_ytd", 400)
    ]
    assert collect_sorted_rows(city_sales.ytd_sales_by_city_type(spark, source)) == [
        ("2024_ytd", "4_others", 500)
    ]


def test_reports_sort_nulls_last_and_keep_all_null_sums(spark, warehouse):
    source = warehouse(
        order_line=[
            make_order_line(sku_id=3),
            make_order_line(sku_id=2, order_rrp_amount=None),
            make_order_line(),
            make_order_line(paid="2022-06-01", sku_id=3),
        ],
        product=[{"sku_id": 1, "cn_line": "boats"}, {"sku_id": 2, "cn_line": "Farm"}],
    )
    assert [
        tuple(row)
        for row in product_sales.fy_sales_by_product_line(spark, source).collect()
    ] == [
        ("2022_fy", None, 100),
        ("2023_fy", "Farm", None),
        ("2023_fy", "boats", 100),
        ("2023_fy", None, 100),
    ]


def test_order_with_two_cities_counts_in_both(spark, warehouse):
    source = warehouse(
        order_line=[make_order_line(), make_order_line()],
        order_head=[
            make_order_header(city="Aston"),
            make_order_header(city="Brook"),
            make_order_header(city="Cray", paid="2024-02-21"),
        ],
        city_list=[
            {"city_chn": city, "list_name": "type", "city_label": "1_core"}
            for city in ("Aston", "Cray")
        ],
    )
    sales_by_city_type = collect_sorted_rows(
        city_sales.fy_sales_by_city_type(spark, source)
    )
    assert sales_by_city_type == [
        ("2023_fy", "1_core", 200),
        ("2023_fy", "4_others", 200),
    ]
    assert collect_sorted_rows(city_sales.fy_sales_by_city(spark, source)) == [
        ("2023_fy", "1_core", "Aston", 200)
    ]


@pytest.mark.parametrize(
    "breakdown", ["fy_sales_by_product_line", "fy_sales_by_adult_flag"]
)
def test_breakdowns_sum_to_total(spark, awkward_warehouse, breakdown):
    totals_df = (
        JOBS[breakdown](spark, awkward_warehouse)
        .groupBy("trans_period_fy")
        .sum("total_sales")
    )
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        product_sales.fy_sales_total(spark, awkward_warehouse)
    )


@pytest.mark.parametrize(
    "pack, reports",
    [
        (product_sales.sku_report_pack, product_sales.REPORTS),
        (city_sales.city_report_pack, city_sales.REPORTS),
    ],
)
def test_report_pack_overwrites_each_report_with_sorted_rows(
    spark, awkward_warehouse, tmp_path, pack, reports
):
    pack(
        spark, awkward_warehouse, replace(DEFAULTS, report_years=(2021,)), str(tmp_path)
    )
    pack(spark, awkward_warehouse, target=str(tmp_path))
    assert {report_dir.name for report_dir in tmp_path.iterdir()} == {
        report.name for report in reports
    }
    for report in reports:
        part_files = sorted((tmp_path / report.name).glob("part-*"))
        written_rows = [
            tuple(row.values())
            for part_file in part_files
            for row in pq.read_table(part_file).to_pylist()
        ]
        assert (
            written_rows
            == sort_rows(written_rows)
            == collect_sorted_rows(JOBS[report.name](spark, awkward_warehouse))
        )


def test_date_settings_are_derived_from_cutoff(spark, warehouse):
    source = warehouse(
        order_line=[
            make_order_line(paid=day)
            for day in ("2021-06-01", "2022-03-01", "2022-03-02", "2023-02-28")
        ]
    )
    calendar_df = read_table(spark, source, "retail_calendar")
    assert derive_settings(calendar_df, DEFAULTS.cutoff) == DEFAULTS
    earlier_settings = derive_settings(calendar_df, date(2023, 3, 1))
    assert earlier_settings.ytd_windows[0] == YearToDate(
        2022, DateRange(date(2022, 1, 3), date(2022, 3, 2))
    )
    assert collect_sorted_rows(
        product_sales.ytd_sales_total(spark, source, earlier_settings)
    ) == [("2022_ytd", 100), ("2023_ytd", 100)]
    assert collect_sorted_rows(
        product_sales.fy_sales_total(spark, source, earlier_settings)
    ) == [("2021_fy", 100), ("2022_fy", 200)]
    for out_of_range_cutoff in (date(2020, 6, 1), date(2026, 1, 1)):
        with pytest.raises(ValueError, match="does not cover"):
            derive_settings(calendar_df, out_of_range_cutoff)


def test_interrupted_refresh_resumes_and_new_run_rebuilds(
    spark, warehouse, tmp_path, monkeypatch
):
    source = warehouse(
        order_line=[make_order_line()], dy_line=[make_video_order_line()]
    )
    target = str(tmp_path)

    def run_refresh(**options):
        outputs = refresh.full_refresh_run(
            spark, source, target=target, **options
        ).collect()
        assert [row.output for row in outputs] == list(refresh.OUTPUTS) and len(
            outputs
        ) == 14
        return {
            row.output: (row.row_count, row.total_sales)
            for row in outputs
            if row.status == "built"
        }

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setitem(refresh.MEMBER_TABLES, "video_members", raise_connection_error)
        run_refresh()
    existing_files = set(tmp_path.rglob("part-*"))
    assert run_refresh() == {"video_members": (1, 100)}
    assert existing_files < set(tmp_path.rglob("part-*"))
    assert len(run_refresh(run_id="corrected")) == 14
    assert len(run_refresh()) == 14
    write_table(
        Path(source) / "order_line.parquet",
        "order_line",
        [make_order_line(), make_order_line()],
    )
    assert run_refresh()["fy_sales_total"] == (1, 200)


def test_refresh_writes_nothing_when_source_validation_fails(
    spark, warehouse, tmp_path
):
    source = warehouse()
    path = Path(source) / "city_list.parquet"
    pq.write_table(pq.read_table(path).drop_columns("city_label"), path)
    with pytest.raises(
        MissingColumnsError, match="city_list lacks the column.s. city_label"
    ):
        refresh.full_refresh_run(spark, source, target=str(tmp_path))
    with pytest.raises(ValueError, match="retail_calendar has 4 rows for 2 days"):
        refresh.full_refresh_run(
            spark,
            warehouse(retail_calendar=make_retail_calendar()[:2] * 2),
            target=str(tmp_path),
        )
    assert not list(tmp_path.iterdir())


def test_refresh_warns_when_report_year_is_missing_from_calendar(spark, warehouse):
    truncated_calendar = [
        day for day in make_retail_calendar() if day["cur_year"] < 2024
    ]
    with pytest.warns(UserWarning, match="2024"):
        refresh.full_refresh_run(spark, warehouse(retail_calendar=truncated_calendar))


def test_order_line_views_are_queryable_in_sql(spark, warehouse):
    session = spark.newSession()
    for view in create_views(
        session,
        warehouse(order_line=[make_order_line()], dy_line=[make_video_order_line()]),
    ):
        assert collect_sorted_rows(
            session.sql(f"SELECT sum(order_rrp_amount) FROM {view}")
        ) == [(100,)]
