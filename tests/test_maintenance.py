"""Test the CSV loader and incremental tables with replayed, out-of-order and interrupted batches."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import sort_rows, collect_sorted_rows
from tests.warehouses import make_order_header, make_order_line
from tillworks import DEFAULTS
from tillworks.maintenance import daily_sales, order_headers, order_ranks
from tillworks.maintenance.export_load import (
    CSV_FORMAT,
    load_order_lines,
    read_export,
    validate,
)
from tillworks.session import session_conf
from tillworks.sources.incremental import PARTS_PER_COMPACTION, IncrementalTable
from tillworks.sources.schemas import MissingColumnsError
from tillworks.sources.warehouse import read_table


@pytest.fixture
def rows(spark, warehouse):
    return lambda table_name, *records: read_table(
        spark, warehouse(**{table_name: records}), table_name
    )


def create_totals_table(spark, path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    return IncrementalTable(spark, str(path), "key bigint, amount bigint", sum_by_key)


def create_unit_amounts_df(spark, num_keys):
    return spark.range(0, num_keys, 1, 1).selectExpr("id key", "1L amount")


def get_parquet_file_stats(directory):
    return {
        file: (file.stat().st_size, file.stat().st_mtime_ns)
        for file in directory.rglob("*.parquet")
    }


@pytest.mark.parametrize("stop_after_logging", [False, True])
@pytest.mark.parametrize("offered_again", [False, True])
def test_interrupted_append_is_atomic_and_idempotent(
    spark, tmp_path, monkeypatch, stop_after_logging, offered_again
):
    table = create_totals_table(spark, tmp_path)
    original_log = IncrementalTable._log
    table.append(1, create_unit_amounts_df(spark, 2))

    def simulate_crash(self, part):
        """Simulate a writer failure immediately before or after the batch is committed."""
        if stop_after_logging:
            original_log(self, part)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(IncrementalTable, "_log", simulate_crash)
        table.append("day 2/3.x", create_unit_amounts_df(spark, 2))
    table = create_totals_table(spark, tmp_path)
    if offered_again:
        table.append("day 2/3.x", create_unit_amounts_df(spark, 2))
    table.append(3, create_unit_amounts_df(spark, 2))
    expected = 3 if stop_after_logging or offered_again else 2
    assert (
        collect_sorted_rows(table.read()) == [(0, expected), (1, expected)]
        and len(table.batches()) == expected
    )


def test_small_batches_are_compacted_without_rewriting_large_files(spark, tmp_path):
    table = create_totals_table(spark, tmp_path)
    table.append("history", create_unit_amounts_df(spark, 200_000))
    initial_stats = get_parquet_file_stats(tmp_path)
    for batch_id in range(PARTS_PER_COMPACTION):
        table.append(batch_id, create_unit_amounts_df(spark, 100))
    assert (
        initial_stats.items() < get_parquet_file_stats(tmp_path).items()
        and len(table.changes().inputFiles()) == 2
    )
    assert len(table.obsolete_folders()) == PARTS_PER_COMPACTION and not table.append(
        0, create_unit_amounts_df(spark, 100)
    )
    for _ in range(2):
        assert collect_sorted_rows(table.read().groupBy("amount").count()) == [
            (1, 199_900),
            (1 + PARTS_PER_COMPACTION, 100),
        ]
        table.compact()


def test_incremental_table_rejects_directory_with_unrelated_files(spark, warehouse):
    with pytest.raises(FileExistsError, match="not an incremental table"):
        order_headers.header_table(spark, warehouse())


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 2, 0)])
def test_header_upsert_is_independent_of_batch_order(spark, rows, tmp_path, order):
    batches = [
        [
            make_order_header("1", "Aston", "2023-01-01"),
            make_order_header("2", "Aston", "2023-01-01"),
        ],
        [
            make_order_header("1", "Brook", "2023-01-02"),
            make_order_header("2", None, "2023-01-01"),
        ],
        [
            make_order_header("1", None, "2023-01-03", paid=None),
            make_order_header("3", " Cray", "2023-01-03"),
        ],
    ]
    table = order_headers.header_table(spark, str(tmp_path))
    for batch_id, batch_index in enumerate(order):
        table.append(
            batch_id,
            order_headers.header_changes(rows("order_head", *batches[batch_index])),
        )
    jan_1 = datetime(2023, 1, 1)
    jan_3 = datetime(2023, 1, 3)
    paid_at = datetime(2023, 6, 1, 12)
    assert collect_sorted_rows(table.read()) == [
        ("1", None, None, jan_3, jan_1),
        ("2", "Aston", paid_at, jan_1, jan_1),
        ("3", " Cray", paid_at, jan_3, jan_3),
    ]


def test_late_arriving_order_reranks_only_subsequent_orders(spark, rows, tmp_path):
    table = order_ranks.rank_table(spark, str(tmp_path))
    initial_lines = [
        make_order_line("1", paid="2023-01-10"),
        make_order_line("3", paid="2023-03-10"),
        make_order_line("8", "b"),
        make_order_line("9", "c"),
    ]
    late_df = rows(
        "order_line",
        make_order_line("2", paid="2023-02-10"),
        make_order_line("8", "b", "2023-05-01"),
    )
    table.append(
        "first", order_ranks.rank_changes(table, rows("order_line", *initial_lines))
    )
    table.append("late", order_ranks.rank_changes(table, late_df))
    assert collect_sorted_rows(
        order_ranks.merged_ranks(table).drop("kyid", "porder_time")
    ) == [
        ("1", 1, 1, "unchanged"),
        ("2", 2, None, "inserted"),
        ("3", 3, 2, "updated"),
        ("8", 1, 1, "updated"),
        ("9", 1, 1, "unchanged"),
    ]
    table.append("resent", order_ranks.rank_changes(table, late_df))
    assert (
        collect_sorted_rows(order_ranks.merged_ranks(table), "change_type")
        == [("unchanged",)] * 5
    )
    assert collect_sorted_rows(
        table.changes().filter("batch > 0"), "parent_order_id"
    ) == [("2",), ("3",), ("8",)]


def test_restatement_writes_only_days_with_new_lines(spark, rows, tmp_path):
    table = daily_sales.sales_table(spark, str(tmp_path))
    initial_lines = [
        make_order_line(paid="2023-01-10"),
        make_order_line(paid="2023-02-10"),
    ]
    table.append(
        "first", daily_sales.restatements(table, rows("order_line", *initial_lines))
    )
    all_lines_df = rows(
        "order_line",
        *initial_lines,
        make_order_line(paid="2023-02-10"),
        make_order_line(paid="2023-02-11", order_rrp_amount=None),
    )
    for _ in range(2):
        table.append("late", daily_sales.restatements(table, all_lines_df))
    assert collect_sorted_rows(
        table.changes().filter("batch > 0"), "payment_confirm_date"
    ) == [(date(2023, 2, 10),), (date(2023, 2, 11),)]
    assert collect_sorted_rows(daily_sales.restated_sales(table)) == [
        (date(2023, 1, 10), 100, 100, 0, "unchanged"),
        (date(2023, 2, 10), 100, 200, 1, "restated"),
        (date(2023, 2, 11), None, 0, 1, "new"),
    ]


def test_scheduled_restatement_processes_each_load_once(spark, warehouse, tmp_path):
    lines = [
        make_order_line(),
        make_order_line(load_time="2024-01-05"),
        make_order_line(load_time="2024-01-05 00:00:00.000001"),
    ]

    def run_restatement(num_lines):
        df = daily_sales.daily_sales_restatement(
            spark, warehouse(order_line=lines[:num_lines]), target=str(tmp_path)
        )
        return collect_sorted_rows(df, "previous_sales", "total_sales", "change_type")

    assert run_restatement(0) == []
    assert run_restatement(1) == [(100, 100, "unchanged")]
    assert run_restatement(2) == run_restatement(2) == [(100, 200, "restated")]
    assert run_restatement(3) == [(200, 300, "restated")]


@pytest.mark.parametrize(
    "job, columns",
    [
        (order_headers.order_head_upsert, ()),
        (daily_sales.daily_sales_restatement, ("payment_confirm_date", "total_sales")),
        (
            order_ranks.order_rank_incremental_merge,
            ("parent_order_id", "porder_time", "rnk_in_life"),
        ),
    ],
)
def test_processes_late_rows_with_equal_or_earlier_load_time(
    spark, warehouse, tmp_path, job, columns
):
    loads = [
        ("1", "2023-06-05", "2024-01-09 08:00"),
        ("2", "2023-06-05", "2024-01-09 08:00"),
        ("3", "2023-06-01", "2023-07-01"),
    ]

    def make_source(count):
        return warehouse(
            order_line=[
                make_order_line(order_id, paid=paid_at, load_time=loaded_at)
                for order_id, paid_at, loaded_at in loads[:count]
            ],
            order_head=[
                make_order_header(order_id, loaded=loaded_at)
                for order_id, _, loaded_at in loads[:count]
            ],
        )

    initial_rows = collect_sorted_rows(
        job(spark, make_source(1), target=str(tmp_path)), *columns
    )
    assert (
        initial_rows
        != collect_sorted_rows(
            job(spark, make_source(3), target=str(tmp_path)), *columns
        )
        == collect_sorted_rows(job(spark, make_source(3)), *columns)
    )


@pytest.mark.parametrize(
    "job",
    [daily_sales.daily_sales_restatement, order_ranks.order_rank_incremental_merge],
)
def test_advancing_cutoff_includes_previously_excluded_lines(
    spark, warehouse, tmp_path, job
):
    source = warehouse(
        order_line=[make_order_line("1"), make_order_line("2", paid="2024-02-25")]
    )
    assert job(spark, source, target=str(tmp_path)).count() == 1
    assert (
        job(
            spark, source, replace(DEFAULTS, cutoff=date(2024, 3, 1)), str(tmp_path)
        ).count()
        == 2
    )


@pytest.mark.usefixtures("as_if_large")
def test_csv_round_trip_preserves_edge_cases_and_is_idempotent(spark, rows, tmp_path):
    # Synthetic account IDs covering CSV parsing edge cases.
    account_ids = [
        None,
        "",
        " ",
        " a\t",
        '"',
        '""',
        'a,"b"\\',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\N",
        "null",
    ]
    account_ids += ["#账\U0001f600", "x" * 9000]
    lines = [
        make_order_line(
            "#1", kyid, "2023-03-12 02:30:00.000001", order_rrp_amount="-0.01"
        )
        for kyid in account_ids
    ]
    source_df = rows("order_line", *lines, *lines)
    export_dir = str(tmp_path / "export")
    target = str(tmp_path / "loaded")
    source_df.select(sorted(source_df.columns)).write.options(**CSV_FORMAT).csv(
        export_dir
    )
    for _ in range(2):
        load_order_lines(spark, export_dir, target)
    assert collect_sorted_rows(
        read_table(spark, target, "order_line")
    ) == collect_sorted_rows(source_df)


def write_csv_export(path, *records, columns=tuple(make_order_line())):
    def format_record(record):
        return ",".join(
            "" if record[name] is None else str(record[name]) for name in columns
        )

    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([",".join(columns), *map(format_record, records)]) + "\n")


def test_invalid_rows_are_quarantined_with_first_failure_reason(spark, tmp_path):
    # Synthetic bad values, each paired with its expected validation status.
    cases = [
        ("accepted", {"piece_cnt": None}),
        ("unreadable", {"order_rrp_amount": "n/a", "sku_id": None}),
        ("unreadable", {"order_rrp_amount": "1.005"}),
        ("unreadable", {"piece_cnt": 2**31}),
        ("unreadable", {"payment_confirm_time": "2023-02-30 00:00:00"}),
        ("unreadable", {"load_time": "2023"}),
        ("unreadable", {"load_time": "2023-06-01 12:00:00,surplus"}),
        ("no_payment_time", {"payment_confirm_time": None, "sku_id": None}),
        ("no_sku", {"sku_id": None, "is_gwp": "n"}),
        ("bad_flag", {"is_delivered": "Y "}),
        ("bad_flag", {"is_gwp_via_gmv": None}),
    ]
    records = [
        make_order_line(f"{i:02}", paid="2023-06-01 12:00:00", **overrides)
        for i, (_, overrides) in enumerate(cases)
    ]
    write_csv_export(tmp_path / "export/lines.csv", *records)
    summary_df = load_order_lines(spark, str(tmp_path / "export"), str(tmp_path))
    assert ("unreadable", 6, Decimal(400)) in collect_sorted_rows(
        summary_df, "status", "row_count", "total_amount"
    )
    quarantined_rows = (
        spark.read.parquet(str(tmp_path / "quarantine.parquet"))
        .orderBy("parent_order_id")
        .collect()
    )
    assert [row.status for row in quarantined_rows] == [
        status for status, _ in cases[1:]
    ]
    assert (
        "n/a" in quarantined_rows[0].raw_record
        and quarantined_rows[0].sku_gmv_price == 100
    )


SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "8k"}


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize(
    ("account", "is_split"),
    [
        ('"a,""b""\\"', True),
        ('"a\nb,c\nd"', False),
        ('"a\rb"', False),
        ('"a"b', False),
        ("a\n \nb", False),
    ],
)
def test_large_csv_is_split_across_partitions_only_if_records_are_preserved(
    spark, tmp_path, ending, account, is_split
):
    # Synthetic account IDs covering CSV parsing edge cases.
    account_ids = [None, '""', " a\t", "#账\U0001f600", "surplus,field"] * 100
    account_ids.insert(250, account)
    records = [
        {**make_order_line("#1", kyid, "2023-06-01 12:00:00"), "note": "x"}
        for kyid in account_ids
    ]
    large_csv = tmp_path / "an export/100% of lines.csv"
    small_csv = tmp_path / "an export/few.csv"
    write_csv_export(large_csv, *records, columns=tuple(records[0]))
    large_csv.write_bytes(
        (large_csv.read_bytes() + b"\ntoo,few\n").replace(b"\n", ending.encode())
    )
    write_csv_export(
        small_csv, {**records[0], "kyid": '"a\nb"'}, columns=tuple(records[0])
    )
    expected = collect_sorted_rows(validate(read_export(spark, str(large_csv.parent))))
    with session_conf(spark, SMALL_PARTITION_CONF):
        actual = (
            validate(read_export(spark, str(large_csv.parent)))
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sort_rows(row[:-1] for row in actual) == expected
    assert (max(Counter(row.task for row in actual).values()) < 100) == is_split


def test_load_fails_on_header_mismatch_in_split_file(spark, tmp_path):
    records = [make_order_line(paid="2023-06-01 12:00:00")] * 200
    export_dir = tmp_path / "export"
    write_csv_export(export_dir / "a.csv", *records)
    write_csv_export(export_dir / "b.csv", *records, columns=sorted(records[0]))
    with session_conf(spark, SMALL_PARTITION_CONF), pytest.raises(
        Exception, match=r"[ab]\.csv"
    ):
        load_order_lines(spark, str(export_dir), str(tmp_path / "loaded"))
    assert not (tmp_path / "loaded").exists()


def test_load_fails_on_missing_column_in_any_file(spark, tmp_path):
    record = make_order_line(paid="2023-06-01 12:00:00")
    export_dir = tmp_path / "export"
    target = tmp_path / "loaded"
    write_csv_export(
        export_dir / "short.csv",
        record,
        columns=[name for name in record if name != "kyid"],
    )
    with pytest.raises(MissingColumnsError, match="kyid"):
        load_order_lines(spark, str(export_dir), str(target))
    for filename in ("a.csv", "z.csv"):
        write_csv_export(export_dir / filename, record, record)
    with pytest.raises(Exception, match="kyid|short.csv"):
        load_order_lines(spark, str(export_dir), str(target))
    assert not target.exists()
