"""Tests for the streaming jobs covering restarts, batch replays and late-arriving data."""

import os
import time
from datetime import date, datetime
from itertools import count

import pytest

from tests.support import collect_sorted_rows
from tests.warehouses import (
    make_order_header,
    make_order_line,
    write_table,
    write_warehouse,
)
from tillworks.plans import product_sales
from tillworks.session import session_conf
from tillworks.sources.incremental import DAYS_PER_PARTITION
from tillworks.sources.warehouse import read_table, read_tables
from tillworks.streaming import (
    city_join,
    dedupe,
    line_labels,
    live_sales,
    member_totals,
    order_bursts,
    video_payments,
)
from tillworks.streaming.home import StreamWorkspace


@pytest.fixture
def home(spark, tmp_path):
    with session_conf(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "America/New_York",
        },
    ):
        yield StreamWorkspace(spark, str(tmp_path))


@pytest.fixture
def deliver(home, tmp_path):
    """Return a helper that writes rows to the landing zone and runs the job from its checkpoint to completion.

    With `crash`, it simulates a failure after the last batch is written but before it is committed.
    """
    file_ids = count()

    def run(writer, crash=False, **rows_by_feed):
        for feed, rows in rows_by_feed.items():
            write_table(
                tmp_path / f"landing/{feed}/{next(file_ids)}.parquet", feed, rows
            )
        assert home.start(writer.trigger(availableNow=True)).awaitTermination(300)
        if crash:
            last_batch_id = max(
                int(commit.name)
                for commit in (tmp_path / "checkpoint/commits").glob("[0-9]*")
            )
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (tmp_path / "checkpoint/commits" / name).unlink(missing_ok=True)

    return run


def test_late_line_is_counted_once_on_its_payment_date(spark, warehouse, home, deliver):
    product = read_table(
        spark, warehouse(product=[{"sku_id": 1, "cn_line": "Boats"}]), "product"
    )
    writer = live_sales.writer(home, product)
    deliver(
        writer,
        order_line=[
            make_order_line(paid="2021-01-05"),
            make_order_line(paid="2025-01-05", sku_id=2),
        ],
        crash=True,
    )
    deliver(writer, order_line=[make_order_line(paid="2021-01-05", piece_cnt=None)])
    assert collect_sorted_rows(live_sales.table(home).read()) == [
        (date(2021, 1, 5), "Boats", 2, 1, 200),
        (date(2025, 1, 5), None, 1, 1, 100),
    ]


def test_labelled_lines_are_appended_exactly_once(spark, warehouse, home, deliver):
    lookups = read_tables(
        spark,
        warehouse(sku_list=[{"sku_id": "1", "list_name": "adult"}]),
        *product_sales.SOURCES,
    )
    writer = line_labels.writer(home, lookups)
    deliver(writer, order_line=[make_order_line("1")], crash=True)
    deliver(writer, order_line=[make_order_line("2", sku_id=2)])
    assert collect_sorted_rows(
        spark.read.parquet(home.table), "parent_order_id", "adult_sku_flag"
    ) == [("1", "y"), ("2", "n")]


def test_file_with_old_modification_time_is_ingested(spark, home, tmp_path):
    query = home.start(dedupe.writer(home))
    try:
        for order_id, mtime in (("1", time.time()), ("2", 0)):
            write_table(tmp_path / order_id, "order_line", [make_order_line(order_id)])
            os.utime(tmp_path / order_id, (mtime, mtime))
            (tmp_path / order_id).rename(
                tmp_path / f"landing/order_line/{order_id}.parquet"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(home.table).count() == 2


def test_dedupe_keeps_first_occurrence_across_batches(spark, home, deliver):
    writer = dedupe.writer(home)
    deliver(
        writer,
        order_line=[
            make_order_line(kyid=None),
            make_order_line(kyid=None),
            make_order_line(kyid="a"),
        ],
    )
    deliver(
        writer,
        order_line=[
            make_order_line(kyid=None, load_time="2031-01-01"),
            make_order_line(kyid="A"),
        ],
        crash=True,
    )
    deliver(
        writer,
        order_line=[
            make_order_line(kyid=None),
            make_order_line(kyid="A"),
            make_order_line(kyid=""),
        ],
    )
    assert collect_sorted_rows(spark.read.parquet(home.table), "batch", "kyid") == [
        (0, "a"),
        (0, None),
        (1, "A"),
        (2, ""),
    ]


def test_member_totals_handle_order_split_across_batches_and_late_first_order(
    home, deliver
):
    writer = member_totals.writer(home)
    deliver(writer, order_line=[make_order_line("5", paid="2023-05-01")], crash=True)
    deliver(
        writer,
        order_line=[
            make_order_line("5", paid="2023-05-02"),
            make_order_line("9", paid="2020-01-01"),
            make_order_line("10", paid="2020-01-01"),
        ],
    )
    totals = collect_sorted_rows(member_totals.table(home).read())
    assert totals == [("a", datetime(2020, 1, 1), datetime(2023, 5, 2), "10", 3, 400)]


def test_late_line_merges_two_bursts(home, deliver):
    def make_orders(*minutes):
        return [
            make_order_line(str(minute), paid=f"2023-06-01 12:{minute:02}")
            for minute in minutes
        ]

    writer = order_bursts.writer(home)
    deliver(
        writer,
        order_line=[
            *make_orders(0, 1, 2, 22, 23, 24),
            *[make_order_line("x", "b")] * 3,
        ],
        crash=True,
    )
    assert collect_sorted_rows(
        order_bursts.read_bursts(home), "kyid", "order_count"
    ) == [("a", 3), ("a", 3)]
    deliver(writer, order_line=make_orders(12))
    bursts = collect_sorted_rows(order_bursts.read_bursts(home))
    assert bursts == [
        ("a", datetime(2023, 6, 1, 12), datetime(2023, 6, 1, 12, 24), 7, 7)
    ]


def corrupt_day_partition(root_dir, day):
    """Corrupt the files in the partition containing `day` so reads fail, and return their original contents."""
    files = list(
        root_dir.rglob(
            f"days={(day - date(1970, 1, 1)).days // DAYS_PER_PARTITION}/*.parquet"
        )
    )
    original_contents = {file: file.read_bytes() for file in files}
    for file in files:
        file.write_bytes(b"x" * len(original_contents[file]))
    assert files
    return original_contents


def test_dedupe_drops_redelivered_lines_without_scanning_other_partitions(
    spark, home, deliver, tmp_path
):
    writer = dedupe.writer(home)
    deliver(
        writer,
        order_line=[
            make_order_line(paid="2021-01-05"),
            make_order_line(),
            make_order_line(paid=None),
        ],
    )
    corrupt_day_partition(tmp_path, date(2021, 1, 5))
    deliver(
        writer,
        order_line=[
            make_order_line(load_time="2031-01-01"),
            make_order_line(paid=None),
            make_order_line(paid="2023-06-01 12:00:00.000001"),
        ],
    )
    assert collect_sorted_rows(spark.read.parquet(home.table), "batch") == [
        (0,),
        (0,),
        (0,),
        (1,),
    ]


def test_burst_spanning_midnight_is_extended_without_scanning_other_partitions(
    home, deliver, tmp_path
):
    payment_times = ["2021-01-05 10:00"] * 3 + [
        "2023-06-01 23:55",
        "2023-06-02 00:05",
        "2023-06-02 00:15",
        "2023-06-02 09:00",
    ]
    writer = order_bursts.writer(home)
    deliver(
        writer,
        order_line=[
            make_order_line(str(order_id), paid=paid)
            for order_id, paid in enumerate(payment_times)
        ],
    )
    original_contents = corrupt_day_partition(tmp_path, date(2021, 1, 5))
    deliver(
        writer,
        order_line=[
            make_order_line("3", paid="2023-06-02 00:25"),
            make_order_line("9", paid="2023-06-02 00:26"),
        ],
        crash=True,
    )
    deliver(writer)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert collect_sorted_rows(order_bursts.read_bursts(home)) == [
        ("a", datetime(2021, 1, 5, 10), datetime(2021, 1, 5, 10), 3, 3),
        ("a", datetime(2023, 6, 1, 23, 55), datetime(2023, 6, 2, 0, 26), 4, 5),
    ]


def test_earliest_video_payment_is_kept_when_it_arrives_last(home, deliver):
    def make_payment(order_id, day):
        return make_order_line(order_id, paid=f"2023-06-{day:02}", platformid="douyin")

    writer = video_payments.writer(home)
    deliver(writer, order_line=[make_payment("1", 9), make_payment("2", 9)], crash=True)
    deliver(writer, order_line_b2b=[make_payment("1", 2), make_payment("3", 2)])
    assert collect_sorted_rows(video_payments.table(home).read()) == [
        ("1", datetime(2023, 6, 2), "both"),
        ("2", datetime(2023, 6, 9), "main"),
        ("3", datetime(2023, 6, 2), "b2b"),
    ]


def test_lines_without_header_within_72_hours_are_emitted_unmatched(home, deliver):
    """The join window spans a DST change in the session time zone, which must not affect shop-local time."""

    def collect_joined_rows():
        return collect_sorted_rows(
            home.read_table(city_join.SCHEMA), "parent_order_id", "delivery_city"
        )

    writer = city_join.build_stream_writer(home)
    lines = [make_order_line(order_id, paid="2023-03-11") for order_id in "0123"]
    deliver(
        writer,
        order_line=lines,
        order_head=[make_order_header("1", "Early", "2023-03-08")],
        crash=True,
    )
    deliver(
        writer,
        order_head=[
            make_order_header("2", "In time", "2023-03-14"),
            make_order_header("3", "Late", "2023-03-14 00:00:00.000001"),
        ],
    )
    assert collect_joined_rows() == [("1", "Early"), ("2", "In time")]
    city_join.mark_input_complete(home, datetime(2023, 3, 15))
    deliver(writer)
    assert collect_joined_rows() == [
        ("0", None),
        ("1", "Early"),
        ("2", "In time"),
        ("3", None),
    ]


def test_live_job_joins_lines_buffered_by_backfill(spark, warehouse, home, deliver):
    source = warehouse(order_line=[make_order_line()])
    assert city_join.stream_line_city_join(
        spark, source, target=home.folder.path, stay_open=True
    ).isEmpty()
    deliver(
        city_join.build_stream_writer(home),
        order_head=[make_order_header(loaded="2023-06-02")],
    )
    assert collect_sorted_rows(home.read_table(city_join.SCHEMA), "delivery_city") == [
        ("Aston",)
    ]


def test_backfill_behind_watermark_raises_instead_of_dropping_lines(
    spark, warehouse, home, deliver
):
    city_join.mark_input_complete(home, datetime(2024, 1, 1))
    deliver(city_join.build_stream_writer(home))
    with pytest.raises(RuntimeError, match="out of load-time order"):
        city_join.stream_line_city_join(
            spark, warehouse(order_line=[make_order_line()]), target=home.folder.path
        )


def test_backfill_runs_in_multiple_batches_and_is_idempotent(spark, warehouse, home):
    source = warehouse(
        order_line=[
            make_order_line(str(day), paid=f"2023-06-{day:02}") for day in range(1, 13)
        ]
    )
    for _ in range(2):
        assert dedupe.stream_line_dedupe(spark, source, home.folder.path).count() == 12
    batch_ids = [
        batch_id
        for _, batch_id in collect_sorted_rows(
            spark.read.parquet(home.table), "payment_confirm_time", "batch"
        )
    ]
    assert batch_ids == sorted(batch_ids) and set(batch_ids) == {0, 1, 2}


def test_live_job_stores_rows_behind_watermark_as_late_rows(home, deliver):
    writer = city_join.build_stream_writer(home)
    deliver(
        writer,
        order_line=[make_order_line("1", paid="2023-06-10")],
        order_head=[make_order_header("1", loaded="2023-06-10")],
    )
    out_of_order_lines = [
        make_order_line("2", paid="2023-06-08"),
        make_order_line("3", paid="2023-06-09"),
        make_order_line("4", paid="2023-06-09 00:00:00.000001"),
    ]
    deliver(
        writer,
        order_line=out_of_order_lines,
        order_head=[make_order_header("5", loaded="2023-06-01")],
        crash=True,
    )
    city_join.mark_input_complete(home, datetime(2023, 7, 1))
    deliver(writer)
    assert collect_sorted_rows(
        city_join.read_late_rows(home), "parent_order_id", "delivery_city"
    ) == [("2", None), ("3", None), ("5", "Aston")]
    assert collect_sorted_rows(
        home.read_table(city_join.SCHEMA), "parent_order_id"
    ) == [("1",), ("4",)]


def test_backfill_rerun_picks_up_new_source_rows(spark, tmp_path_factory, home):
    source = tmp_path_factory.mktemp("growing source")
    for num_copies in (1, 2, 2):
        write_warehouse(source, order_line=[make_order_line()] * num_copies)
        daily_sales = live_sales.stream_daily_sales(
            spark, str(source), target=home.folder.path
        )
        assert collect_sorted_rows(daily_sales, "total_sales") == [(100 * num_copies,)]
