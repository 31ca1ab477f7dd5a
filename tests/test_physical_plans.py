"""Test the physical plan properties that the jobs rely on at scale."""

import re
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from tillworks import DEFAULTS
from tillworks.models import anomalies
from tillworks.operators.sizing import BROADCAST_BYTES_KEY
from tillworks.operators.skew import PARTITION_ROWS_KEY, ROWS_PER_SALT_KEY
from tillworks.plans import city_sales, marketplace, product_sales, video
from tillworks.session import session_conf
from tillworks.sources.warehouse import read_tables


@pytest.fixture
def plan_of(spark, capsys):
    """Capture physical plans with auto-broadcast disabled, since only size-checked lookups are broadcast at scale."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "5000",
    }
    with session_conf(spark, conf):
        yield explain


def get_shuffle_keys(plan):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\),", plan)
    ]


def get_order_line_scans(plan):
    return [
        node
        for node in plan.splitlines()
        if "FileScan" in node and "order_line.parquet" in node
    ]


def test_product_report_scans_once_and_shuffles_only_partial_aggregates(
    spark, sample_warehouse, plan_of
):
    plan = plan_of(product_sales.ytd_sales_by_product_line(spark, sample_warehouse))
    assert get_shuffle_keys(plan) == [["trans_period_ytd", "cn_line"]]
    (scan,) = get_order_line_scans(plan)
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", scan
    ).groups()
    assert "EqualTo(platformid,taobao)" in pushed_filters
    assert "LessThan(payment_confirm_time,2024-02-21T00:00)" in pushed_filters
    assert "GreaterThanOrEqual(payment_confirm_time,2023-01-02T00:00)" in pushed_filters
    assert "parent_order_id" not in read_schema and "load_time" not in read_schema


def test_full_year_report_pushes_date_filters_down_to_scan(
    spark, sample_warehouse, plan_of
):
    (scan,) = get_order_line_scans(
        plan_of(product_sales.fy_sales_total(spark, sample_warehouse))
    )
    assert "GreaterThanOrEqual(payment_confirm_time,2022-01-03T00:00)" in scan
    assert "LessThan(payment_confirm_time,2024-01-01T00:00)" in scan


def test_city_report_shuffles_lines_and_headers_once_each(
    spark, sample_warehouse, plan_of
):
    plan = plan_of(city_sales.fy_sales_by_city_type(spark, sample_warehouse))
    assert sorted(get_shuffle_keys(plan)) == [
        ["parent_order_id"],
        ["parent_order_id"],
        ["trans_period_fy", "city_type"],
    ]


@pytest.mark.parametrize("copies", [1, 3])
def test_daily_series_partition_count_scales_with_input_size(
    spark, sample_warehouse, plan_of, copies
):
    tables = read_tables(spark, sample_warehouse, "order_line", "order_head", "product")
    tables.order_line = reduce(DataFrame.union, [tables.order_line] * copies)
    with session_conf(spark, {ROWS_PER_SALT_KEY: "2000", PARTITION_ROWS_KEY: "100"}):
        plan = plan_of(anomalies.daily_series(tables, DEFAULTS))
    ((num_partitions, shuffle_origin),) = set(
        re.findall(r"hashpartitioning\(parent_order_id#\d+, (\d+)\), (\w+)", plan)
    )
    assert (
        shuffle_origin == "REPARTITION_BY_NUM"
        and 80 < tables.order_line.count() / int(num_partitions) < 120
    )


@pytest.mark.parametrize("channel", [marketplace, video])
def test_member_tables_broadcast_only_lookup_tables(
    spark, sample_warehouse, plan_of, channel
):
    plan = plan_of(
        channel.member_table(
            read_tables(spark, sample_warehouse, *channel.SOURCES), DEFAULTS
        )
    )
    assert not re.search("Cartesian|NestedLoop|EvalPython|SinglePartition", plan)
    broadcast_tables = set(
        re.findall(r"BroadcastExchange.*?FileScan.*?(\w+)\.parquet", plan, re.DOTALL)
    )
    assert broadcast_tables == {
        "product",
        "retail_calendar",
        "sku_list",
        "city_list",
    } & set(channel.SOURCES)


def test_lookups_over_size_limit_are_not_broadcast(spark, sample_warehouse, plan_of):
    with session_conf(spark, {BROADCAST_BYTES_KEY: "100"}):
        assert "Broadcast" not in plan_of(
            product_sales.fy_sales_total(spark, sample_warehouse)
        )


def test_salting_does_not_block_member_table_filter_pushdown(
    spark, sample_warehouse, plan_of
):
    with session_conf(spark, {ROWS_PER_SALT_KEY: "100"}):
        members_df = marketplace.member_table(
            read_tables(spark, sample_warehouse, *marketplace.SOURCES), DEFAULTS
        )
    plan = plan_of(
        members_df.filter("payment_confirm_time >= TIMESTAMP_NTZ '2024-02-01 00:00:00'")
    )
    assert ["kyid", "_salt"] in get_shuffle_keys(plan)
    assert (
        "GreaterThanOrEqual(payment_confirm_time,2024-02-01T00:00)"
        in get_order_line_scans(plan)[0]
    )


@pytest.mark.parametrize("piece_rows", ["100", "50000"])
def test_cohorts_and_ranks_share_one_scan(spark, sample_warehouse, plan_of, piece_rows):
    with session_conf(
        spark, {ROWS_PER_SALT_KEY: piece_rows, "spark.sql.adaptive.enabled": "false"}
    ):
        plan = plan_of(
            marketplace.member_table(
                read_tables(spark, sample_warehouse, *marketplace.SOURCES), DEFAULTS
            )
        )
    assert sum("EqualTo(is_gwp,N)" in scan for scan in get_order_line_scans(plan)) == 1


def test_ytd_city_report_semi_joins_headers_before_shuffle(
    spark, sample_warehouse, plan_of
):
    plan_prefix = plan_of(
        city_sales.ytd_sales_by_city(spark, sample_warehouse)
    ).partition("order_head.parquet")[0]
    assert (
        "LeftSemi"
        in plan_prefix.rpartition("Exchange hashpartitioning(parent_order_id")[2]
    )
