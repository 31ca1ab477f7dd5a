"""Test that sketch-based estimates stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import duckdb
import pytest

from tests.support import connect_duckdb
from tests.warehouses import make_order_line, write_warehouse
from tillworks.analytics import estimates
from tillworks.plans.lines_sql import SALES_LINES, SHOPPER_LINES, with_retail_period


@pytest.fixture(scope="module")
def crowded_warehouse(tmp_path_factory):
    """Build a warehouse with far more shoppers than the sketches can count exactly, plus a few hundred heavy buyers."""
    products = [
        {"sku_id": sku, "cn_line": product_line}
        for sku, product_line in enumerate(["Boats", "Farm", "Town"])
    ]
    warehouse_dir = write_warehouse(
        tmp_path_factory.mktemp("crowded"),
        order_line=[make_order_line()],
        product=products,
    )
    path = f"{warehouse_dir}/order_line.parquet"
    with duckdb.connect() as connection:
        connection.sql(f"CREATE TABLE seed AS FROM '{path}'")
        connection.sql(f"""COPY (
            SELECT seed.* REPLACE (
                n::TEXT AS parent_order_id, n % 3 AS sku_id,
                (hash(n) % 99999 / 100)::DECIMAL(18, 2) AS order_rrp_amount,
                if(n % 20 = 0, 'heavy' || floor(sqrt(n / 20)), (hash(n) % 400000)::TEXT) AS kyid
            ) FROM seed, range(600000) numbers(n)
        ) TO '{path}'""")
    return warehouse_dir


@pytest.fixture(params=["awkward_warehouse", "sample_warehouse", "crowded_warehouse"])
def source(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(source, sql):
    with connect_duckdb(source) as connection:
        return connection.sql(sql).fetchall()


def test_shopper_reach(spark, source, tmp_path):
    sql = f"""SELECT cn_line, trans_year, trans_month, count(DISTINCT kyid)
        FROM {with_retail_period(SHOPPER_LINES, "INNER")} JOIN product USING (sku_id) WHERE cn_line IS NOT NULL
        GROUP BY cn_line, ROLLUP (trans_year, trans_month)"""
    exact_counts = {row[:3]: row[3] for row in query_exact_rows(source, sql)}
    actual = estimates.approx_shopper_reach(
        spark, source, target=str(tmp_path)
    ).collect()
    assert len(actual) == len(exact_counts)
    for row in actual:
        assert row.shoppers == pytest.approx(exact_counts[row[:3]], rel=0.05, abs=2)
    assert set(
        estimates.estimate_reach(spark.read.parquet(str(tmp_path))).collect()
    ) == set(actual)


def test_product_line_overlap(spark, source):
    sql = f"SELECT cn_line, list(DISTINCT kyid) FROM {SHOPPER_LINES} JOIN product USING (sku_id) GROUP BY 1"
    shoppers_by_line = {
        product_line: set(shoppers)
        for product_line, shoppers in query_exact_rows(source, sql)
        if product_line is not None
    }
    actual = sorted(estimates.approx_product_line_overlap(spark, source).collect())
    assert [row[:2] for row in actual] == list(
        combinations(sorted(shoppers_by_line), 2)
    )
    for a, b, union_size, intersection_size in actual:
        tolerance = max(2, 0.03 * len(shoppers_by_line[a] | shoppers_by_line[b]))
        assert (
            abs(union_size - len(shoppers_by_line[a] | shoppers_by_line[b]))
            <= tolerance
        )
        assert (
            abs(intersection_size - len(shoppers_by_line[a] & shoppers_by_line[b]))
            <= tolerance
        )
        assert 0 <= intersection_size <= union_size


def test_order_value_quantiles(spark, source):
    orders_sql = f"""(SELECT ifnull(sum(order_rrp_amount), 0) AS amount, bool_or(is_member = 1) IS TRUE AS member_order,
        min(payment_confirm_date) AS payment_confirm_date FROM {SALES_LINES} GROUP BY parent_order_id)"""
    sql = f"SELECT trans_year, member_order, list(amount ORDER BY amount) FROM {with_retail_period(orders_sql, 'INNER')} GROUP BY ALL"
    amounts_by_group = {row[:2]: row[2] for row in query_exact_rows(source, sql)}
    actual = estimates.approx_order_value_quantiles(spark, source).collect()
    assert len(actual) == len(amounts_by_group)
    for row in actual:
        amounts = amounts_by_group[row[:2]]
        assert row.order_count == len(amounts)
        for column, quantile in estimates.QUANTILES.items():
            assert row[column] in amounts
            assert (
                bisect_left(amounts, row[column])
                <= (quantile + 0.002) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, row[column])
                >= (quantile - 0.002) * len(amounts) - 1
            )


def test_heavy_buyers(spark, source, monkeypatch):
    monkeypatch.setattr(estimates, "MERGE_FAN_IN", 1)
    sql = "SELECT kyid, count(*) FROM order_line WHERE platformid = 'taobao' AND kyid IS NOT NULL GROUP BY 1"
    exact_counts = dict(query_exact_rows(source, sql))
    exact_total = sum(exact_counts.values())
    actual = estimates.approx_heavy_buyers(spark, source).collect()
    assert (
        {row.kyid for row in actual}
        >= {
            kyid
            for kyid, count in exact_counts.items()
            if count >= exact_total / 10_000
        }
        != set()
    )
    for kyid, estimate, total_lines in actual:
        assert total_lines == exact_total and exact_counts[kyid] >= exact_total / 20_000
        assert 0 <= estimate - exact_counts[kyid] <= exact_total / 20_000


def test_empty_input_returns_no_estimates(spark, warehouse):
    assert estimates.approx_heavy_buyers(spark, warehouse()).collect() == []
    assert estimates.approx_product_line_overlap(spark, warehouse()).collect() == []
