"""Test that the models beat baselines on held-out data, avoid data leakage, and handle edge cases."""

import random
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
)
from tests.warehouses import make_order_header, make_order_line
from tillworks import DEFAULTS
from tillworks.analytics.member_value_sql import RFM_METRICS_SQL
from tillworks.models import (
    anomalies,
    demand,
    next_year,
    recommendations,
    segments,
    shopper_traits,
)
from tillworks.operators.skew import PARTITION_ROWS_KEY, ROWS_PER_SALT_KEY, HotKeys
from tillworks.plans.lines_sql import (
    HISTORY_LINES,
    MEMBER_LINES,
    SALES_LINES,
    SHOPPER_LINES,
    with_retail_period,
    sum_money,
    sum_count,
)
from tillworks.plans.members_sql import IS_SCALPER
from tillworks.session import session_conf
from tillworks.sources.schemas import SCHEMAS
from tillworks.sources.warehouse import read_tables


@pytest.fixture(scope="module")
def large_warehouse(sample_data):
    return str(sample_data / "sf0.1")


@pytest.fixture
def altered(tmp_path):
    """Return a function that copies a warehouse, replacing one table with a SQL query result."""

    def copy_warehouse(source, table, sql):
        with connect_duckdb(source) as connection:
            for name in SCHEMAS:
                query = sql if name == table else f"FROM {name}"
                connection.sql(f"COPY ({query}) TO '{tmp_path}/{name}.parquet'")
        return str(tmp_path)

    return copy_warehouse


def query_pandas_df(source, sql):
    with connect_duckdb(source) as connection:
        return connection.sql(sql).df()


def auc(labels, scores):
    ranks, is_positive = scores.rank(), labels == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def rank_correlation(left, right):
    return left.astype(float).rank().corr(right.astype(float).rank())


EXPECTED_COLUMNS_SQL = {
    next_year.member_return_model: f"""
        SELECT kyid, bool_or(trans_year = 2023)::INT AS returned
        FROM {with_retail_period(HISTORY_LINES)} GROUP BY 1 HAVING bool_or(trans_year = 2022)""",
    next_year.member_value_forecast: f"""
        SELECT kyid, {sum_money(where="trans_year = 2022")} AS sales_2022, {sum_money(where="trans_year = 2023")} AS sales_2023
        FROM {with_retail_period(MEMBER_LINES)} GROUP BY 1 HAVING bool_or(trans_year = 2022)""",
    shopper_traits.scalper_detection_model: f"SELECT DISTINCT kyid, {IS_SCALPER}::INT AS listed FROM {SHOPPER_LINES}",
    shopper_traits.has_kid_model: f"""
        SELECT id AS member_id,
               CASE WHEN has_kid = 1 THEN 1
                    WHEN id IN (SELECT member_detail_id::TEXT FROM birthday_history WHERE person_type = 2) THEN 1
                    WHEN has_kid = 0 THEN 0 END AS known_kid
        FROM crm_member SEMI JOIN {MEMBER_LINES} ON id = member_detail_id::TEXT""",
    segments.member_segments: RFM_METRICS_SQL,
    demand.weekly_demand_forecast: f"""
        SELECT sku_id, DATE '2024-01-01' + 7 * ahead::INT AS week_start,
               {sum_count("piece_cnt", "payment_confirm_date - DATE '2024-01-01' - 7 * ahead BETWEEN 0 AND 6")}
                   AS actual_pieces
        FROM {SALES_LINES}, range(7) coming(ahead) WHERE sku_id IS NOT NULL
        GROUP BY 1, 2 HAVING min(payment_confirm_date) < DATE '2024-01-01'""",
}
UPPER_BOUNDS = {"score": 1, "segment": 4}


@pytest.mark.parametrize("job", EXPECTED_COLUMNS_SQL, ids=lambda job: job.__name__)
def test_models_return_expected_rows_with_valid_predictions(
    spark, awkward_warehouse, job
):
    result_df = job(spark, awkward_warehouse)
    *observed_cols, prediction_col = result_df.columns
    assert assert_matches_sql(
        result_df.select(observed_cols), EXPECTED_COLUMNS_SQL[job], awkward_warehouse
    )
    assert all(
        0 <= value <= UPPER_BOUNDS.get(prediction_col, 1e12)
        for (value,) in collect_sorted_rows(result_df, prediction_col)
    )


@pytest.mark.parametrize(
    "job",
    [
        *EXPECTED_COLUMNS_SQL,
        recommendations.sku_recommendations,
        anomalies.sales_anomaly_alerts,
    ],
    ids=lambda job: job.__name__,
)
def test_models_handle_single_order_line(spark, warehouse, job):
    order_line = make_order_line(
        paid="2022-06-01", member_detail_id=1, piece_cnt=None, order_rrp_amount=None
    )
    rows = job(
        spark, warehouse(order_line=[order_line], crm_member=[{"id": "1"}])
    ).collect()
    assert bool(rows) == (job in EXPECTED_COLUMNS_SQL)
    assert all(np.isfinite(row[-1]) for row in rows)


def test_return_model_beats_recency_baseline_and_versions_each_save(
    spark, large_warehouse, tmp_path
):
    scores_pdf = next_year.member_return_model(
        spark, large_warehouse, target=str(tmp_path)
    ).toPandas()
    sql = f"""SELECT kyid, max(payment_confirm_time) AS latest
        FROM {with_retail_period(HISTORY_LINES)} WHERE trans_year = 2022 GROUP BY 1"""
    scores_pdf = scores_pdf.merge(query_pandas_df(large_warehouse, sql))
    assert auc(scores_pdf.returned, scores_pdf.score) > auc(
        scores_pdf.returned, scores_pdf.latest
    )
    next_year.save_model(
        spark, next_year.load_model(spark, str(tmp_path)), str(tmp_path)
    )
    assert sorted(version.name for version in tmp_path.iterdir()) == [
        "version-000001",
        "version-000002",
    ]


def test_value_forecast_beats_prior_year_spend_baseline(spark, large_warehouse):
    forecast_pdf = next_year.member_value_forecast(spark, large_warehouse).toPandas()
    assert rank_correlation(
        forecast_pdf.predicted_sales, forecast_pdf.sales_2023
    ) > rank_correlation(forecast_pdf.sales_2022, forecast_pdf.sales_2023)
    retail_pdf = forecast_pdf[forecast_pdf.sales_2022 < forecast_pdf.sales_2022.max()]
    assert retail_pdf.predicted_sales.sum() == pytest.approx(
        float(retail_pdf.sales_2023.sum()), rel=0.35
    )


@pytest.mark.parametrize(
    "job, first_unseen_day",
    [
        (next_year.member_return_model, "2023-01-02"),
        (next_year.member_value_forecast, "2023-01-02"),
        (demand.weekly_demand_forecast, "2024-01-01"),
        (recommendations.sku_recommendations, "2024-01-01"),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, awkward_warehouse, altered, job, first_unseen_day
):
    def get_predictions(source):
        return [
            value
            for _, value in sorted(
                (row[0], row[-1]) for row in job(spark, source).collect()
            )
        ]

    history_sql = f"FROM order_line WHERE payment_confirm_time < '{first_unseen_day}'"
    assert get_predictions(awkward_warehouse) == pytest.approx(
        get_predictions(altered(awkward_warehouse, "order_line", history_sql))
    )


def test_scalper_model_beats_line_count_baseline(spark, large_warehouse):
    scores_pdf = shopper_traits.scalper_detection_model(
        spark, large_warehouse
    ).toPandas()
    scores_pdf = scores_pdf.merge(
        query_pandas_df(
            large_warehouse,
            f"SELECT kyid, count(*) AS lines FROM {SHOPPER_LINES} GROUP BY 1",
        )
    )
    assert auc(scores_pdf.listed, scores_pdf.score) > auc(
        scores_pdf.listed, scores_pdf.lines
    )


def test_has_kid_model_beats_child_product_share_baseline(spark, large_warehouse):
    sql = f"""SELECT member_detail_id::TEXT AS member_id,
        avg(((sku_id::TEXT IN (SELECT sku_id FROM sku_list WHERE list_name = 'adult')) IS NOT TRUE)::INT) AS share
        FROM {MEMBER_LINES} GROUP BY 1"""
    scores_pdf = (
        shopper_traits.has_kid_model(spark, large_warehouse)
        .dropna()
        .toPandas()
        .merge(query_pandas_df(large_warehouse, sql))
    )
    assert auc(scores_pdf.known_kid, scores_pdf.score) > auc(
        scores_pdf.known_kid, scores_pdf.share
    )


def test_member_label_does_not_leak_into_own_score(spark, awkward_warehouse, altered):
    before = {
        row.member_id: row
        for row in shopper_traits.has_kid_model(spark, awkward_warehouse).collect()
    }
    member_id = min(
        member_id for member_id, row in before.items() if row.known_kid == 0
    )
    sql = f"SELECT * REPLACE (if(id = '{member_id}', 1, has_kid) AS has_kid) FROM crm_member"
    rescored_df = shopper_traits.has_kid_model(
        spark, altered(awkward_warehouse, "crm_member", sql)
    )
    after = {row.member_id: row for row in rescored_df.collect()}
    assert after[member_id].known_kid == 1 and after[member_id].score == pytest.approx(
        before[member_id].score
    )
    assert any(
        after[other_id].score != pytest.approx(before[other_id].score)
        for other_id in before
    )


def test_smallest_of_thirty_product_lines_affects_score(spark, warehouse):
    products = [
        {"sku_id": sku, "cn_line": f"Line {sku % 28 if sku < 56 else sku}"}
        for sku in range(58)
    ]
    lines = [
        make_order_line(member_detail_id=member_id, sku_id=56 + member_id % 2)
        for member_id in range(200)
    ]
    members = [
        {"id": str(member_id), "has_kid": member_id % 2} for member_id in range(200)
    ]
    scores_df = shopper_traits.has_kid_model(
        spark, warehouse(order_line=lines, crm_member=members, product=products)
    )
    assert all(abs(row.score - row.known_kid) < 0.3 for row in scores_df.collect())


def test_members_are_assigned_to_nearest_centroid(spark, sample_warehouse):
    segments_pdf = segments.member_segments(spark, sample_warehouse).toPandas()
    log_spend = np.log1p(segments_pdf.total_sales.astype(float).clip(lower=0))
    features = np.column_stack(
        [segments_pdf.recency_days, np.log(segments_pdf.order_count), log_spend]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = pd.DataFrame(features).groupby(segments_pdf.segment).mean().to_numpy()
    assert len(centroids) == 5 and list(centroids[:, 2]) == sorted(centroids[:, 2])
    nearest_centroid = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_centroid == segments_pdf.segment).mean() >= 0.98


def get_skus_per_member(source, predicate):
    sql = f"SELECT kyid, list(DISTINCT sku_id) FROM {MEMBER_LINES} WHERE sku_id IS NOT NULL AND {predicate} GROUP BY 1"
    return {
        kyid: set(skus)
        for kyid, skus in query_pandas_df(source, sql).itertuples(index=False)
    }


def test_recommendations_are_independent_of_block_size(spark, sample_warehouse):
    single_block_df, multi_block_df = (
        recommendations.sku_recommendations(spark, sample_warehouse, block_size=size)
        for size in (10**6, 300)
    )
    assert collect_sorted_rows(
        single_block_df, "kyid", "rec_rank", "sku_id"
    ) == collect_sorted_rows(multi_block_df, "kyid", "rec_rank", "sku_id")


def test_recommendations_return_ranked_top_k_unpurchased_skus(spark, awkward_warehouse):
    purchased_skus = get_skus_per_member(
        awkward_warehouse, "payment_confirm_date < '2024-01-01'"
    )
    all_skus = set().union(*purchased_skus.values())
    recs_pdf = (
        recommendations.sku_recommendations(spark, awkward_warehouse, block_size=6)
        .orderBy("rec_rank")
        .toPandas()
    )
    assert set(recs_pdf.kyid) <= set(purchased_skus)
    for kyid, skus in purchased_skus.items():
        member_recs_pdf = recs_pdf[recs_pdf.kyid == kyid]
        assert list(member_recs_pdf.rec_rank) == list(
            range(1, min(10, len(all_skus - skus)) + 1)
        )
        assert (
            member_recs_pdf.sku_id.is_unique
            and set(member_recs_pdf.sku_id) <= all_skus - skus
        )
        assert (
            member_recs_pdf.score.is_monotonic_decreasing
            and np.isfinite(member_recs_pdf.score).all()
        )


def test_recommendations_beat_best_seller_baseline(spark, large_warehouse):
    train_skus = get_skus_per_member(
        large_warehouse, "payment_confirm_date < '2024-01-01'"
    )
    holdout_skus = get_skus_per_member(
        large_warehouse, "payment_confirm_date >= '2024-01-01'"
    )
    best_sellers = [
        sku
        for sku, _ in Counter(
            sku for skus in train_skus.values() for sku in skus
        ).most_common()
    ]
    recommended_skus = (
        recommendations.sku_recommendations(spark, large_warehouse)
        .toPandas()
        .groupby("kyid")
        .sku_id.agg(set)
    )
    returning_members = train_skus.keys() & holdout_skus.keys()
    hits = sum(
        bool(holdout_skus[kyid] & recommended_skus[kyid]) for kyid in returning_members
    )
    baseline_skus = {
        kyid: set(
            islice((sku for sku in best_sellers if sku not in train_skus[kyid]), 10)
        )
        for kyid in returning_members
    }
    assert hits > 1.5 * sum(
        bool(holdout_skus[kyid] & baseline_skus[kyid]) for kyid in returning_members
    )


def test_demand_forecast_beats_trailing_average_baseline(spark, large_warehouse):
    sql = f"""SELECT sku_id, sum(piece_cnt) / 8 AS recent FROM {SALES_LINES}
        WHERE payment_confirm_date BETWEEN '2023-11-06' AND '2023-12-31' AND sku_id IS NOT NULL GROUP BY 1"""
    forecast_pdf = (
        demand.weekly_demand_forecast(spark, large_warehouse)
        .toPandas()
        .merge(query_pandas_df(large_warehouse, sql), "left")
    )
    total_abs_error = (
        (forecast_pdf.forecast_pieces - forecast_pdf.actual_pieces).abs().sum()
    )
    assert (
        total_abs_error
        < (forecast_pdf.recent.fillna(0) - forecast_pdf.actual_pieces).abs().sum()
    )
    assert forecast_pdf.forecast_pieces.sum() == pytest.approx(
        forecast_pdf.actual_pieces.sum(), rel=0.1
    )


def test_recovers_elasticity_and_skips_skus_with_one_percent_price_range(
    spark, warehouse
):
    def make_weekly_lines(sku, *price_quantity_pairs):
        return [
            make_order_line(
                paid=str(date(2023, 1, 2) + timedelta(weeks=week)),
                sku_id=sku,
                sku_gmv_price=price,
                piece_cnt=quantity,
            )
            for week, (price, quantity) in enumerate(price_quantity_pairs * 4)
        ]

    lines = (
        make_weekly_lines(1, (100, 16), (200, 4))
        + make_weekly_lines(2, (70, 3), ("70.70", 7))
        + make_weekly_lines(3, (100, 2), (200, 2))
    )
    (fit,) = demand.sku_price_elasticity(spark, warehouse(order_line=lines)).collect()
    assert fit[:2] == (1, 8) and fit[2:] == pytest.approx((-2, np.log(160_000)))


def test_alerts_flag_anomalies_but_not_trend_seasonality_or_launches(spark, warehouse):
    """Inject three anomalies into synthetic sales with a growth trend, an annual festival and a product launch."""
    rng = random.Random(5)
    product_lines = ["Boats", "Farm", "Town", "Space"]
    cities = ["Aston", "Brook", "Cray", "Dale"]
    spike_date = date(2023, 5, 10)
    outage_date = date(2023, 7, 20)
    duplicate_date = date(2023, 4, 5)
    launch_date = date(2022, 10, 1)
    lines, headers = [], []
    for offset in range(520):
        day = date(2022, 3, 20) + timedelta(days=offset)
        mean_orders = (50 + offset / 15) * (4 if (day.month, day.day) == (6, 18) else 1)
        skus = [
            rng.randrange(4)
            for _ in range(round(rng.gauss(mean_orders, mean_orders**0.5)))
        ]
        skus += [0] * 60 * (day == spike_date) + [5] * 80 * (
            0 <= (day - launch_date).days < 3
        )
        for index, sku in enumerate(skus):
            order_id = f"{offset}-{index}"
            city = rng.choice(cities)
            if (day, city) != (outage_date, "Dale"):
                lines += [make_order_line(order_id, paid=str(day), sku_id=sku)] * (
                    2 if day == duplicate_date else 1
                )
                headers.append(make_order_header(order_id, city))
    products = [
        {"sku_id": sku, "cn_line": name} for sku, name in enumerate(product_lines)
    ]
    products.append({"sku_id": 5, "cn_line": "Farm", "cn_tm_launch_date": launch_date})
    source = warehouse(order_line=lines, order_head=headers, product=products)
    alerts_df = anomalies.sales_anomaly_alerts(
        spark, source, replace(DEFAULTS, cutoff=day + timedelta(days=1))
    )
    alerts = set(
        collect_sorted_rows(alerts_df, "payment_confirm_date", "name", "direction")
    )
    assert alerts >= {
        (spike_date, "Boats", "spike"),
        (outage_date, "Dale", "drop"),
        (duplicate_date, "Town", "spike"),
    }
    assert {day for day, _, _ in alerts} == {spike_date, outage_date, duplicate_date}


def test_alerts_flag_missing_days_in_noisy_sales_up_to_cutoff(
    spark, large_warehouse, altered
):
    filtered_sql = "FROM order_line WHERE payment_confirm_time::DATE NOT IN ('2023-09-13', '2024-02-20')"
    alerts = anomalies.sales_anomaly_alerts(
        spark, altered(large_warehouse, "order_line", filtered_sql)
    ).collect()
    drop_dates = {
        row.payment_confirm_date
        for row in alerts
        if (row.dimension, row.direction) == ("shop", "drop")
    }
    assert drop_dates == {date(2023, 9, 13), date(2024, 2, 20)}
    assert len(alerts) < 100


def test_alerts_flag_duplicate_loads_missing_product_line_and_small_city_spike(
    spark, large_warehouse, altered
):
    def fetch_first_row(sql):
        return query_pandas_df(large_warehouse, sql).iloc[0]

    (top_product_line,) = fetch_first_row(
        f"SELECT cn_line FROM {SALES_LINES} JOIN product USING (sku_id) GROUP BY 1 ORDER BY count(*) DESC"
    )
    small_city, order_id, day = fetch_first_row(
        f"""SELECT city, arg_max(parent_order_id, payment_confirm_date), max(payment_confirm_date)::TEXT AS latest
        FROM {SALES_LINES} JOIN (SELECT DISTINCT parent_order_id, city FROM order_head) USING (parent_order_id)
        GROUP BY 1 HAVING count(DISTINCT parent_order_id) BETWEEN 10 AND 30 ORDER BY 1"""
    )
    corrupted_lines_sql = f"""
        FROM order_line WHERE (payment_confirm_time::DATE = '2023-08-16'
            AND sku_id IN (SELECT sku_id FROM product WHERE cn_line = '{top_product_line}')) IS NOT TRUE
        UNION ALL FROM order_line WHERE payment_confirm_time::DATE IN ('2023-09-13', '2023-04-12')
        UNION ALL FROM order_line WHERE payment_confirm_time::DATE = '2023-04-12'
        UNION ALL SELECT * REPLACE (-1 AS sku_id, 500000 AS order_rrp_amount)
        FROM order_line WHERE parent_order_id = '{order_id}'"""
    alerts = anomalies.sales_anomaly_alerts(
        spark, altered(large_warehouse, "order_line", corrupted_lines_sql)
    ).collect()
    assert {
        (str(row.payment_confirm_date), row.name, row.direction) for row in alerts
    } >= {
        ("2023-09-13", "all", "spike"),
        ("2023-04-12", "all", "spike"),
        ("2023-08-16", top_product_line, "drop"),
        (day, small_city, "spike"),
    }


@pytest.mark.parametrize(
    ("big_lines", "big_headers"), [(1, 1), (90, 1), (1, 90), (90, 90)]
)
def test_skew_handling_does_not_change_daily_series(
    spark, warehouse, big_lines, big_headers
):
    order_ids = [str(index) for index in range(60)] * 2
    lines = [
        make_order_line(order_id, sku_id=index % 7)
        for index, order_id in enumerate(order_ids + ["big"] * big_lines)
    ]
    headers = [
        make_order_header(order_id, f"City {index % 7}")
        for index, order_id in enumerate(order_ids + ["big"] * big_headers)
    ]
    source = warehouse(
        order_line=lines, order_head=headers, product=[{"sku_id": 1, "cn_line": "Farm"}]
    )
    tables = read_tables(spark, source, "order_line", "order_head", "product")
    expected = anomalies.daily_series(tables, DEFAULTS).collect()
    conf = {
        ROWS_PER_SALT_KEY: "4",
        PARTITION_ROWS_KEY: "10",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_conf(spark, conf):
        has_hot_keys = [
            bool(HotKeys.find(df, "parent_order_id").pieces)
            for df in (tables.order_line, tables.order_head)
        ]
        assert has_hot_keys == [big_lines > 1, big_headers > 1]
        assert_same_rows(anomalies.daily_series(tables, DEFAULTS).collect(), expected)


def test_anomaly_detection_covers_all_sales_in_every_dimension(spark, sample_warehouse):
    scores_df = anomalies.sales_anomaly_alerts(spark, sample_warehouse, threshold=0.0)
    sales_by_dimension = dict(scores_df.groupBy("dimension").sum("sales").collect())
    with connect_duckdb(sample_warehouse) as connection:
        cities_sql = "(SELECT DISTINCT parent_order_id, city FROM order_head WHERE payment_confirm_time < '2024-02-21')"
        total_sales, total_city_sales = (
            connection.sql(
                f"SELECT sum(order_rrp_amount) FROM {SALES_LINES} {join_clause}"
            ).fetchall()[0][0]
            for join_clause in ("", f"LEFT JOIN {cities_sql} USING (parent_order_id)")
        )
    assert sales_by_dimension == {
        "shop": total_sales,
        "product_line": total_sales,
        "city": total_city_sales,
    }
