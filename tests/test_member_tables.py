"""Test the member tables using handcrafted rows and manually calculated expected results."""

from dataclasses import replace
from datetime import date, datetime

from tests.support import collect_sorted_rows
from tests.warehouses import make_video_order_line, make_order_header, make_order_line
from tillworks import DEFAULTS
from tillworks.plans import marketplace, video
from tillworks.plans.marketplace import marketplace_member_table_build
from tillworks.plans.members import members_with_kid
from tillworks.plans.video import video_member_table_build, video_order_rank


def make_binding(kyid, bind_time):
    return {
        "platform_id_value": kyid,
        "platform_id_type": "kyid",
        "platformid": "taobao",
        "first_bind_time": bind_time,
    }


def make_focus_window(start_date, end_date):
    return {
        "sku_id": "1",
        "list_name": "focus",
        "start_date": start_date,
        "end_date": end_date,
    }


def test_fully_matched_line_populates_all_columns(spark, warehouse):
    second_order = make_order_line(
        "2", paid="2024-02-01 09:30", member_detail_id=7, piece_cnt=2
    )
    source = warehouse(
        order_line=[make_order_line("1000", paid="2023-05-05"), second_order],
        order_head=[make_order_header("2", "Aston")],
        product=[
            {
                "sku_id": 1,
                "cn_line": "Boats",
                "sku_name": "Tug",
                "rsp": 450,
                "cn_tm_launch_date": "2023-12-25",
            }
        ],
        member_bind=[
            make_binding("a", "2024-01-09"),
            make_binding("a", "2024-01-03 08:00"),
        ],
        crm_member=[{"id": "7", "gender": 2, "birthday": "1990-06-01"}],
        birthday_history=[{"member_detail_id": 7, "person_type": 2}],
        scalper_order=[{"tmall_order_id": "1,000"}],
        sku_list=[
            {"sku_id": "1", "list_name": "adult"},
            make_focus_window("2024-02-01", "2024-02-01"),
        ],
        city_list=[
            {"city_chn": "Aston", "list_name": "tier", "city_label": "Tier 2"},
            {"city_chn": "Aston", "list_name": "type", "city_label": "1_core"},
        ],
    )
    rows = (
        marketplace_member_table_build(spark, source)
        .filter("parent_order_id = '2'")
        .collect()
    )
    assert [tuple(row) for row in rows] == [
        (
            "a",
            7,
            date(2024, 2, 1),
            2024,
            2,
            datetime(2024, 2, 1, 9, 30),
            "2",
            2,
            2,
            100,
            1,
            "Boats",
            "Tug",
            "y",
            "y",
            450,
            "lpp",
            "Aston",
            "Tier 2",
            "1_core",
            "exception",
            "2024_ytd",
            datetime(2024, 1, 3, 8),
            2024,
            1,
            "new",
            "retained",
            "f",
            date(1990, 6, 1),
            33,
            "y",
            "y",
            date(2023, 12, 25),
            "n",
            "y",
        )
    ]
    assert len(marketplace.COLUMNS) == 35


def test_unmatched_line_is_retained_with_defaults(spark, warehouse):
    df = marketplace_member_table_build(
        spark,
        warehouse(order_line=[make_order_line(paid="2024-01-05")], retail_calendar=[]),
    )
    label_cols = [
        "trans_period_fy",
        "trans_period_ytd",
        "rsp_tier",
        "delivery_city_tier",
        "city_type",
        "gender",
        "has_kid",
    ]
    assert collect_sorted_rows(df, *label_cols) == [
        ("exception", None, "exception", "Tier 4+", "4_others", "exception", "n")
    ]


def test_ranking_and_row_filter_use_different_gift_flags(spark, warehouse):
    lines = [
        make_order_line("1", paid="2023-01-10", is_gwp_via_gmv="Y"),
        make_order_line("2", paid="2023-02-10", is_gwp="Y"),
        make_order_line("3", paid="2023-03-10"),
    ]
    df = marketplace_member_table_build(spark, warehouse(order_line=lines))
    assert collect_sorted_rows(df, "parent_order_id", "rnk_in_life") == [
        ("2", None),
        ("3", 2),
    ]


def test_duplicate_join_keys_fan_out_lines(spark, warehouse):
    source = warehouse(
        order_line=[
            make_order_line("0", "b", "2022-01-10", sku_id=2),
            make_order_line("1", "a"),
            make_order_line("1", "b", sku_id=2),
        ],
        order_head=[
            make_order_header("1", "Aston"),
            make_order_header("1", "Aston"),
            make_order_header("1", None),
        ],
        sku_list=[
            make_focus_window("2023-01-01", "2023-06-01"),
            make_focus_window("2023-06-01", "2023-12-31"),
            make_focus_window("2023-06-02", None),
        ],
    )
    df = marketplace_member_table_build(spark, source).filter("kyid = 'a'")
    expected = [
        (rank, city)
        for rank in (1, 2)
        for city in ("Aston", None)
        for _window in range(2)
    ]
    assert collect_sorted_rows(df, "rnk_in_life", "delivery_city") == expected


def test_rebuild_overwrites_table_and_partial_output(spark, warehouse, tmp_path):
    source = warehouse(
        order_line=[
            make_order_line("1", paid="2023-01-10"),
            make_order_line("2", paid="2023-09-10"),
        ]
    )
    target = tmp_path / "out"
    assert (
        marketplace_member_table_build(spark, source, target=str(target)).count() == 2
    )
    (target / "_SUCCESS").unlink()
    (target / "_temporary").mkdir()
    marketplace_member_table_build(
        spark, source, replace(DEFAULTS, cutoff=date(2023, 9, 10)), str(target)
    )
    assert collect_sorted_rows(spark.read.parquet(str(target)), "parent_order_id") == [
        ("1",)
    ]


def test_profile_has_kid_flag_requires_join_time_before_run_date(spark, warehouse):
    source = warehouse(
        crm_member=[{"id": "1", "has_kid": 1, "join_time": "2024-02-21"}]
    )
    assert collect_sorted_rows(members_with_kid(spark, source)) == []
    assert collect_sorted_rows(
        members_with_kid(spark, source, replace(DEFAULTS, run_date=date(2024, 2, 22)))
    ) == [("1",)]


def test_video_orders_without_payment_rank_last_in_lexicographic_id_order(
    spark, warehouse
):
    source = warehouse(
        dy_line=[
            make_video_order_line(order_id, day="2022-01-05")
            for order_id in ("9", "10")
        ]
        + [make_video_order_line("5"), make_video_order_line("6")],
        order_line=[
            make_order_line(order_id, paid="2024-01-09", platformid="douyin")
            for order_id in ("5", "6")
        ],
        order_line_b2b=[make_order_line("6", paid="2024-01-08", platformid="douyin")],
    )
    ranks = collect_sorted_rows(
        video_order_rank(spark, source), "rnk_in_life", "parent_order_id"
    )
    assert ranks == [(1, "6"), (2, "5"), (3, "10"), (4, "9")]


def test_video_table_filters_to_current_ytd_and_flags_novelties_per_store(
    spark, warehouse
):
    stores = {"1": "dy-brand-store", "2": "dy-family-store", "3": "dy-outlet-store"}
    ytd_lines = [
        make_video_order_line(order_id, eff_shopid=store, belong_date_ext="2022-03-03")
        for order_id, store in stores.items()
    ]
    source = warehouse(
        dy_line=[
            make_video_order_line("0", day="2023-12-31"),
            *ytd_lines,
            make_video_order_line("4", day="2024-02-21"),
        ],
        product=[
            {
                "sku_id": 1,
                "douyin_brand_launch_date": "2024-02-20",
                "douyin_family_launch_date": "2023-12-24",
            }
        ],
    )
    df = video_member_table_build(spark, source)
    assert df.columns == list(video.COLUMNS) and len(df.columns) == 22
    assert collect_sorted_rows(
        df, "parent_order_id", "rnk_in_life", "novelty_flag_2024_ytd", "life_stage_fy"
    ) == [
        ("1", 2, "y", "retained"),
        ("2", 3, "n", "retained"),
        ("3", 4, "n", "retained"),
    ]
