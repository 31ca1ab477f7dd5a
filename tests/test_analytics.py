"""Test exact analytics jobs on small inputs against hand-computed results. Order line amounts default to 100."""

from datetime import date

from tests.warehouses import (
    make_binding,
    make_video_order_line,
    make_retail_calendar,
    make_focus_window,
    make_order_header,
    make_order_line,
)

# Sorted by payment date. Shopper b purchased in 2021, was inactive in 2022 and reactivated in 2023.
ORDER_HISTORY = [
    make_order_line("0", "b", "2021-06-01"),
    make_order_line("1", "a", "2022-06-01"),
    make_order_line("2", "d", "2022-06-01", sku_id=2),
    make_order_line("3", "a", "2023-01-10", sku_id=2),
    make_order_line("3", "a", "2023-01-10", piece_cnt=2, order_rrp_amount=200),
    make_order_line("4", "b", "2023-01-10"),
    make_order_line("5", "c", "2023-02-10"),
    make_order_line("6", "a", "2024-01-10", order_rrp_amount=150),
]
REGISTRATIONS = [
    make_binding("a", "2022-06-01"),
    make_binding("b", "2021-01-10"),
    make_binding("c", "2023-01-10"),
]
PRODUCTS = [
    {"sku_id": 1, "cn_line": "Boats", "rsp": 399, "cn_tm_launch_date": "2023-01-11"},
    {"sku_id": 2, "cn_line": "Farm", "rsp": 399},
]
# Accounts a and b share an order; b and c share a membership. Only a's unshared order is flagged as a scalper order.
SCALPER_RING_TABLES = {
    "order_line": [
        make_order_line("1000", "a", piece_cnt=3),
        make_order_line("2", "a", sku_id=2),
        make_order_line("2", "b", member_detail_id=7),
        make_order_line("3", "c", member_detail_id=7, is_delivered="N"),
        make_order_line("4", "c", member_detail_id=8, is_delivered="N"),
        make_order_line("5", "d", is_delivered="N"),
        make_order_line("5", "", member_detail_id=7, is_delivered="N"),
    ],
    "scalper_order": [{"tmall_order_id": "1,000"}] * 2,
}


def test_life_stage_kpis(expect):
    expected = [
        (2021, "new", 1, 1, 1, 100, 100.0),
        (2022, "new", 1, 1, 1, 100, 100.0),
        (2022, "exception", 1, 1, 1, 100, 100.0),
        (2023, "retained", 1, 1, 3, 300, 300.0),
        (2023, "other", 1, 1, 1, 100, 100.0),
        (2023, "new", 1, 1, 1, 100, 100.0),
        (2024, "retained", 1, 1, 1, 150, 150.0),
    ]
    expect(
        "life_stage_kpis", expected, order_line=ORDER_HISTORY, member_bind=REGISTRATIONS
    )


def test_ytd_life_stage_growth(expect):
    expected = [("retained", 300, 150, -0.5), ("other", 200, 0, -1.0)]
    expect(
        "ytd_life_stage_growth",
        expected,
        order_line=ORDER_HISTORY,
        member_bind=REGISTRATIONS,
    )


def test_city_tier_kpis(expect):
    expect(
        "city_tier_kpis",
        [(2023, "Tier 1", 1, 1, 200, 200.0), (2023, "Tier 4+", 2, 2, 300, 150.0)],
        order_line=[make_order_line(), make_order_line(), make_order_line("2", "b")],
        order_head=[
            make_order_header(),
            make_order_header(),
            make_order_header(city="Brook"),
        ],
        city_list=[
            {"city_chn": "Aston", "list_name": "tier", "city_label": "Tier 1"},
            {"city_chn": "Brook", "list_name": "tier", "city_label": "Tier 5"},
        ],
    )


def test_demographic_sales_cube(expect):
    matched_rows = [
        (gender, age, has_kid, 1, 100)
        for gender in ("f", "all")
        for age in ("30", "all")
        for has_kid in ("y", "all")
    ]
    unmatched_rows = [
        (gender, age, has_kid, 2, 200)
        for gender in ("exception", "all")
        for age in ("unknown", "all")
        for has_kid in ("n", "all")
    ]
    expect(
        "demographic_sales_cube",
        [*matched_rows[:-1], *unmatched_rows[:-1], ("all", "all", "all", 2, 300)],
        order_line=[
            make_order_line(member_detail_id=7),
            make_order_line(),
            make_order_line(kyid="b"),
        ],
        crm_member=[
            {
                "id": "7",
                "gender": 2,
                "birthday": "1985-01-01",
                "has_kid": 1,
                "join_time": "2020-01-01",
            }
        ],
    )


def test_member_sales_share(expect):
    expect(
        "member_sales_share",
        [("marketplace", 2023, 6, 400, 100, 0.25), ("video", 2024, 1, 0, 100, None)],
        order_line=[
            make_order_line(),
            make_order_line(kyid=None),
            make_order_line(is_member=0, order_rrp_amount=200),
        ],
        dy_line=[
            make_video_order_line(),
            make_video_order_line(member=None, order_rrp_amount=-100),
            make_video_order_line(day="2024-02-21"),
        ],
    )


def test_video_store_kpis(expect):
    lines = [
        make_video_order_line(belong_date_ext="2024-01-28"),
        make_video_order_line("2", "8", belong_date_ext="2024-01-29"),
        make_video_order_line("2", "8"),
    ]
    expected = [
        ("dy-brand-store", 2024, 1, 2, 2, 300, 1, 100),
        (None, 2024, 1, 1, 1, 100, 0, 0),
    ]
    expect(
        "video_store_kpis",
        expected,
        dy_line=[
            *lines,
            make_video_order_line(eff_shopid=None),
            make_video_order_line(mbr_purchase_flag_ext=0),
        ],
    )


def test_cross_platform_members(expect):
    marketplace_dates = {
        member: date(2024, 1, day) for member, day in ((1, 9), (2, 10), (3, 11), (4, 9))
    }
    video_date = date(2024, 1, 10)
    expect(
        "cross_platform_members",
        [
            ("1", marketplace_dates[1], video_date, 100, 100, "marketplace_first"),
            ("2", marketplace_dates[2], video_date, 100, 100, "same_day"),
            ("3", marketplace_dates[3], video_date, 100, 100, "video_first"),
            ("4", marketplace_dates[4], None, 100, 0, "marketplace_only"),
            ("04", None, video_date, 0, 100, "video_only"),
        ],
        order_line=[
            make_order_line(paid=str(day), member_detail_id=member)
            for member, day in marketplace_dates.items()
        ],
        dy_line=[
            make_video_order_line(member=member) for member in ("1", "2", "3", "04")
        ],
    )


def test_ytd_month_end_backfill(expect):
    lines = [
        make_order_line(paid="2022-01-10"),
        make_order_line("2", paid="2023-01-10"),
        make_order_line("2", paid="2023-03-10"),
    ]
    expected = [
        (2022, 1, 100, 1, 1, None),
        (2023, 1, 100, 1, 1, 100),
        (2023, 3, 300, 2, 1, None),
    ]
    expect(
        "ytd_month_end_backfill",
        expected,
        order_line=[*lines, make_order_line("3", "b", "2023-03-10", is_member=0)],
    )


def test_price_tier_mix(expect):
    expect(
        "price_tier_mix",
        [
            (2023, "n", "mpp", 2, 200, 0.5),
            (2023, "y", "lpp", 1, 100, 0.25),
            (2023, "n", "exception", 1, 100, 0.25),
        ],
        order_line=[make_order_line(sku_id=sku) for sku in (1, 1, 2, 3)],
        product=PRODUCTS,
        sku_list=[{"sku_id": "2", "list_name": "adult"}] * 2,
    )


def test_novelty_sales_share(expect):
    products = [
        *PRODUCTS,
        {"sku_id": 3, "cn_line": "Boats", "cn_tm_launch_date": "2023-01-01"},
    ]
    expected = [(2023, "Boats", 400, 300, 1, 0.75), (2023, None, 100, 0, 0, 0.0)]
    expect(
        "novelty_sales_share",
        expected,
        order_line=[make_order_line(sku_id=sku) for sku in (1, 1, 1, 3, 4)],
        product=products,
    )


def test_top_skus_per_city(expect):
    lines = [make_order_line(sku_id=sku) for sku in [*range(1, 13), 12, None]] + [
        make_order_line("2", sku_id=11)
    ]
    expected = [
        (2023, "Aston", 1, 12, 200),
        *((2023, "Aston", sku + 1, sku, 100) for sku in range(1, 10)),
    ]
    expect(
        "top_skus_per_city",
        expected,
        order_line=lines,
        order_head=[
            make_order_header(),
            make_order_header(),
            make_order_header("2", None),
        ],
    )


def test_launch_sales_curve(expect):
    lines = [
        make_order_line(paid="2023-01-10"),
        make_order_line(paid="2023-01-11"),
        make_order_line(kyid="b", paid="2023-01-17"),
        make_order_line(paid="2023-01-25"),
    ]
    expected = [(1, -1, 100, 100, 1), (1, 0, 200, 300, 1), (1, 2, 100, 400, 0)]
    expect(
        "launch_sales_curve",
        expected,
        order_line=[*lines, make_order_line(sku_id=2)],
        product=PRODUCTS,
    )


def test_focus_window_uplift(expect):
    expect(
        "focus_window_uplift",
        [
            ("1", date(2023, 6, 5), date(2023, 6, 7), 200, 100, 2.0),
            ("1", date(2023, 7, 1), date(2023, 7, 1), 0, 0, None),
        ],
        order_line=[make_order_line(paid=f"2023-06-0{day}") for day in (1, 2, 6, 7, 8)],
        sku_list=[
            *[make_focus_window("2023-06-05", "2023-06-06")] * 2,
            make_focus_window("2023-06-07", "2023-06-07"),
            make_focus_window("2023-07-01", "2023-07-01"),
            make_focus_window("2023-06-09", "2023-06-01"),
        ],
    )


def test_recruiting_skus(expect):
    expect(
        "recruiting_skus",
        [(1, 3, 2, 2 / 3, 550), (2, 1, 0, 0.0, 0)],
        order_line=ORDER_HISTORY,
    )


def test_repeat_purchase_ladder(expect):
    expected = [
        (1, 4, 2, 0.5, (223 + 588) / 2),
        (2, 2, 1, 0.5, 365.0),
        (3, 1, 0, 0.0, None),
    ]
    expect("repeat_purchase_ladder", expected, order_line=ORDER_HISTORY)


def test_cohort_retention_matrix(expect):
    expected = [
        (2021, 6, 0, 1, 100, 1, 1.0),
        (2021, 6, 19, 1, 100, 1, 1.0),
        (2022, 6, 0, 2, 200, 2, 1.0),
        (2022, 6, 7, 1, 300, 2, 0.5),
        (2022, 6, 19, 1, 150, 2, 0.5),
        (2023, 2, 0, 1, 100, 1, 1.0),
    ]
    expect("cohort_retention_matrix", expected, order_line=ORDER_HISTORY)


def test_annual_shopper_flow(expect):
    expected = [
        (2021, 1, 0, 0, 0, None),
        (2022, 2, 0, 0, 1, 0.0),
        (2023, 1, 1, 1, 1, 0.5),
        (2024, 0, 1, 0, 2, 1 / 3),
    ]
    expect("annual_shopper_flow", expected, order_line=ORDER_HISTORY)


def test_registration_conversion(expect):
    purchases = [
        ("a", "2023-05-31 23:59"),
        ("a", "2023-06-01"),
        ("b", "2023-06-30 23:59"),
        ("c", "2023-07-01"),
    ]
    expect(
        "registration_conversion",
        [(2023, 6, 4, 1, 3, 2), (None, None, 1, 0, 0, 0)],
        order_line=[
            make_order_line(kyid=kyid, paid=payment_time)
            for kyid, payment_time in purchases
        ],
        member_bind=[
            *(make_binding(kyid, "2023-06-01") for kyid in "abcde"),
            make_binding("e", "2010-01-01"),
        ],
    )


def test_rolling_active_members(expect):
    active_counts_by_date = {
        "2022-05-31": (0, 0),
        "2022-06-30": (2, 2),
        "2022-07-01": (1, 2),
        "2023-05-31": (0, 2),
        "2023-06-01": (0, 1),
    }
    expect(
        "rolling_active_members",
        [
            (date.fromisoformat(day), *counts)
            for day, counts in active_counts_by_date.items()
        ],
        order_line=[
            make_order_line(paid="2022-06-01"),
            make_order_line(kyid="b", paid="2022-06-01"),
            make_order_line(kyid="b", paid="2022-06-02"),
        ],
        retail_calendar=[
            day
            for day in make_retail_calendar()
            if str(day["cur_date"]) in {*active_counts_by_date, "2024-02-21"}
        ],
    )


def test_member_rfm_scores(expect):
    expected = [
        ("a", 42, 3, 550, 4, 4, 4),
        ("b", 407, 2, 200, 2, 3, 3),
        ("c", 376, 1, 100, 3, 1, 1),
    ]
    expect(
        "member_rfm_scores",
        [*expected, ("d", 630, 1, 100, 1, 1, 1)],
        order_line=ORDER_HISTORY,
    )


def test_member_sales_concentration(expect):
    expected = [
        (2023, 34, 1, 300, 0.6),
        (2023, 67, 1, 100, 0.8),
        (2023, 100, 1, 100, 1.0),
    ]
    expect("member_sales_concentration", expected, order_line=ORDER_HISTORY[3:7])


def make_basket_lines(*baskets):
    return [
        make_order_line(str(order_id), sku_id=sku)
        for order_id, skus in enumerate(baskets)
        for sku in skus
    ]


def test_basket_sku_pairs(expect):
    lines = make_basket_lines([1, 2, 2], [1, 2, 3], [1], [1], [4], [None])
    expect("basket_sku_pairs", [(1, 2, 2, 0.5, 1.0, 1.25)], order_line=lines)


def test_frequent_sku_bundles(expect):
    expected = [
        ("2,9", 2, 3, 0.6),
        ("2,10", 2, 3, 0.6),
        ("9,10", 2, 4, 0.8),
        ("2,9,10", 3, 3, 0.6),
    ]
    expect(
        "frequent_sku_bundles",
        expected,
        order_line=make_basket_lines(*[[2, 9, 10]] * 3, [9, 10, 11], [10, 11]),
    )


def test_product_line_transitions(expect):
    expected = [
        ("Boats", "Boats", 3, 2, 0.75),
        ("Boats", "Farm", 1, 1, 0.25),
        ("Farm", "Boats", 1, 1, 1.0),
    ]
    expect(
        "product_line_transitions", expected, order_line=ORDER_HISTORY, product=PRODUCTS
    )


def test_scalper_sku_exposure(expect):
    expect(
        "scalper_sku_exposure",
        [(1, 4, 200, 1, 3, 100, 0.75), (2, 1, 100, 1, 1, 0, 1.0)],
        **SCALPER_RING_TABLES,
    )


def test_shopper_identity_clusters(expect):
    expect(
        "shopper_identity_clusters",
        [("a", "a", 1, 0), ("b", "b", 2, 2), ("c", "b", 2, 2), ("d", "d", 1, 0)],
        **SCALPER_RING_TABLES,
    )


def test_scalper_ring_distance(expect):
    expect(
        "scalper_ring_distance",
        [("a", 0, "a"), ("b", 1, "a"), ("c", 2, "a")],
        **SCALPER_RING_TABLES,
    )


def test_scalper_risk_spread(expect):
    """Risk for b by iteration: 0, 1/4, 1/8, 3/16, 5/32, 11/64, 21/128, 43/256, 85/512; c gets half of b's previous score."""
    expected = [
        ("a", 1, 1, 299 / 512),
        ("b", 0, 2, 85 / 512),
        ("c", 0, 1, 43 / 512),
        ("d", 0, 0, 0.0),
    ]
    expect("scalper_risk_spread", expected, **SCALPER_RING_TABLES)
