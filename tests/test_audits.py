"""Test audit jobs on small inputs against hand-computed results. Order line amounts default to 100."""

from datetime import date

from tests.warehouses import (
    make_binding,
    make_video_order_line,
    make_retail_calendar,
    make_focus_window,
    make_order_header,
    make_order_line,
)


def test_calendar_gaps(expect):
    lines = [
        make_order_line(),
        make_order_line(order_rrp_amount=None),
        make_order_line(is_delivered="N"),
        make_order_line(paid="2023-06-02"),
    ]
    calendar_rows = make_retail_calendar(without=("2023-06-01", "2023-06-03"))
    expect(
        "calendar_gap_audit",
        [(date(2023, 6, 1), 2, 100)],
        order_line=lines,
        retail_calendar=calendar_rows,
    )


def test_duplicate_order_lines(expect):
    lines = [
        make_order_line(),
        make_order_line(),
        make_order_line(load_time="2024-05-01"),
        make_order_line(sku_id=2),
        make_order_line(paid="2023-01-10"),
    ]
    expect(
        "resent_line_audit",
        [(2023, 6, 4, 2, 400, 200, 0.5), (2023, 1, 1, 0, 100, 0, 0.0)],
        order_line=lines,
    )


def test_late_arrivals(expect):
    load_times = [
        "2023-05-31",
        "2023-06-01 23:59",
        "2023-06-02",
        "2023-06-04",
        "2024-06-01",
    ]
    expected = [
        (2023, 0, 2, 200, 0.4),
        (2023, 1, 1, 100, 0.6),
        (2023, 2, 1, 100, 0.8),
        (2023, 366, 1, 100, 1.0),
    ]
    expect(
        "late_arrival_profile",
        expected,
        order_line=[make_order_line(load_time=load_time) for load_time in load_times],
    )


def test_unmatched_scalper_order_ids(expect):
    problems = {
        None: "blank",
        " 1234567": "padded",
        "1.2E+6": "exponent_form",
        "1234567;7654321": "several_ids",
    }
    scalper_orders = [
        {"tmall_order_id": raw_id} for raw_id in ["1,234,567", "99", "99", *problems]
    ]
    expected = [
        ("99", "unknown_order", 2),
        *((raw_id, problem, 1) for raw_id, problem in problems.items()),
    ]
    expect(
        "scalper_list_audit",
        expected,
        order_line=[make_order_line("1234567", is_delivered="N")],
        scalper_order=scalper_orders,
    )


FANOUT_LOOKUPS = {
    "product": [{"sku_id": 1}] * 3 + [{"sku_id": 2}, {}, {}],
    "sku_list": [
        *[{"sku_id": "2", "list_name": "adult"}] * 2,
        make_focus_window("2023-05-01", "2023-06-01"),
        make_focus_window("2023-06-01", "2023-06-09"),
        make_focus_window("2023-06-10", "2023-06-20"),
        make_focus_window(None, "2023-06-20"),
    ],
    "order_head": [
        make_order_header(),
        make_order_header(),
        make_order_header(city=None),
        make_order_header(city="Cray", paid="2024-03-01"),
    ],
    "city_list": [
        {"city_chn": "Aston", "list_name": name} for name in ("tier", "tier", "type")
    ],
    "order_line": [
        make_order_line(),
        make_order_line(kyid="b", paid="2023-06-02", order_rrp_amount=10),
        make_order_line("2", None, sku_id=2),
    ],
}


def test_duplicate_lookup_keys(expect):
    expected = [
        ("product", "1", 3),
        ("adult", "2", 2),
        ("focus", "1", 2),
        ("tier", "Aston", 2),
    ]
    expect(
        "lookup_key_audit",
        [*expected, ("order_city", "1", 3), ("order_shopper", "1", 2)],
        **FANOUT_LOOKUPS,
    )


def test_sales_inflation_from_join_fanout(expect):
    expected = [
        ("product", 210, 2, 4, 220),
        ("adult", 210, 1, 1, 100),
        ("focus", 210, 1, 1, 100),
    ]
    expect(
        "sales_fanout_audit",
        [*expected, ("order_city", 210, 2, 2, 110)],
        **FANOUT_LOOKUPS,
    )


def test_unmatched_lookups(expect):
    expect(
        "unmatched_lookup_audit",
        [
            ("product", 3, 2, 1, 30),
            ("calendar", 3, 1, 1, 20),
            ("header", 3, 2, 1, 30),
            ("member", 3, 2, 0, 30),
            ("registration", 3, 1, 1, 10),
        ],
        order_line=[
            make_order_line(member_detail_id=7),
            make_order_line("2", "b", sku_id=2, order_rrp_amount=10),
            make_order_line("2", paid="2010-01-01", sku_id=None, order_rrp_amount=20),
            make_order_line(is_member=0),
        ],
        product=[{"sku_id": 1}] * 2,
        order_head=[make_order_header(), make_order_header("2", paid="2024-02-21")],
        crm_member=[{"id": "7"}],
        member_bind=[make_binding("a", "2023-01-01"), make_binding("b", "2024-02-21")],
    )


def test_classifies_order_lines_by_first_failed_rule(expect):
    lines = [
        make_order_line(),
        make_order_line(is_gwp=None),
        make_order_line(platformid=None, paid=None),
        make_order_line(sku_gmv_price=58, kyid=None),
    ]
    expected = [
        ("kept", True, 1, 100),
        ("kept", False, 1, 100),
        ("platform", True, 1, 100),
        ("paid_price", True, 1, 100),
    ]
    non_member_lines = [make_order_line(is_member=0, order_rrp_amount=None)] * 2
    expect(
        "sales_filter_waterfall",
        [*expected, ("membership", True, 2, 0)],
        order_line=lines + non_member_lines,
    )


def test_reconciles_video_bookings_with_payments(expect):
    def make_payment_line(order_id, day):
        return make_order_line(order_id, paid=f"2024-01-{day}", platformid="douyin")

    jan_9 = date(2024, 1, 9)
    jan_10 = date(2024, 1, 10)
    expect(
        "video_source_reconciliation",
        [
            ("1", 2, 1, 0, jan_10, jan_10, "matched"),
            ("2", 1, 1, 1, jan_10, jan_9, "date_differs"),
            ("3", 1, 0, 0, jan_10, None, "no_payment"),
            ("4", 0, 0, 1, None, jan_10, "not_booked"),
        ],
        dy_line=[make_video_order_line(order_id) for order_id in "1123"],
        order_line=[
            make_payment_line("1", "10"),
            make_payment_line("2", "10"),
            make_order_line("3"),
        ],
        order_line_b2b=[make_payment_line("2", "09"), make_payment_line("4", "10")],
    )
