"""Builders for small test warehouses. All orders, members and locations are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillworks.sources.schemas import DAY, MONEY, SCHEMAS, TIME

PARSERS = {TIME: datetime.fromisoformat, DAY: date.fromisoformat, MONEY: Decimal}


def make_order_line(order_id="1", kyid="a", paid="2023-06-01 12:00", **overrides):
    """Build a marketplace member order line whose defaults pass every filter."""
    return {
        "parent_order_id": order_id,
        "platform_order_id": order_id,
        "platformid": "taobao",
        "kyid": kyid,
        "member_detail_id": None,
        "is_member": 1,
        "payment_confirm_time": paid,
        "sku_id": 1,
        "piece_cnt": 1,
        "order_rrp_amount": 100,
        "sku_gmv_price": 100,
        "sku_rrp_price": 100,
        "is_delivered": "Y",
        "is_gwp": "N",
        "is_gwp_via_gmv": "N",
        "load_time": paid or "2023-06-01",
        **overrides,
    }


def make_video_order_line(order_id="1", member="7", day="2024-01-10", **overrides):
    """Build a video-shop member order line, dated in the current reporting year by default."""
    return {
        "parent_order_id": order_id,
        "eff_member_detail_id": member,
        "mbr_purchase_flag_ext": 1,
        "date_id": day,
        "eff_shopid": "dy-brand-store",
        "sku_id": 1,
        "piece_cnt": 1,
        "order_rrp_amount": 100,
        **overrides,
    }


def make_order_header(
    order_id="1", city="Aston", loaded="2023-06-01 12:00", paid="2023-06-01 12:00"
):
    return {
        "parent_order_id": order_id,
        "city": city,
        "payment_confirm_time": paid,
        "load_time": loaded,
    }


def make_binding(kyid, bind_time):
    return {
        "platform_id_value": kyid,
        "platform_id_type": "kyid",
        "platformid": "taobao",
        "first_bind_time": bind_time,
    }


def make_focus_window(start_date, end_date, sku_id="1"):
    return {
        "sku_id": sku_id,
        "list_name": "focus",
        "start_date": start_date,
        "end_date": end_date,
    }


def make_retail_calendar(without=()):
    """Build a 4-4-5 retail calendar for ISO years 2020 to 2024, excluding the dates in `without`."""
    days = (date(2019, 12, 30) + timedelta(days=offset) for offset in range(261 * 7))
    rows = []
    for day in days:
        year, week, _ = day.isocalendar()
        quarter, week_in_quarter = divmod(min(week, 52) - 1, 13)
        if day.isoformat() not in without:
            month = 3 * quarter + min(week_in_quarter // 4, 2) + 1
            rows.append({"cur_date": day, "cur_year": year, "cur_month": month})
    return rows


def write_table(path, table_name, rows):
    """Write rows to a single Parquet file. Dates, timestamps and monetary amounts may be given as strings."""

    def coerce_value(value, data_type):
        return (
            PARSERS[data_type](value)
            if isinstance(value, (str, int)) and data_type in PARSERS
            else value
        )

    schema = SCHEMAS[table_name]
    typed_rows = [
        {
            field.name: coerce_value(row.get(field.name), field.dataType)
            for field in schema
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, to_arrow_schema(schema)), path)


def write_warehouse(warehouse_dir, **tables):
    tables.setdefault("retail_calendar", make_retail_calendar())
    for table_name in SCHEMAS:
        write_table(
            warehouse_dir / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(warehouse_dir)


# Reporting window boundaries, the dates adjacent to them, and a DST transition date.
BOUNDARY_DATES = (
    "2022-01-02",
    "2022-01-03",
    "2023-01-01",
    "2023-01-02",
    "2023-02-21",
    "2023-02-22",
    "2023-03-12",
    "2023-12-24",
    "2023-12-25",
    "2023-12-31",
    "2024-01-01",
    "2024-01-28",
    "2024-02-20",
    "2024-02-21",
)
MISSING_CALENDAR_DATES = ("2022-07-07", "2023-01-20", "2024-01-20")
HOT_ORDER_ID = "1000"


class _EdgeCaseGenerator:
    """Generate random rows skewed towards boundary values and hot keys, with nulls, near matches and duplicates."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, *values):
        return self.random.choice(values)

    def mostly(self, default, *alternatives):
        return (
            default if self.random.random() < 0.93 else self.pick(None, *alternatives)
        )

    def skewed(self, upper_bound):
        """Return a random integer below `upper_bound`, forced to 0 a third of the time."""
        return 0 if self.random.random() < 1 / 3 else self.random.randrange(upper_bound)

    def day(self):
        if self.random.random() < 0.4:
            return date.fromisoformat(
                self.pick(*BOUNDARY_DATES, *MISSING_CALENDAR_DATES)
            )
        return date(2024, 3, 1) - timedelta(
            days=self.random.randrange(self.pick(70, 1200, 1200))
        )

    def time(self):
        seconds = self.pick(
            0, 600, 1200, 1800.000001, 2400, 7000, 7500, 10900, 86399.999999
        )
        return datetime.combine(self.day(), datetime.min.time()) + timedelta(
            seconds=seconds
        )

    def order(self):
        return str(self.skewed(500) * 37 + 1000)

    def account(self):
        return self.mostly(
            f"k{self.skewed(120)}", "", "K1", "k1 ", "账\U0001f600", "账～"
        )

    def sku(self):
        return self.mostly(self.skewed(14) + 5, 999)

    def flag(self, default):
        return self.mostly(default, "Y", "N", default.lower(), default + " ")

    def city(self):
        return self.mostly(f"市{self.skewed(9)}", "", " 市1", 'a "b",\nc')

    def amount(self):
        return self.mostly(self.pick("59.01", 100, 100, 399, "1299.99"), 0, -100)

    def load_time(self, paid):
        return (paid or self.time()) + timedelta(hours=self.pick(0, 0, 1, 72, 73, 9000))

    def rows(self, num_rows, row_factory):
        rows = [row_factory() for _ in range(num_rows)]
        return rows + self.random.choices(rows, k=num_rows // 8)

    def payment(self, platform):
        return {
            "parent_order_id": self.order(),
            "platformid": self.mostly(platform, platform.upper(), "ownshop"),
            "payment_confirm_time": self.mostly(self.time()),
            "is_delivered": self.flag("Y"),
            "is_gwp": self.flag("N"),
        }

    def order_line(self):
        payment = self.payment(
            self.pick("taobao", "taobao", "taobao", "taobao", "douyin")
        )
        return {
            **payment,
            "platform_order_id": self.mostly(payment["parent_order_id"]),
            "kyid": (
                self.pick("k0", "k0", "k3")
                if payment["parent_order_id"] == HOT_ORDER_ID
                else self.account()
            ),
            "member_detail_id": self.mostly(self.skewed(self.pick(60, 9000))),
            "is_member": self.mostly(1, 0, 2),
            "sku_id": self.sku(),
            "piece_cnt": self.mostly(self.pick(1, 2, 5), 0, -1),
            "order_rrp_amount": self.amount(),
            "sku_gmv_price": self.mostly(self.pick(59, 80, 350), "58.99"),
            "sku_rrp_price": self.mostly(self.pick("0.01", 399), 0),
            "is_gwp_via_gmv": self.flag("N"),
            "load_time": self.load_time(payment["payment_confirm_time"]),
        }

    def order_head(self):
        paid = self.mostly(self.time())
        return make_order_header(
            str(self.random.randrange(450) * 37 + 1000),
            self.city(),
            self.load_time(paid),
            paid,
        )

    def dy_line(self):
        return {
            "parent_order_id": self.order(),
            "eff_member_detail_id": self.mostly(str(self.skewed(70)), "", "01"),
            "mbr_purchase_flag_ext": self.mostly(1, 0),
            "date_id": self.mostly(self.day()),
            "belong_date_ext": self.mostly(self.day(), date(2001, 1, 1)),
            "eff_shopid": self.mostly(
                self.pick("dy-brand-store", "dy-family-store", "other"),
                "DY-Brand-Store",
            ),
            "sku_id": self.sku(),
            "piece_cnt": self.mostly(1, -1),
            "order_rrp_amount": self.amount(),
        }

    def crm_member(self, member):
        age_in_days = self.pick(-400, -365, -1, 0, 364, 365, 3649, 3650, 12000, 45000)
        return {
            "id": member,
            "gender": self.pick(0, 1, 2, 9, None),
            "birthday": self.mostly(date(2024, 1, 28) - timedelta(days=age_in_days)),
            "join_time": self.mostly(self.time()),
            "has_kid": self.pick(0, 1, 2, None),
        }

    def member_bind(self):
        return {
            "platform_id_value": self.account(),
            "platform_id_type": self.mostly("kyid", "opendi"),
            "platformid": self.mostly("taobao", "douyin"),
            "first_bind_time": self.mostly(self.time()),
        }

    def product(self):
        return {
            "sku_id": self.mostly(self.random.randrange(5, 19)),
            "cn_line": self.mostly(self.pick("Boats", "boats", "Farm", "塔"), ""),
            "sku_name": self.mostly("name"),
            "rsp": self.mostly(
                self.pick("398.99", 399, "498.99", 499, "999.99", 1000, "1599.99", 1600)
            ),
            "cn_tm_launch_date": self.mostly(self.day(), date(2001, 1, 1)),
            "douyin_brand_launch_date": self.mostly(self.day()),
            "douyin_family_launch_date": self.mostly(self.day()),
        }

    def sku_entry(self, list_name):
        start_date = self.day()
        return {
            "sku_id": self.pick(
                *[str(self.random.randrange(5, 19))] * 20,
                "05",
                "6.0",
                " 7",
                "待定",
                None,
            ),
            "list_name": list_name,
            "start_date": self.mostly(start_date),
            "end_date": self.mostly(
                start_date + timedelta(days=self.pick(-3, 0, 6, 50, 400))
            ),
        }

    def city_entry(self):
        labels_by_list = {
            "tier": ("Tier 1", "Tier 2", "Tier 3", "Tier 5", "tier 1"),
            "type": ("1_core", "2_growth", "4_others"),
        }
        list_name = self.pick(*labels_by_list)
        city = self.mostly(f"市{self.random.randrange(8)}")
        return {
            "city_chn": city,
            "list_name": list_name,
            "city_label": self.mostly(self.pick(*labels_by_list[list_name])),
        }


def write_edge_case_warehouse(warehouse_dir, seed=7):
    """Write a skewed warehouse where one account, membership, order and SKU each cover about a third of the lines."""
    generator = _EdgeCaseGenerator(seed)
    raw_scalper_order_ids = [
        "1,037",
        "1074",
        " 1,111",
        "1.148E+03",
        "1,185;1,222",
        "2,4,80",
        "1,037",
        None,
    ]
    return write_warehouse(
        warehouse_dir,
        order_line=generator.rows(1600, generator.order_line),
        order_line_b2b=generator.rows(150, lambda: generator.payment("douyin")),
        dy_line=generator.rows(500, generator.dy_line),
        order_head=[
            *generator.rows(600, generator.order_head),
            make_order_header(HOT_ORDER_ID, "市0"),
            make_order_header(HOT_ORDER_ID, None),
        ],
        crm_member=[
            generator.crm_member(member)
            for member in [*map(str, range(50)), "051", "x"]
        ],
        member_bind=generator.rows(170, generator.member_bind),
        birthday_history=generator.rows(
            40,
            lambda: {
                "member_detail_id": generator.mostly(generator.skewed(60)),
                "person_type": generator.pick(1, 2, 2, None),
            },
        ),
        scalper_order=[{"tmall_order_id": raw_id} for raw_id in raw_scalper_order_ids],
        product=generator.rows(20, generator.product),
        retail_calendar=make_retail_calendar(without=MISSING_CALENDAR_DATES),
        sku_list=generator.rows(8, lambda: generator.sku_entry("adult"))
        + generator.rows(40, lambda: generator.sku_entry("focus")),
        city_list=generator.rows(18, generator.city_entry),
    )
