"""Schemas of the warehouse tables.

Timestamps are in the shop's local time, with no time zone. Only `crm_member.id` and
`retail_calendar.cur_date` are unique keys; all other tables may contain duplicate rows.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
ID = LongType()
DAY = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "order_line": _build_schema(
        parent_order_id=TEXT,
        platform_order_id=TEXT,
        platformid=TEXT,
        kyid=TEXT,
        member_detail_id=ID,
        is_member=INT,
        payment_confirm_time=TIME,
        sku_id=ID,
        piece_cnt=INT,
        order_rrp_amount=MONEY,
        sku_gmv_price=MONEY,
        sku_rrp_price=MONEY,
        is_delivered=TEXT,
        is_gwp=TEXT,
        is_gwp_via_gmv=TEXT,
        load_time=TIME,
    ),
    "order_line_b2b": _build_schema(
        parent_order_id=TEXT,
        platformid=TEXT,
        payment_confirm_time=TIME,
        is_delivered=TEXT,
        is_gwp=TEXT,
    ),
    "dy_line": _build_schema(
        parent_order_id=TEXT,
        eff_member_detail_id=TEXT,
        mbr_purchase_flag_ext=INT,
        date_id=DAY,
        belong_date_ext=DAY,
        eff_shopid=TEXT,
        sku_id=ID,
        piece_cnt=INT,
        order_rrp_amount=MONEY,
    ),
    "order_head": _build_schema(
        parent_order_id=TEXT, city=TEXT, payment_confirm_time=TIME, load_time=TIME
    ),
    "crm_member": _build_schema(
        id=TEXT, gender=INT, birthday=DAY, join_time=TIME, has_kid=INT
    ),
    "member_bind": _build_schema(
        platform_id_value=TEXT,
        platform_id_type=TEXT,
        platformid=TEXT,
        first_bind_time=TIME,
    ),
    "birthday_history": _build_schema(member_detail_id=ID, person_type=INT),
    "scalper_order": _build_schema(tmall_order_id=TEXT),
    "product": _build_schema(
        sku_id=ID,
        cn_line=TEXT,
        sku_name=TEXT,
        rsp=MONEY,
        cn_tm_launch_date=DAY,
        douyin_brand_launch_date=DAY,
        douyin_family_launch_date=DAY,
    ),
    "retail_calendar": _build_schema(cur_date=DAY, cur_year=INT, cur_month=INT),
    "sku_list": _build_schema(
        sku_id=TEXT, list_name=TEXT, start_date=DAY, end_date=DAY
    ),
    "city_list": _build_schema(city_chn=TEXT, list_name=TEXT, city_label=TEXT),
}


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns, which would otherwise be silently read as nulls."""

    def __init__(self, source: str, missing_columns: list[str]):
        super().__init__(f"{source} lacks the column(s) {', '.join(missing_columns)}")
        self.missing = missing_columns


def require_columns(
    source: str, actual_columns: list[str], expected_schema: StructType
) -> None:
    """Raise `MissingColumnsError` if any column of `expected_schema` is missing, ignoring case."""
    lowercase_columns = {name.lower() for name in actual_columns}
    missing_columns = [
        name for name in expected_schema.names if name not in lowercase_columns
    ]
    if missing_columns:
        raise MissingColumnsError(source, missing_columns)
