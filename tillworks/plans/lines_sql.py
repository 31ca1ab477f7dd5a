"""Shared SQL fragments for the DuckDB reference queries used to test the jobs at default settings.

Each relation is a parenthesised subquery over the warehouse tables.
"""

CUTOFF = "DATE '2024-02-21'"

_PAID_LINES = """(
    SELECT *, payment_confirm_time::DATE AS payment_confirm_date
    FROM order_line
    WHERE platformid = 'taobao' AND payment_confirm_time IS NOT NULL AND is_delivered = 'Y'
      AND sku_gmv_price >= 59 AND sku_rrp_price > 0
)"""
LIVE_SALES_LINES = f"(FROM {_PAID_LINES} WHERE is_gwp_via_gmv = 'N')"
SALES_LINES = f"(FROM {LIVE_SALES_LINES} WHERE payment_confirm_time < {CUTOFF})"
SHOPPER_LINES = f"(FROM {SALES_LINES} WHERE kyid IS NOT NULL)"
MEMBER_LINES = f"(FROM {SHOPPER_LINES} WHERE is_member = 1)"
HISTORY_LINES = f"""(
    FROM {_PAID_LINES}
    WHERE is_gwp = 'N' AND payment_confirm_time < {CUTOFF} AND kyid IS NOT NULL AND is_member = 1
)"""
VIDEO_MEMBER_LINES = f"""(
    SELECT *, eff_member_detail_id AS kyid, date_id AS payment_confirm_date
    FROM dy_line
    WHERE mbr_purchase_flag_ext = 1 AND kyid IS NOT NULL AND date_id < {CUTOFF}
)"""

PAYMENT_DAYS = """(
    SELECT cur_date AS payment_confirm_date, cur_year AS trans_year, cur_month AS trans_month FROM retail_calendar
)"""
REGISTRATION_DAYS = "(SELECT cur_date AS reg_date, cur_year AS reg_year, cur_month AS reg_month FROM retail_calendar)"


def with_retail_period(lines_sql: str, join_type: str = "LEFT") -> str:
    """Add the retail year and month to `lines_sql`. An INNER join drops dates missing from the calendar."""
    return f"(FROM {lines_sql} {join_type} JOIN {PAYMENT_DAYS} USING (payment_confirm_date))"


def with_products(lines_sql: str) -> str:
    """Add product columns and list flags. Lines repeat per matching product row, adult entry and focus window."""
    return f"""(
    SELECT line.*, product.* EXCLUDE (sku_id),
           if(adult.list_name IS NULL, 'n', 'y') AS adult_sku_flag,
           if(focus.list_name IS NULL, 'n', 'y') AS focus_sku_flag
    FROM {lines_sql} line
    LEFT JOIN product ON product.sku_id = line.sku_id
    LEFT JOIN (FROM sku_list WHERE list_name = 'adult') adult ON adult.sku_id = line.sku_id::TEXT
    LEFT JOIN (FROM sku_list WHERE list_name = 'focus') focus ON focus.sku_id = line.sku_id::TEXT
         AND line.payment_confirm_date BETWEEN focus.start_date AND focus.end_date
)"""


PRICE_TIER = """CASE WHEN rsp IS NULL THEN 'exception'
    WHEN rsp < if(adult_sku_flag = 'y', 499, 399) THEN 'lpp'
    WHEN rsp < if(adult_sku_flag = 'y', 1600, 1000) THEN 'mpp'
    ELSE 'hpp' END"""
IN_LAUNCH_WINDOW = "BETWEEN DATE '2023-12-25' AND DATE '2024-02-20'"
IN_LAST_YTD = "payment_confirm_date BETWEEN DATE '2023-01-02' AND DATE '2023-02-21'"
IN_THIS_YTD = "payment_confirm_date BETWEEN DATE '2024-01-01' AND DATE '2024-02-20'"
SALES_PERIODS = f"""
    if(trans_year IN (2022, 2023), trans_year || '_fy', 'exception') AS trans_period_fy,
    if({IN_LAST_YTD} OR {IN_THIS_YTD}, trans_year || '_ytd', 'exception') AS trans_period_ytd"""


def with_life_stages(lines_sql: str, history_sql: str) -> str:
    """Add the registration period and life stages, based on `history_sql`. Requires a retail period and `reg_date`."""
    return f"""(
    SELECT * EXCLUDE (earlier_member),
           CASE WHEN reg_year = trans_year THEN 'new'
                WHEN reg_year < trans_year THEN earlier_member
                ELSE 'exception' END AS life_stage_fy,
           CASE WHEN reg_year IS NULL OR trans_year IS NULL THEN 'exception'
                WHEN (reg_year, reg_month) = (trans_year, trans_month) THEN 'new'
                WHEN (reg_year, reg_month) < (trans_year, trans_month) THEN earlier_member
                ELSE 'exception' END AS life_stage_ytd
    FROM (
        SELECT *, if(EXISTS (
            FROM {with_retail_period(history_sql)} past WHERE past.kyid = line.kyid AND past.trans_year = line.trans_year - 1
        ), 'retained', 'other') AS earlier_member
        FROM {lines_sql} line LEFT JOIN {REGISTRATION_DAYS} USING (reg_date)
    )
)"""


def sales_report(
    fact_sql: str, period: str, keys: str = "", where: str = "true"
) -> str:
    """Build the query for one sales report over `fact_sql`. `period` is 'fy' or 'ytd'."""
    period_labels = {"fy": "('2022_fy', '2023_fy')", "ytd": "('2023_ytd', '2024_ytd')"}[
        period
    ]
    group_cols = ", ".join(filter(None, [f"trans_period_{period}", keys]))
    return f"""
SELECT {group_cols}, sum(order_rrp_amount)::DECIMAL(28, 2) AS total_sales
FROM ({fact_sql}) WHERE trans_period_{period} IN {period_labels} AND {where}
GROUP BY ALL ORDER BY ALL"""


def sum_money(amount_expr: str = "order_rrp_amount", where: str = "true") -> str:
    """Build a monetary sum expression that returns 0 when there are no values."""
    return f"coalesce(sum({amount_expr}) FILTER ({where}), 0)::DECIMAL(28, 2)"


def sum_count(count_expr: str, where: str = "true") -> str:
    """Build an integer sum expression that returns 0 when there are no values."""
    return f"coalesce(sum({count_expr}) FILTER ({where}), 0)::BIGINT"


def ratio(numerator: str, denominator: str) -> str:
    return f"({numerator})::DOUBLE / nullif(({denominator})::DOUBLE, 0)"
