"""DuckDB SQL equivalents of the jobs in `lookup_quality`."""

from tillworks.plans.city_sales_sql import ORDER_CITIES
from tillworks.plans.lines_sql import MEMBER_LINES, SALES_LINES, sum_money, sum_count
from tillworks.plans.members_sql import REGISTRATIONS

LOOKUP_KEY_AUDIT_SQL = """
SELECT * FROM (
    SELECT 'product' AS lookup_name, sku_id::TEXT AS key_value, count(*) AS match_count FROM product GROUP BY ALL
    UNION ALL
    SELECT 'adult', sku_id, count(*) FROM sku_list WHERE list_name = 'adult' GROUP BY ALL
    UNION ALL
    SELECT 'focus', sku_id, max((
        SELECT count(*) FROM sku_list other
        WHERE other.list_name = 'focus' AND other.sku_id = one.sku_id
          AND one.start_date BETWEEN other.start_date AND other.end_date
    )) FROM sku_list one GROUP BY sku_id
    UNION ALL
    SELECT list_name, city_chn, count(*) FROM city_list WHERE list_name IN ('tier', 'type') GROUP BY ALL
    UNION ALL
    SELECT 'order_city', parent_order_id, count(DISTINCT [city]) FROM order_head GROUP BY ALL
    UNION ALL
    SELECT 'order_shopper', parent_order_id, count(DISTINCT kyid) FROM order_line GROUP BY ALL
) WHERE key_value IS NOT NULL AND match_count > 1"""

_LOOKUP_MATCH_CLAUSES = {
    "product": "product WHERE sku_id = line.sku_id",
    "adult": "sku_list WHERE list_name = 'adult' AND sku_id = line.sku_id::TEXT",
    "focus": """sku_list WHERE list_name = 'focus' AND sku_id = line.sku_id::TEXT
                AND line.payment_confirm_date BETWEEN start_date AND end_date""",
    "order_city": f"{ORDER_CITIES} WHERE parent_order_id = line.parent_order_id",
}
SALES_FANOUT_AUDIT_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS lookup_name, {sum_money()} AS true_sales, count(*) FILTER (m > 1) AS multiplied_lines,
       {sum_count("m - 1", "m > 1")} AS extra_rows, {sum_money("(m - 1) * order_rrp_amount", "m > 1")} AS extra_sales
FROM (SELECT order_rrp_amount, (SELECT count(*) FROM {match_clause}) AS m FROM {SALES_LINES} line)"""
    for name, match_clause in _LOOKUP_MATCH_CLAUSES.items()
)

_LOOKUP_JOIN_KEYS = {
    "product": ("sku_id", "sku_id FROM product"),
    "calendar": ("payment_confirm_date", "cur_date FROM retail_calendar"),
    "header": ("parent_order_id", f"parent_order_id FROM {ORDER_CITIES}"),
    "member": ("member_detail_id::TEXT", "id FROM crm_member"),
    "registration": ("kyid", f"kyid FROM {REGISTRATIONS}"),
}
UNMATCHED_LOOKUP_AUDIT_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS lookup_name, count(*) AS line_count, count(*) FILTER (alone) AS unmatched_lines,
       count(DISTINCT {join_key}) FILTER (alone) AS unmatched_keys, {sum_money(where="alone")} AS unmatched_sales
FROM (SELECT *, ({join_key} IN (SELECT {lookup_keys_sql})) IS NOT TRUE AS alone FROM {MEMBER_LINES})"""
    for name, (join_key, lookup_keys_sql) in _LOOKUP_JOIN_KEYS.items()
)
