"""DuckDB reference queries for the jobs in `city_sales`."""

from tillworks.plans.lines_sql import (
    CUTOFF,
    SALES_LINES,
    SALES_PERIODS,
    with_retail_period,
    sales_report,
)

ORDER_CITIES = f"""(
    SELECT DISTINCT parent_order_id, city AS delivery_city FROM order_head WHERE payment_confirm_time < {CUTOFF}
)"""


def with_cities(lines_sql: str) -> str:
    return f"(FROM {lines_sql} LEFT JOIN {ORDER_CITIES} USING (parent_order_id))"


def with_city_tier(source_sql: str) -> str:
    return f"""(
    SELECT placed.*, if(city_label IN ('Tier 1', 'Tier 2', 'Tier 3'), city_label, 'Tier 4+') AS delivery_city_tier
    FROM {source_sql} placed LEFT JOIN (FROM city_list WHERE list_name = 'tier') ON city_chn = delivery_city
)"""


def with_city_type(source_sql: str) -> str:
    return f"""(
    SELECT placed.*, ifnull(city_label, '4_others') AS city_type
    FROM {source_sql} placed LEFT JOIN (FROM city_list WHERE list_name = 'type') ON city_chn = delivery_city
)"""


ORDER_DELIVERY_CITIES_SQL = (
    f"SELECT * FROM {with_city_type(with_city_tier(ORDER_CITIES))}"
)

CITY_LINE_FACT_SQL = f"""
SELECT delivery_city, city_type, order_rrp_amount, payment_confirm_date, {SALES_PERIODS}
FROM {with_city_type(with_cities(with_retail_period(SALES_LINES)))}"""

_BY_CITY = ("city_type, delivery_city", "city_type != '4_others'")
FY_SALES_BY_CITY_TYPE_SQL = sales_report(CITY_LINE_FACT_SQL, "fy", "city_type")
YTD_SALES_BY_CITY_TYPE_SQL = sales_report(CITY_LINE_FACT_SQL, "ytd", "city_type")
FY_SALES_BY_CITY_SQL = sales_report(CITY_LINE_FACT_SQL, "fy", *_BY_CITY)
YTD_SALES_BY_CITY_SQL = sales_report(CITY_LINE_FACT_SQL, "ytd", *_BY_CITY)

CITY_REPORT_PACK_SQL = f"""
SELECT if(grouping(delivery_city) = 1, 'city_type', 'city') AS report, period, city_type, delivery_city,
       sum(order_rrp_amount)::DECIMAL(28, 2) AS total_sales
FROM (SELECT *, unnest([trans_period_fy, trans_period_ytd]) AS period FROM ({CITY_LINE_FACT_SQL}))
WHERE period IN ('2022_fy', '2023_fy', '2023_ytd', '2024_ytd')
GROUP BY period, city_type, ROLLUP (delivery_city)
HAVING report = 'city_type' OR city_type != '4_others'"""
