"""DuckDB reference queries for the jobs in `product_sales`."""

from tillworks.plans.lines_sql import (
    SALES_PERIODS,
    SHOPPER_LINES,
    with_retail_period,
    sales_report,
    with_products,
)

SKU_LINE_FACT_SQL = f"""
SELECT kyid, payment_confirm_date, trans_year, trans_month, payment_confirm_time, parent_order_id, piece_cnt,
       order_rrp_amount, sku_id, cn_line, sku_name, adult_sku_flag, focus_sku_flag, {SALES_PERIODS}
FROM {with_products(with_retail_period(SHOPPER_LINES))}"""

FY_SALES_BY_PRODUCT_LINE_SQL = sales_report(SKU_LINE_FACT_SQL, "fy", "cn_line")
YTD_SALES_BY_PRODUCT_LINE_SQL = sales_report(SKU_LINE_FACT_SQL, "ytd", "cn_line")
FY_SALES_BY_FOCUS_SKU_SQL = sales_report(
    SKU_LINE_FACT_SQL, "fy", "sku_id", "focus_sku_flag = 'y'"
)
YTD_SALES_BY_FOCUS_SKU_SQL = sales_report(
    SKU_LINE_FACT_SQL, "ytd", "sku_id", "focus_sku_flag = 'y'"
)
FY_SALES_BY_ADULT_FLAG_SQL = sales_report(SKU_LINE_FACT_SQL, "fy", "adult_sku_flag")
YTD_SALES_BY_ADULT_FLAG_SQL = sales_report(SKU_LINE_FACT_SQL, "ytd", "adult_sku_flag")
FY_SALES_TOTAL_SQL = sales_report(SKU_LINE_FACT_SQL, "fy")
YTD_SALES_TOTAL_SQL = sales_report(SKU_LINE_FACT_SQL, "ytd")

SKU_REPORT_PACK_SQL = f"""
WITH per_period AS (SELECT *, unnest([trans_period_fy, trans_period_ytd]) AS period FROM ({SKU_LINE_FACT_SQL})),
per_report AS (
    SELECT *, unnest(['product_line', 'focus_sku', 'adult_flag', 'total']) AS report,
           unnest([cn_line, sku_id::TEXT, adult_sku_flag, NULL]) AS group_value
    FROM per_period WHERE period IN ('2022_fy', '2023_fy', '2023_ytd', '2024_ytd')
)
SELECT report, period, group_value, sum(order_rrp_amount)::DECIMAL(28, 2) AS total_sales
FROM per_report WHERE report != 'focus_sku' OR focus_sku_flag = 'y'
GROUP BY ALL"""
