"""DuckDB queries for the expected output of each streaming job after all input has been processed."""

from tillworks.plans.lines_sql import (
    LIVE_SALES_LINES,
    with_retail_period,
    sum_money,
    sum_count,
    with_products,
)
from tillworks.plans.video_sql import PAYMENTS

DAILY_SALES_SQL = f"""
SELECT payment_confirm_date, cn_line, count(*) AS line_count, {sum_count("piece_cnt")} AS pieces, {sum_money()} AS total_sales
FROM {LIVE_SALES_LINES} LEFT JOIN product USING (sku_id) WHERE kyid IS NOT NULL GROUP BY 1, 2"""

SKU_LINE_LABELS_SQL = f"""
SELECT parent_order_id, kyid, payment_confirm_time, sku_id, order_rrp_amount, cn_line, adult_sku_flag, focus_sku_flag,
       trans_year, trans_month
FROM {with_products(with_retail_period(LIVE_SALES_LINES))} WHERE kyid IS NOT NULL"""

LINE_DEDUPE_SQL = "SELECT DISTINCT * EXCLUDE (load_time) FROM order_line"

LINE_CITY_JOIN_SQL = f"""
SELECT line.parent_order_id, sku_id, order_rrp_amount, line.load_time AS line_load_time,
       city AS delivery_city, head.load_time AS head_load_time
FROM {LIVE_SALES_LINES} line
LEFT JOIN order_head head ON head.parent_order_id = line.parent_order_id
     AND abs(epoch_us(head.load_time) - epoch_us(line.load_time)) <= 72 * 3600e6"""

MEMBER_TOTALS_UPSERT_SQL = f"""
SELECT kyid, min(payment_confirm_time) AS first_payment_time, max(payment_confirm_time) AS last_payment_time,
       first(parent_order_id ORDER BY payment_confirm_time, parent_order_id) AS first_order_id,
       count(DISTINCT parent_order_id) AS order_count, {sum_money()} AS total_sales
FROM {LIVE_SALES_LINES} WHERE kyid IS NOT NULL AND is_member = 1 GROUP BY 1"""

ORDER_BURSTS_SQL = f"""
WITH gaps AS (
    SELECT *, epoch_us(payment_confirm_time) - epoch_us(lag(payment_confirm_time) OVER by_time) AS gap
    FROM order_line WHERE platformid = 'taobao' AND kyid IS NOT NULL AND payment_confirm_time IS NOT NULL
    WINDOW by_time AS (PARTITION BY kyid ORDER BY payment_confirm_time)
),
sessions AS (
    SELECT *, count(*) FILTER (gap > 600e6) OVER (PARTITION BY kyid ORDER BY payment_confirm_time) AS session FROM gaps
)
SELECT kyid, min(payment_confirm_time) AS burst_start, max(payment_confirm_time) AS burst_end,
       count(DISTINCT parent_order_id) AS order_count, {sum_count("piece_cnt")} AS pieces
FROM sessions GROUP BY kyid, session HAVING order_count >= 3"""

VIDEO_PAYMENT_TIME_SQL = f"""
SELECT parent_order_id, min(payment_confirm_time) AS payment_confirm_time,
       if(count(DISTINCT feed) = 2, 'both', min(feed)) AS feeds
FROM {PAYMENTS} GROUP BY 1"""
