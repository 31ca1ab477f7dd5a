"""DuckDB SQL equivalents of the jobs in `reconciliation`."""

from tillworks.plans.lines_sql import CUTOFF, sum_money
from tillworks.plans.video_sql import PAYMENTS

SALES_FILTER_WATERFALL_SQL = f"""
SELECT CASE WHEN (platformid = 'taobao') IS NOT TRUE THEN 'platform'
            WHEN (payment_confirm_time < {CUTOFF}) IS NOT TRUE THEN 'cutoff'
            WHEN (is_delivered = 'Y') IS NOT TRUE THEN 'delivery'
            WHEN (is_gwp_via_gmv = 'N') IS NOT TRUE THEN 'gift'
            WHEN (sku_gmv_price >= 59) IS NOT TRUE THEN 'paid_price'
            WHEN (sku_rrp_price > 0) IS NOT TRUE THEN 'list_price'
            WHEN kyid IS NULL THEN 'shopper'
            WHEN (is_member = 1) IS NOT TRUE THEN 'membership'
            ELSE 'kept' END AS outcome,
       (is_gwp = 'N') IS TRUE AS passes_is_gwp, count(*) AS line_count, {sum_money()} AS total_amount
FROM order_line GROUP BY ALL"""

VIDEO_SOURCE_RECONCILIATION_SQL = f"""
WITH booked AS (SELECT parent_order_id, count(*) AS bookings, min(date_id) AS booked_date FROM dy_line GROUP BY ALL),
paid AS (
    SELECT parent_order_id, count(*) FILTER (feed = 'main') AS main, count(*) FILTER (feed = 'b2b') AS b2b,
           min(payment_confirm_time)::DATE AS paid_date
    FROM {PAYMENTS} GROUP BY ALL
)
SELECT parent_order_id, ifnull(bookings, 0) AS booked_lines, ifnull(main, 0) AS main_lines, ifnull(b2b, 0) AS b2b_lines,
       booked_date, paid_date,
       CASE WHEN bookings IS NULL THEN 'not_booked' WHEN main IS NULL THEN 'no_payment'
            WHEN booked_date = paid_date THEN 'matched' ELSE 'date_differs' END AS status
FROM booked FULL JOIN paid USING (parent_order_id)"""
