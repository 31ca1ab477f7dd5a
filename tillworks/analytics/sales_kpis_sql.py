"""DuckDB SQL equivalents of the jobs in `sales_kpis`."""

from tillworks.plans.city_sales_sql import with_cities, with_city_tier
from tillworks.plans.lines_sql import (
    CUTOFF,
    IN_LAST_YTD,
    IN_THIS_YTD,
    MEMBER_LINES,
    SALES_LINES,
    VIDEO_MEMBER_LINES,
    with_retail_period,
    sum_money,
    ratio,
    sum_count,
)
from tillworks.plans.marketplace_sql import LIFE_STAGE_LINES
from tillworks.plans.members_sql import with_demographics

_SHOPPER_AND_ORDER_COUNTS = (
    "count(DISTINCT kyid) AS shoppers, count(DISTINCT parent_order_id) AS order_count"
)

LIFE_STAGE_KPIS_SQL = f"""
SELECT trans_year, life_stage_fy, {_SHOPPER_AND_ORDER_COUNTS}, {sum_count("piece_cnt")} AS pieces, {sum_money()} AS total_sales,
       {ratio("total_sales", "order_count")} AS sales_per_order
FROM {LIFE_STAGE_LINES} WHERE trans_year IS NOT NULL GROUP BY 1, 2"""

YTD_LIFE_STAGE_GROWTH_SQL = f"""
SELECT life_stage_ytd, {sum_money(where=IN_LAST_YTD)} AS sales_2023, {sum_money(where=IN_THIS_YTD)} AS sales_2024,
       {ratio("sales_2024", "sales_2023")} - 1 AS growth
FROM {LIFE_STAGE_LINES} WHERE trans_year IS NOT NULL AND ({IN_LAST_YTD} OR {IN_THIS_YTD}) GROUP BY 1"""

CITY_TIER_KPIS_SQL = f"""
SELECT trans_year, delivery_city_tier, {_SHOPPER_AND_ORDER_COUNTS}, {sum_money()} AS total_sales,
       {ratio("total_sales", "shoppers")} AS sales_per_shopper
FROM {with_city_tier(with_cities(with_retail_period(MEMBER_LINES, "INNER")))} GROUP BY 1, 2"""

DEMOGRAPHIC_SALES_CUBE_SQL = f"""
SELECT ifnull(sex, 'all') AS gender, ifnull(decade, 'all') AS age_band, ifnull(parent, 'all') AS has_kid,
       count(DISTINCT kyid) AS shoppers, {sum_money()} AS total_sales
FROM (
    SELECT kyid, order_rrp_amount, gender AS sex, has_kid AS parent,
           if(birthday <= DATE '2024-01-28', (age - age % 10)::TEXT, 'unknown') AS decade
    FROM {with_demographics(MEMBER_LINES)}
) GROUP BY CUBE (sex, decade, parent) HAVING count(*) > 0"""

_BOTH_CHANNELS = f"""(
    SELECT 'marketplace' AS channel, payment_confirm_date, order_rrp_amount, is_member = 1 AND kyid IS NOT NULL AS own
    FROM {SALES_LINES}
    UNION ALL
    SELECT 'video', date_id, order_rrp_amount, mbr_purchase_flag_ext = 1 AND eff_member_detail_id IS NOT NULL
    FROM dy_line WHERE date_id < {CUTOFF}
)"""
MEMBER_SALES_SHARE_SQL = f"""
SELECT channel, trans_year, trans_month, {sum_money()} AS total_sales, {sum_money(where="own")} AS member_sales,
       {ratio("member_sales", "total_sales")} AS member_share
FROM {with_retail_period(_BOTH_CHANNELS, "INNER")} GROUP BY 1, 2, 3"""

VIDEO_STORE_KPIS_SQL = f"""
SELECT eff_shopid, trans_year, trans_month, {_SHOPPER_AND_ORDER_COUNTS}, {sum_money()} AS total_sales,
       count(DISTINCT kyid) FILTER (cur_date IS NOT NULL) AS new_shoppers,
       {sum_money(where="cur_date IS NOT NULL")} AS new_sales
FROM {with_retail_period(VIDEO_MEMBER_LINES, "INNER")}
LEFT JOIN retail_calendar ON cur_date = belong_date_ext AND cur_year = trans_year AND cur_month = trans_month
GROUP BY 1, 2, 3"""

CROSS_PLATFORM_MEMBERS_SQL = f"""
WITH marketplace AS (
    SELECT member_detail_id::TEXT AS member_id, min(payment_confirm_date) AS since, {sum_money()} AS spend
    FROM {MEMBER_LINES} WHERE member_detail_id IS NOT NULL GROUP BY 1
),
video AS (
    SELECT kyid AS member_id, min(date_id) AS since, {sum_money()} AS spend FROM {VIDEO_MEMBER_LINES} GROUP BY 1
)
SELECT member_id, marketplace.since AS marketplace_first_date, video.since AS video_first_date,
       ifnull(marketplace.spend, 0) AS marketplace_sales, ifnull(video.spend, 0) AS video_sales,
       coalesce(['video_first', 'same_day', 'marketplace_first'][2 + sign(video.since - marketplace.since)],
                if(video.since IS NULL, 'marketplace_only', 'video_only')) AS channel_path
FROM marketplace FULL JOIN video USING (member_id)"""

YTD_MONTH_END_BACKFILL_SQL = f"""
WITH lines AS {with_retail_period(SALES_LINES, "INNER")},
to_date AS (
    SELECT month_end.trans_year, month_end.trans_month, {sum_money()} AS ytd_sales,
           count(DISTINCT parent_order_id) AS ytd_orders, count(DISTINCT kyid) FILTER (is_member = 1) AS ytd_members
    FROM (SELECT DISTINCT trans_year, trans_month FROM lines) month_end
    JOIN lines ON lines.trans_year = month_end.trans_year AND lines.trans_month <= month_end.trans_month
    GROUP BY 1, 2
)
SELECT this.*, earlier.ytd_sales AS prior_ytd_sales
FROM to_date this
LEFT JOIN to_date earlier ON earlier.trans_year = this.trans_year - 1 AND earlier.trans_month = this.trans_month"""
