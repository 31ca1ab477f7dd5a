"""DuckDB SQL equivalents of the jobs in `video`."""

from tillworks.plans.lines_sql import (
    CUTOFF,
    IN_LAUNCH_WINDOW,
    IN_THIS_YTD,
    PRICE_TIER,
    VIDEO_MEMBER_LINES,
    with_retail_period,
    with_life_stages,
    with_products,
)

PAYMENTS = """(
    SELECT parent_order_id, payment_confirm_time, feed
    FROM (SELECT *, 'main' AS feed FROM order_line UNION ALL BY NAME SELECT *, 'b2b' AS feed FROM order_line_b2b)
    WHERE platformid = 'douyin' AND payment_confirm_time IS NOT NULL AND is_delivered = 'Y' AND is_gwp = 'N'
)"""
_THIS_YEARS_LINES = f"(SELECT *, belong_date_ext AS reg_date FROM {VIDEO_MEMBER_LINES} WHERE {IN_THIS_YTD})"
_LIFE_STAGE_LINES = with_life_stages(
    with_retail_period(_THIS_YEARS_LINES), VIDEO_MEMBER_LINES
)
_NOVELTY = f"""if(
    CASE eff_shopid WHEN 'dy-brand-store' THEN douyin_brand_launch_date
                    WHEN 'dy-family-store' THEN douyin_family_launch_date END {IN_LAUNCH_WINDOW},
    'y', 'n') AS novelty_flag_2024_ytd"""

SHOPPER_YEARS_SQL = f"SELECT DISTINCT eff_member_detail_id, trans_year FROM {with_retail_period(VIDEO_MEMBER_LINES)}"

ORDER_PAYMENT_TIME_SQL = f"""
SELECT parent_order_id, min(payment_confirm_time) AS payment_confirm_time
FROM {PAYMENTS} paid WHERE paid.payment_confirm_time < {CUTOFF} GROUP BY ALL"""

ORDER_RANK_SQL = f"""
SELECT eff_member_detail_id, parent_order_id, payment_confirm_time AS porder_time,
       row_number() OVER earlier AS rnk_in_life
FROM (SELECT DISTINCT eff_member_detail_id, parent_order_id FROM {VIDEO_MEMBER_LINES})
LEFT JOIN ({ORDER_PAYMENT_TIME_SQL}) USING (parent_order_id)
WINDOW earlier AS (PARTITION BY eff_member_detail_id ORDER BY payment_confirm_time NULLS LAST, parent_order_id)"""

PRODUCT_LABELS_SQL = f"""
SELECT parent_order_id, kyid, payment_confirm_date, sku_id, eff_shopid, adult_sku_flag, focus_sku_flag,
       rsp, {PRICE_TIER} AS rsp_tier, {_NOVELTY}
FROM {with_products(_THIS_YEARS_LINES)}"""

LIFE_STAGES_SQL = f"""
SELECT parent_order_id, kyid, payment_confirm_date, sku_id, belong_date_ext, trans_year, trans_month,
       reg_year, reg_month, life_stage_fy, life_stage_ytd
FROM {_LIFE_STAGE_LINES}"""

MEMBER_TABLE_SQL = f"""
SELECT kyid, payment_confirm_date, trans_year, trans_month, parent_order_id, rnk_in_life, piece_cnt,
       order_rrp_amount, sku_id, cn_line, sku_name, adult_sku_flag, focus_sku_flag, rsp, {PRICE_TIER} AS rsp_tier,
       trans_year || '_ytd' AS trans_period_ytd,
       belong_date_ext, reg_year, reg_month, life_stage_fy, life_stage_ytd, {_NOVELTY}
FROM {with_products(_LIFE_STAGE_LINES)}
LEFT JOIN (SELECT parent_order_id, rnk_in_life FROM ({ORDER_RANK_SQL})) USING (parent_order_id)"""
