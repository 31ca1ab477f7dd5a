"""DuckDB reference queries for the jobs in `marketplace`."""

from tillworks.plans.city_sales_sql import with_cities, with_city_tier, with_city_type
from tillworks.plans.lines_sql import (
    HISTORY_LINES,
    IN_LAUNCH_WINDOW,
    MEMBER_LINES,
    PRICE_TIER,
    SALES_PERIODS,
    with_retail_period,
    with_life_stages,
    with_products,
)
from tillworks.plans.members_sql import IS_SCALPER, REGISTRATIONS, with_demographics

SHOPPER_YEARS_SQL = (
    f"SELECT DISTINCT kyid, trans_year FROM {with_retail_period(HISTORY_LINES)}"
)

ORDER_RANK_SQL = f"""
SELECT kyid, parent_order_id, min(payment_confirm_time) AS porder_time,
       row_number() OVER (PARTITION BY kyid ORDER BY min(payment_confirm_time), parent_order_id) AS rnk_in_life
FROM {HISTORY_LINES} GROUP BY kyid, parent_order_id"""

LIFE_STAGE_LINES = with_life_stages(
    f"(FROM {with_retail_period(MEMBER_LINES)} LEFT JOIN {REGISTRATIONS} USING (kyid))",
    HISTORY_LINES,
)
LAUNCHED_SAME_YEAR = "EXISTS (FROM retail_calendar WHERE cur_date = cn_tm_launch_date AND cur_year = trans_year)"
_NOVELTY = f"""
    cn_tm_launch_date AS launch_date, if({LAUNCHED_SAME_YEAR}, 'y', 'n') AS novelty_flag_fy,
    if(cn_tm_launch_date {IN_LAUNCH_WINDOW}, 'y', 'n') AS novelty_flag_2024_ytd"""
_PROFILE = f"gender, birthday, age, has_kid, if({IS_SCALPER}, 'y', 'n') AS scalper_flag"

PRODUCT_LABELS_SQL = f"""
SELECT parent_order_id, kyid, payment_confirm_time, sku_id, adult_sku_flag, focus_sku_flag,
       rsp, {PRICE_TIER} AS rsp_tier, {_NOVELTY}
FROM {with_products(with_retail_period(MEMBER_LINES))}"""

LIFE_STAGES_SQL = f"""
SELECT parent_order_id, kyid, payment_confirm_time, sku_id, trans_year, trans_month,
       tm_reg_time, reg_year, reg_month, life_stage_fy, life_stage_ytd
FROM {LIFE_STAGE_LINES}"""

MEMBER_PROFILES_SQL = f"""
SELECT parent_order_id, kyid, member_detail_id, sku_id, {_PROFILE} FROM {with_demographics(MEMBER_LINES)}"""

MEMBER_TABLE_SQL = f"""
WITH buyers AS {with_demographics(LIFE_STAGE_LINES)},
placed AS {with_city_type(with_city_tier(with_cities("buyers")))},
ranks AS (SELECT parent_order_id, rnk_in_life FROM ({ORDER_RANK_SQL}))
SELECT kyid, member_detail_id, payment_confirm_date, trans_year, trans_month, payment_confirm_time,
       parent_order_id, rnk_in_life, piece_cnt, order_rrp_amount,
       sku_id, cn_line, sku_name, adult_sku_flag, focus_sku_flag, rsp, {PRICE_TIER} AS rsp_tier,
       delivery_city, delivery_city_tier, city_type, {SALES_PERIODS},
       tm_reg_time, reg_year, reg_month, life_stage_fy, life_stage_ytd, {_PROFILE}, {_NOVELTY}
FROM {with_products("placed")} LEFT JOIN ranks USING (parent_order_id)"""
