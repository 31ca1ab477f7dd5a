"""DuckDB SQL equivalents of the jobs in `products`."""

from tillworks.plans.city_sales_sql import with_cities
from tillworks.plans.lines_sql import (
    MEMBER_LINES,
    PRICE_TIER,
    SALES_LINES,
    SHOPPER_LINES,
    with_retail_period,
    sum_money,
    ratio,
    sum_count,
)
from tillworks.plans.marketplace_sql import LAUNCHED_SAME_YEAR

PRICE_TIER_MIX_SQL = f"""
WITH lines AS (
    SELECT *, if(sku_id::TEXT IN (SELECT sku_id FROM sku_list WHERE list_name = 'adult'), 'y', 'n') AS adult_sku_flag
    FROM {with_retail_period(MEMBER_LINES, "INNER")} LEFT JOIN product USING (sku_id)
),
tiers AS (
    SELECT trans_year, adult_sku_flag, {PRICE_TIER} AS rsp_tier, {sum_count("piece_cnt")} AS pieces,
           {sum_money()} AS total_sales
    FROM lines GROUP BY 1, 2, 3
)
SELECT *, {ratio("total_sales", "sum(total_sales) OVER (PARTITION BY trans_year)")} AS sales_share FROM tiers"""

NOVELTY_SALES_SHARE_SQL = f"""
SELECT trans_year, cn_line, {sum_money()} AS total_sales, {sum_money(where="novel")} AS novelty_sales,
       count(DISTINCT sku_id) FILTER (novel) AS novelty_skus, {ratio("novelty_sales", "total_sales")} AS novelty_share
FROM (SELECT *, {LAUNCHED_SAME_YEAR} AS novel FROM {with_retail_period(MEMBER_LINES, "INNER")} LEFT JOIN product USING (sku_id))
GROUP BY 1, 2"""

TOP_SKUS_PER_CITY_SQL = f"""
SELECT trans_year, delivery_city,
       row_number() OVER (PARTITION BY trans_year, delivery_city ORDER BY total_sales DESC, sku_id)::INT AS sales_rank,
       sku_id, total_sales
FROM (
    SELECT trans_year, delivery_city, sku_id, {sum_money()} AS total_sales
    FROM {with_cities(with_retail_period(SALES_LINES, "INNER"))} WHERE delivery_city IS NOT NULL AND sku_id IS NOT NULL GROUP BY ALL
) QUALIFY sales_rank <= 10"""

LAUNCH_SALES_CURVE_SQL = f"""
WITH launches AS (SELECT sku_id, min(cn_tm_launch_date) AS launch FROM product GROUP BY 1),
lines AS (
    SELECT *, floor((payment_confirm_date - launch) / 7)::INT AS launch_week,
           row_number() OVER (PARTITION BY sku_id, kyid ORDER BY payment_confirm_time) AS purchase
    FROM {SHOPPER_LINES} JOIN launches USING (sku_id) WHERE launch IS NOT NULL
)
SELECT sku_id, launch_week, {sum_money()} AS total_sales,
       sum(total_sales) OVER (PARTITION BY sku_id ORDER BY launch_week)::DECIMAL(28, 2) AS cumulative_sales,
       count(*) FILTER (purchase = 1) AS first_buyers
FROM lines GROUP BY 1, 2"""

FOCUS_WINDOW_UPLIFT_SQL = f"""
WITH days AS (
    SELECT DISTINCT sku_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
    FROM sku_list WHERE list_name = 'focus' AND sku_id IS NOT NULL
),
runs AS (SELECT *, day - row_number() OVER (PARTITION BY sku_id ORDER BY day)::INT AS run FROM days),
spells AS (
    SELECT sku_id, min(day) AS spell_start, max(day) AS spell_end, count(*)::INT AS days FROM runs GROUP BY sku_id, run
)
SELECT spells.sku_id, spell_start, spell_end,
       {sum_money(where="payment_confirm_date BETWEEN spell_start AND spell_end")} AS focus_sales,
       {sum_money(where="payment_confirm_date BETWEEN spell_start - days AND spell_start - 1")} AS before_sales,
       {ratio("focus_sales", "before_sales")} AS sales_ratio
FROM spells LEFT JOIN {SHOPPER_LINES} line ON line.sku_id::TEXT = spells.sku_id GROUP BY 1, 2, 3"""
