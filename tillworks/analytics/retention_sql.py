"""DuckDB SQL equivalents of the jobs in `retention`."""

from tillworks.plans.lines_sql import (
    CUTOFF,
    HISTORY_LINES,
    MEMBER_LINES,
    SHOPPER_LINES,
    with_retail_period,
    sum_money,
    ratio,
)
from tillworks.plans.marketplace_sql import ORDER_RANK_SQL, SHOPPER_YEARS_SQL
from tillworks.plans.members_sql import FIRST_REGISTRATION_SQL

RANKED_LINES = (
    f"(FROM {HISTORY_LINES} JOIN ({ORDER_RANK_SQL}) USING (kyid, parent_order_id))"
)

RECRUITING_SKUS_SQL = f"""
WITH lines AS {RANKED_LINES},
recruited AS (SELECT DISTINCT sku_id, kyid FROM lines WHERE rnk_in_life = 1 AND sku_id IS NOT NULL),
later AS (SELECT kyid, {sum_money()} AS spend FROM lines WHERE rnk_in_life > 1 GROUP BY 1)
SELECT sku_id, count(*) AS recruits, count(spend) AS repeaters, {ratio("repeaters", "recruits")} AS repeat_rate,
       {sum_money("spend")} AS later_sales
FROM recruited LEFT JOIN later USING (kyid) GROUP BY 1"""

REPEAT_PURCHASE_LADDER_SQL = f"""
WITH ranks AS ({ORDER_RANK_SQL})
SELECT least(this.rnk_in_life, 10)::INT AS order_step, count(*) AS order_count, count(later.kyid) AS followed_count,
       {ratio("followed_count", "order_count")} AS follow_rate,
       median((later.porder_time::DATE - this.porder_time::DATE)::DOUBLE) AS median_gap_days
FROM ranks this LEFT JOIN ranks later ON later.kyid = this.kyid AND later.rnk_in_life = this.rnk_in_life + 1
GROUP BY 1"""

COHORT_RETENTION_MATRIX_SQL = f"""
WITH lines AS {with_retail_period(HISTORY_LINES, "INNER")},
firsts AS (
    SELECT DISTINCT ON (kyid) kyid, trans_year AS cohort_year, trans_month AS cohort_month FROM lines ORDER BY 2, 3
),
cohorts AS (SELECT *, count(*) OVER (PARTITION BY cohort_year, cohort_month) AS cohort_size FROM firsts)
SELECT cohort_year, cohort_month, 12 * (trans_year - cohort_year) + trans_month - cohort_month AS months_since,
       count(DISTINCT kyid) AS active_shoppers, {sum_money()} AS total_sales, cohort_size,
       {ratio("active_shoppers", "cohort_size")} AS retention
FROM lines JOIN cohorts USING (kyid) GROUP BY 1, 2, 3, cohort_size"""

ANNUAL_SHOPPER_FLOW_SQL = f"""
WITH active AS (FROM ({SHOPPER_YEARS_SQL}) WHERE trans_year IS NOT NULL),
visits AS (SELECT *, trans_year - lag(trans_year) OVER (PARTITION BY kyid ORDER BY trans_year) AS gap FROM active),
years AS (
    SELECT trans_year, count(*) FILTER (gap IS NULL) AS first_time, count(*) FILTER (gap = 1) AS retained,
           count(*) FILTER (gap > 1) AS reactivated
    FROM visits GROUP BY 1
),
openings AS (SELECT trans_year + 1 AS trans_year, count(*) AS opening FROM active GROUP BY 1)
SELECT years.*, ifnull(opening, 0) - retained AS lapsed, {ratio("retained", "opening")} AS retention_rate
FROM years LEFT JOIN openings USING (trans_year)"""

REGISTRATION_CONVERSION_SQL = f"""
SELECT reg_year, reg_month, count(DISTINCT kyid) AS registered,
       count(DISTINCT kyid) FILTER (wait < 0) AS bought_before,
       count(DISTINCT kyid) FILTER (wait >= 0) AS bought_after,
       count(DISTINCT kyid) FILTER (wait >= 0 AND wait < 720 * 3600e6) AS bought_within_30d
FROM (
    SELECT *, epoch_us(payment_confirm_time) - epoch_us(tm_reg_time) AS wait
    FROM ({FIRST_REGISTRATION_SQL}) LEFT JOIN {SHOPPER_LINES} USING (kyid) WHERE kyid IS NOT NULL
) GROUP BY 1, 2"""

ROLLING_ACTIVE_MEMBERS_SQL = f"""
SELECT cur_date, count(DISTINCT kyid) FILTER (payment_confirm_date > cur_date - 30) AS active_30d,
       count(DISTINCT kyid) AS active_365d
FROM retail_calendar LEFT JOIN {MEMBER_LINES} ON payment_confirm_date BETWEEN cur_date - 364 AND cur_date
WHERE cur_date < {CUTOFF} GROUP BY 1"""
