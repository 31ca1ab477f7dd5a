"""DuckDB SQL equivalents of the jobs in `member_value`."""

from tillworks.plans.lines_sql import (
    CUTOFF,
    MEMBER_LINES,
    with_retail_period,
    sum_money,
    ratio,
)

RFM_METRICS_SQL = f"""
SELECT kyid, ({CUTOFF} - max(payment_confirm_date))::INT AS recency_days,
       count(DISTINCT parent_order_id) AS order_count, {sum_money()} AS total_sales
FROM {MEMBER_LINES} GROUP BY 1"""

MEMBER_RFM_SCORES_SQL = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
          (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
          (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INT AS monetary_score
FROM ({RFM_METRICS_SQL})"""

MEMBER_SALES_CONCENTRATION_SQL = f"""
WITH spends AS (SELECT trans_year, {sum_money()} AS spend FROM {with_retail_period(MEMBER_LINES, "INNER")} GROUP BY trans_year, kyid),
placed AS (
    SELECT *, ceil(100 * row_number() OVER (yearly ORDER BY spend DESC) / count(*) OVER yearly)::INT AS top_percent
    FROM spends WINDOW yearly AS (PARTITION BY trans_year)
)
SELECT *, {ratio("sum(total_sales) OVER (yearly ORDER BY top_percent)", "sum(total_sales) OVER yearly")}
          AS cumulative_share
FROM (SELECT trans_year, top_percent, count(*) AS shoppers, {sum_money("spend")} AS total_sales FROM placed GROUP BY 1, 2)
WINDOW yearly AS (PARTITION BY trans_year)"""
