"""DuckDB reference query for the `daily_sales` job."""

from tillworks.plans.lines_sql import SALES_LINES, sum_money

DAILY_SALES_RESTATEMENT_SQL = f"""
SELECT payment_confirm_date, if(bool_or(early), {sum_money(where="early")}, NULL) AS previous_sales,
       {sum_money()} AS total_sales, count(*) FILTER (NOT early) AS added_lines,
       CASE WHEN bool_and(early) THEN 'unchanged' WHEN bool_or(early) THEN 'restated' ELSE 'new' END AS change_type
FROM (SELECT *, load_time < DATE '2024-01-01' AS early FROM {SALES_LINES}) GROUP BY 1"""
