"""DuckDB SQL equivalents of the jobs in `feed_quality`."""

from tillworks.plans.lines_sql import SALES_LINES, with_retail_period, sum_money, ratio

CALENDAR_GAP_AUDIT_SQL = f"""
SELECT payment_confirm_date, count(*) AS line_count, {sum_money()} AS unreported_sales
FROM {SALES_LINES} WHERE payment_confirm_date NOT IN (SELECT cur_date FROM retail_calendar) GROUP BY 1"""

RESENT_LINE_AUDIT_SQL = f"""
WITH lines AS (SELECT * EXCLUDE (load_time) FROM {with_retail_period(SALES_LINES, "INNER")}),
sent AS (SELECT trans_year, trans_month, count(*) AS n, {sum_money()} AS amount FROM lines GROUP BY 1, 2),
once AS (
    SELECT trans_year, trans_month, count(*) AS n, {sum_money()} AS amount FROM (SELECT DISTINCT * FROM lines) GROUP BY 1, 2
)
SELECT trans_year, trans_month, sent.n AS line_count, sent.n - once.n AS resent_lines, sent.amount AS total_sales,
       (sent.amount - once.amount)::DECIMAL(28, 2) AS resent_sales,
       {ratio("resent_sales", "total_sales")} AS resent_share
FROM sent JOIN once USING (trans_year, trans_month)"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH classes AS (
    SELECT year(payment_confirm_date)::INT AS payment_year,
           list_max([0] || [d FOR d IN [1, 2, 4, 8, 31, 91, 366] IF d <= load_time::DATE - payment_confirm_date])
               AS delay_from_days,
           count(*) AS line_count, {sum_money()} AS total_sales
    FROM {SALES_LINES} GROUP BY 1, 2
)
SELECT *, {ratio("sum(total_sales) OVER (yearly ORDER BY delay_from_days)", "sum(total_sales) OVER yearly")}
          AS arrived_share
FROM classes WINDOW yearly AS (PARTITION BY payment_year)"""

SCALPER_LIST_AUDIT_SQL = r"""
SELECT tmall_order_id,
       CASE WHEN ifnull(trim(id, ' '), '') = '' THEN 'blank'
            WHEN id LIKE ' %' OR id LIKE '% ' THEN 'padded'
            WHEN regexp_matches(id, '\d[Ee]\+?\d') THEN 'exponent_form'
            WHEN regexp_matches(id, '\d{6}\D+\d{6}') THEN 'several_ids'
            ELSE 'unknown_order' END AS problem,
       count(*) AS cell_count
FROM (SELECT *, replace(tmall_order_id, ',', '') AS id FROM scalper_order)
ANTI JOIN order_line ON platform_order_id = id GROUP BY 1, 2"""
