"""DuckDB SQL equivalent of the price elasticity job in `demand`."""

from tillworks.plans.lines_sql import SALES_LINES

SKU_PRICE_ELASTICITY_SQL = f"""
WITH sku_weeks AS (
    SELECT sku_id, sum(piece_cnt) AS pieces, sum(sku_gmv_price::DECIMAL(28, 2) * piece_cnt) / pieces AS price
    FROM {SALES_LINES} WHERE sku_id IS NOT NULL AND piece_cnt > 0 GROUP BY sku_id, yearweek(payment_confirm_date)
),
fits AS (
    SELECT sku_id, count(*) AS weeks, covar_pop(ln(pieces), ln(price)) / var_pop(ln(price)) AS slope,
           avg(ln(pieces)) - slope * avg(ln(price)) AS level
    FROM sku_weeks GROUP BY 1
    HAVING weeks >= 8 AND count(DISTINCT pieces) > 1 AND round(max(price) / min(price), 12) > 1.01
)
SELECT sku_id, weeks, if(abs(slope) <= 1e-9, 0, slope) AS elasticity, if(abs(level) <= 1e-9, 0, level) AS intercept
FROM fits"""
