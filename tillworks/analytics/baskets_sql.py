"""DuckDB SQL equivalents of the jobs in `baskets`."""

from tillworks.analytics.retention_sql import RANKED_LINES
from tillworks.plans.lines_sql import SALES_LINES, ratio

_BASKET_ITEMS = f"(SELECT DISTINCT parent_order_id AS basket, sku_id FROM {SALES_LINES} WHERE sku_id IS NOT NULL)"
_BASKET_COUNT = "(SELECT count(DISTINCT basket) FROM contents)"

BASKET_SKU_PAIRS_SQL = f"""
WITH contents AS (SELECT *, count(*) OVER (PARTITION BY sku_id) AS baskets FROM {_BASKET_ITEMS})
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS pair_baskets,
       count(*) / a.baskets AS confidence_a_to_b, count(*) / b.baskets AS confidence_b_to_a,
       count(*) * {_BASKET_COUNT} / (a.baskets * b.baskets) AS lift
FROM contents a JOIN contents b ON a.basket = b.basket AND a.sku_id < b.sku_id
GROUP BY 1, 2, a.baskets, b.baskets HAVING count(*) >= 2"""

FREQUENT_SKU_BUNDLES_SQL = f"""
WITH RECURSIVE contents AS {_BASKET_ITEMS},
found AS (
    SELECT basket, [sku_id] AS skus FROM contents
    UNION ALL
    SELECT basket, list_append(skus, sku_id)
    FROM found JOIN contents USING (basket) WHERE sku_id > skus[-1]
    QUALIFY count(*) OVER (PARTITION BY found.skus, sku_id) >= greatest(3, ceil({_BASKET_COUNT} / 10000))
)
SELECT array_to_string(skus, ',') AS bundle, len(skus)::INT AS sku_count, count(*) AS basket_count,
       count(*) / {_BASKET_COUNT} AS support
FROM found WHERE len(skus) > 1 GROUP BY skus"""

PRODUCT_LINE_TRANSITIONS_SQL = f"""
WITH bought AS (
    SELECT DISTINCT kyid, rnk_in_life, cn_line FROM {RANKED_LINES} JOIN product USING (sku_id) WHERE cn_line IS NOT NULL
)
SELECT *, {ratio("transitions", "sum(transitions) OVER (PARTITION BY from_line)")} AS share
FROM (
    SELECT this.cn_line AS from_line, later.cn_line AS to_line, count(*) AS transitions,
           count(DISTINCT this.kyid) AS shoppers
    FROM bought this JOIN bought later ON later.kyid = this.kyid AND later.rnk_in_life = this.rnk_in_life + 1
    GROUP BY 1, 2
)"""
