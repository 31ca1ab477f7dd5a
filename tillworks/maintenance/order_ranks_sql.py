"""DuckDB reference query for the `order_ranks` job. Derives the changes by comparing two full rebuilds."""

from tillworks.plans.lines_sql import HISTORY_LINES
from tillworks.plans.marketplace_sql import ORDER_RANK_SQL

ORDER_RANK_INCREMENTAL_MERGE_SQL = f"""
WITH stored AS (
    SELECT kyid, parent_order_id, min(payment_confirm_time) AS previous_time,
           rank() OVER (PARTITION BY kyid ORDER BY previous_time, parent_order_id) AS previous_rank
    FROM {HISTORY_LINES} WHERE load_time < DATE '2024-01-01' GROUP BY 1, 2
)
SELECT kyid, parent_order_id, porder_time, rnk_in_life, previous_rank,
       CASE WHEN previous_rank IS NULL THEN 'inserted'
            WHEN (porder_time, rnk_in_life) = (previous_time, previous_rank) THEN 'unchanged'
            ELSE 'updated' END AS change_type
FROM ({ORDER_RANK_SQL}) LEFT JOIN stored USING (kyid, parent_order_id)"""
