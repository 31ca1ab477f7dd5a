"""DuckDB reference query for the `order_headers` job."""

ORDER_HEAD_UPSERT_SQL = """
SELECT DISTINCT ON (parent_order_id) parent_order_id, city, payment_confirm_time, load_time,
       min(load_time) OVER (PARTITION BY parent_order_id) AS first_load_time
FROM order_head ORDER BY load_time DESC, city DESC NULLS LAST, payment_confirm_time DESC NULLS LAST"""
