"""DuckDB SQL equivalents of the jobs in `resellers`.

These queries enumerate every pair of neighbours, so they are only suitable for small datasets.
"""

from tillworks.plans.lines_sql import SHOPPER_LINES, sum_money, ratio, sum_count
from tillworks.plans.members_sql import IS_SCALPER

SCALPER_SKU_EXPOSURE_SQL = f"""
SELECT sku_id, {sum_count("piece_cnt")} AS pieces, {sum_money()} AS total_sales,
       count(DISTINCT kyid) FILTER (listed) AS scalpers, {sum_count("piece_cnt", "listed")} AS scalper_pieces,
       {sum_money(where="NOT listed")} AS clean_sales, {ratio("scalper_pieces", "pieces")} AS scalper_share
FROM (SELECT *, {IS_SCALPER} AS listed FROM {SHOPPER_LINES}) WHERE sku_id IS NOT NULL GROUP BY 1"""

_ACCOUNTS = f"(SELECT DISTINCT kyid, {IS_SCALPER}::INT AS listed FROM order_line WHERE kyid != '')"


def _build_edges_sql(key_col: str) -> str:
    account_keys = f"(SELECT DISTINCT kyid, {key_col} FROM order_line WHERE kyid != '')"
    return f"SELECT a.kyid, b.kyid AS other FROM {account_keys} a JOIN {account_keys} b USING ({key_col}) WHERE a.kyid != b.kyid"


_NEIGHBOURS = f"({_build_edges_sql('parent_order_id')} UNION {_build_edges_sql('member_detail_id')})"

SHOPPER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE tied AS ({_build_edges_sql("member_detail_id")}),
reach AS (
    SELECT kyid, kyid AS origin FROM {_ACCOUNTS}
    UNION
    SELECT other, origin FROM reach JOIN tied USING (kyid)
),
named AS (SELECT kyid, min(origin) AS cluster_id FROM reach GROUP BY 1),
clusters AS (
    SELECT cluster_id, count(DISTINCT kyid) AS cluster_shoppers, count(DISTINCT member_detail_id) AS cluster_memberships
    FROM named JOIN order_line USING (kyid) GROUP BY 1
)
SELECT * FROM named JOIN clusters USING (cluster_id)"""

SCALPER_RING_DISTANCE_SQL = f"""
WITH RECURSIVE tied AS {_NEIGHBOURS},
reach (kyid, hops, nearest_scalper) USING KEY (kyid) AS (
    SELECT kyid, 0, kyid FROM {_ACCOUNTS} WHERE listed = 1
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_scalper) FROM reach JOIN tied USING (kyid)
    WHERE other NOT IN (SELECT kyid FROM recurring.reach) GROUP BY 1
)
SELECT * FROM reach"""

_RISK_ITERATION_CTES = ",".join(f"""
risk_{step + 1} AS (
    SELECT own.kyid, own.listed, count(other) AS neighbours,
           ifnull(0.5 * own.listed + 0.5 * avg(near.risk), own.listed) AS risk
    FROM accounts own LEFT JOIN tied USING (kyid) LEFT JOIN risk_{step} near ON near.kyid = other GROUP BY 1, 2
)""" for step in range(8))
SCALPER_RISK_SPREAD_SQL = f"""
WITH accounts AS {_ACCOUNTS}, tied AS {_NEIGHBOURS},
risk_0 AS (SELECT kyid, listed::DOUBLE AS risk FROM accounts), {_RISK_ITERATION_CTES}
SELECT * FROM risk_8"""
