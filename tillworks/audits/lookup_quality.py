"""Data quality audits for lookup joins: duplicate join keys, fan-out and unmatched order lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    unix_date,
    when,
)

from tillworks.functions.measures import sum_sales, total
from tillworks.operators.intervals import compute_coverage
from tillworks.operators.lookups import listed_skus
from tillworks.operators.sizing import broadcast_if_small
from tillworks.plans.city_sales import order_cities, paid_headers
from tillworks.plans.lines import member_lines, sales_lines
from tillworks.plans.members import account_bindings
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.warehouse import read_tables


def _count_rows_by_key(
    df: DataFrame, key: str, count_col: str = "match_count"
) -> DataFrame:
    return df.groupBy(key).agg(count("*").alias(count_col))


def lookup_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find join keys that can match multiple lookup rows and cause fan-out, including keys with no sales."""
    tables = read_tables(
        spark, source, "product", "sku_list", "city_list", "order_head", "order_line"
    )

    def filter_by_list(df: DataFrame, list_name: str) -> DataFrame:
        return df.filter(col("list_name") == list_name)

    focus_df = compute_coverage(filter_by_list(tables.sku_list, "focus"), "sku_id")
    cities_df = tables.order_head.select("parent_order_id", "city").distinct()
    shoppers_df = (
        tables.order_line.select("parent_order_id", "kyid")
        .dropna(subset="kyid")
        .distinct()
    )
    match_counts = {
        "product": _count_rows_by_key(tables.product, "sku_id"),
        "adult": _count_rows_by_key(filter_by_list(tables.sku_list, "adult"), "sku_id"),
        "focus": focus_df.groupBy("sku_id").agg(F.max("depth").alias("match_count")),
        "tier": _count_rows_by_key(
            filter_by_list(tables.city_list, "tier"), "city_chn"
        ),
        "type": _count_rows_by_key(
            filter_by_list(tables.city_list, "type"), "city_chn"
        ),
        "order_city": _count_rows_by_key(cities_df, "parent_order_id"),
        "order_shopper": _count_rows_by_key(shoppers_df, "parent_order_id"),
    }
    labelled_dfs = (
        df.select(
            lit(name).alias("lookup_name"),
            df[0].cast("string").alias("key_value"),
            "match_count",
        )
        for name, df in match_counts.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs).filter(
        col("key_value").isNotNull() & (col("match_count") > 1)
    )


def _summarise_fanout(df: DataFrame, *lookups: str) -> DataFrame:
    """Return fan-out metrics per lookup. `df` needs `lines`, `amount` and a match count named after each lookup."""

    def build_metrics(lookup: str) -> Column:
        extra_matches = col(lookup) - 1
        has_fanout = col(lookup) > 1
        return struct(
            lit(lookup).alias("lookup_name"),
            sum_sales("amount").alias("true_sales"),
            total("lines", has_fanout).alias("multiplied_lines"),
            total(extra_matches * col("lines"), has_fanout).alias("extra_rows"),
            sum_sales(extra_matches * col("amount"), has_fanout).alias("extra_sales"),
        )

    return df.agg(array(*map(build_metrics, lookups)).alias("lookups")).select(
        inline("lookups")
    )


def sales_fanout_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the extra rows and sales caused by join fan-out, for each lookup independently.

    Match counts are pre-aggregated per key, so the audit's own joins do not duplicate order lines.
    """
    tables = read_tables(
        spark, source, "order_line", "product", "sku_list", "order_head"
    )
    lines_df = sales_lines(tables.order_line, settings)
    agg_exprs = (count("*").alias("lines"), F.sum("order_rrp_amount").alias("amount"))

    focus_df = compute_coverage(listed_skus(tables.sku_list, "focus"), "sku_id")
    focus_df = focus_df.withColumnsRenamed({"sku_id": "focus_sku", "depth": "focus"})
    in_focus_window = unix_date("payment_confirm_date").between(
        col("first_day"), col("last_day")
    )
    sku_matches_df = (
        lines_df.join(
            broadcast_if_small(_count_rows_by_key(tables.product, "sku_id", "product")),
            "sku_id",
            "left",
        )
        .join(
            broadcast_if_small(
                _count_rows_by_key(
                    listed_skus(tables.sku_list, "adult"), "sku_id", "adult"
                )
            ),
            "sku_id",
            "left",
        )
        .join(
            broadcast_if_small(focus_df),
            (col("sku_id") == col("focus_sku")) & in_focus_window,
            "left",
        )
        .groupBy("product", "adult", "focus")
        .agg(*agg_exprs)
    )
    city_counts_df = _count_rows_by_key(
        order_cities(tables.order_head, settings), "parent_order_id", "order_city"
    )
    order_matches_df = (
        lines_df.groupBy("parent_order_id")
        .agg(*agg_exprs)
        .join(city_counts_df, "parent_order_id", "left")
    )
    return _summarise_fanout(sku_matches_df, "product", "adult", "focus").unionByName(
        _summarise_fanout(order_matches_df, "order_city")
    )


def unmatched_lookup_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the member order lines with no match in each lookup and sum their sales.

    Order line keys and lookup keys are unioned and matched in a single aggregation.
    """
    tables = read_tables(
        spark,
        source,
        "order_line",
        "product",
        "retail_calendar",
        "order_head",
        "crm_member",
        "member_bind",
    )
    lookups = {
        "product": ("sku_id", tables.product.select("sku_id")),
        "calendar": ("payment_confirm_date", tables.retail_calendar.select("cur_date")),
        "header": (
            "parent_order_id",
            paid_headers(tables.order_head, settings).select("parent_order_id"),
        ),
        "member": ("member_detail_id", tables.crm_member.select("id")),
        "registration": (
            "kyid",
            account_bindings(tables.member_bind, settings).select("kyid"),
        ),
    }

    def tag_key(name: str, key: Column) -> list[Column]:
        return [lit(name).alias("lookup_name"), key.cast("string").alias("key")]

    line_keys = array(
        *(struct(*tag_key(name, col(column))) for name, (column, _) in lookups.items())
    )
    line_keys_df = member_lines(tables.order_line, settings).select(
        inline(line_keys), lit(1).alias("lines"), "order_rrp_amount"
    )
    lookup_key_dfs = [
        df.select(*tag_key(name, df[0]), lit(1).alias("offers"))
        for name, (_, df) in lookups.items()
    ]
    lookup_names_df = spark.range(0, 1, 1, 1).select(
        explode(lit(list(lookups))).alias("lookup_name")
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [line_keys_df, *lookup_key_dfs, lookup_names_df],
    )
    key_stats_df = combined_df.groupBy("lookup_name", "key").agg(
        count("lines").alias("lines"),
        count("offers").alias("offers"),
        F.sum("order_rrp_amount").alias("amount"),
    )
    is_unmatched = (col("offers") == 0) | col("key").isNull()
    return key_stats_df.groupBy("lookup_name").agg(
        total("lines").alias("line_count"),
        total("lines", is_unmatched).alias("unmatched_lines"),
        count(when(is_unmatched, col("key"))).alias("unmatched_keys"),
        sum_sales("amount", is_unmatched).alias("unmatched_sales"),
    )
