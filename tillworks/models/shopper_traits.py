"""Infer traits for all shoppers from purchase behaviour, using the shoppers whose traits are known as labels."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    log,
    log1p,
    map_from_entries,
    struct,
    transform,
    when,
)

from tillworks.analytics.products import get_first_launch_dates
from tillworks.functions.identifiers import parse_numeric_id
from tillworks.functions.measures import safe_divide
from tillworks.models.fitting import score_out_of_fold
from tillworks.operators import lookups
from tillworks.operators.skew import HotKeys
from tillworks.plans.lines import member_lines, shopper_lines
from tillworks.plans.members import child_birthday_entries, scalpers
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.scratch import materialize
from tillworks.sources.warehouse import read_tables

LAUNCH_WINDOW_DAYS = 30


def _share(condition: Column) -> Column:
    return count_if(condition) / count("*")


def scalper_detection_model(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score how closely each shopper's purchases resemble known scalpers'. Unlisted high scorers merit review."""
    tables = read_tables(spark, source, "order_line", "scalper_order", "product")
    features = {
        "log_lines": log(count("*")),
        "log_orders": log(count_distinct("parent_order_id")),
        "log_pieces_per_line": log1p(avg(greatest("piece_cnt", lit(0)))),
        "multiples_share": _share(col("piece_cnt") > 1),
        "log_list_price": avg(log("sku_rrp_price")),
        "paid_share_of_list": avg(
            least(safe_divide("sku_gmv_price", "sku_rrp_price"), lit(1.0))
        ),
        "launch_rush_share": _share(
            F.abs(datediff("payment_confirm_date", "launch_date")) <= LAUNCH_WINDOW_DAYS
        ),
    }
    shoppers = materialize(
        shopper_lines(tables.order_line, settings)
        .join(get_first_launch_dates(tables.product), "sku_id", "left")
        .groupBy("kyid")
        .agg(*(feature.alias(name) for name, feature in features.items()))
        .join(
            scalpers(tables, HotKeys.find(tables.order_line, "platform_order_id")),
            "kyid",
            "left",
        )
        .withColumn("listed", col("is_scalper").isNotNull().cast("int"))
    )
    return score_out_of_fold(shoppers, "kyid", list(features), "listed").select(
        "kyid", "listed", "score"
    )


def has_kid_model(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict from purchases alone whether each member has a child. `known_kid` is null if not self-reported."""
    tables = read_tables(
        spark,
        source,
        "order_line",
        "crm_member",
        "birthday_history",
        "product",
        "sku_list",
    )
    product_lines = (
        tables.product.dropna(subset="cn_line")
        .groupBy("sku_id")
        .agg(F.min("cn_line").alias("cn_line"))
    )
    # Each product line gets one model coefficient. Order lines with no product line are the reference category.
    line_names = sorted(
        row.cn_line for row in product_lines.select("cn_line").distinct().collect()
    ) or [None]
    total_lines = F.sum("lines")
    adult_lines = F.sum("adult_lines")
    features = {
        "adult_share": adult_lines / total_lines,
        "log_adult_lines": log1p(adult_lines),
        "log_child_lines": log1p(total_lines - adult_lines),
        "log_list_price": F.sum("log_prices") / total_lines,
    }
    line_counts = map_from_entries(
        collect_list(when(col("cn_line").isNotNull(), struct("cn_line", "lines")))
    )
    line_shares = transform(
        lit(line_names).cast("array<string>"),
        lambda name: coalesce(col("bought")[name], lit(0)) / col("lines"),
    )
    lines = lookups.with_product(
        member_lines(tables.order_line, settings), product_lines, "cn_line"
    )
    profiles = tables.crm_member.select(
        parse_numeric_id(col("id")).alias("member_detail_id"), "id", "has_kid"
    )
    birthday_entries = (
        child_birthday_entries(tables.birthday_history)
        .distinct()
        .withColumn("entered", lit(1))
    )
    members = materialize(
        lookups.with_adult_flag(lines, tables.sku_list, once=True)
        .groupBy("member_detail_id", "cn_line")
        .agg(
            count("*").alias("lines"),
            count_if(col("adult_sku_flag") == "y").alias("adult_lines"),
            F.sum(log("sku_rrp_price")).alias("log_prices"),
        )
        .groupBy("member_detail_id")
        .agg(
            total_lines.alias("lines"),
            line_counts.alias("bought"),
            *(value.alias(name) for name, value in features.items()),
        )
        .join(profiles, "member_detail_id")
        .join(birthday_entries, "member_detail_id", "left")
        .withColumn(
            "known_kid",
            coalesce("entered", when(col("has_kid").isin(0, 1), col("has_kid"))),
        )
        .withColumnRenamed("id", "member_id")
    )
    members = members.withColumn("line_shares", array_to_vector(line_shares))
    scored = score_out_of_fold(
        members,
        "member_id",
        [*features, "line_shares"],
        "known_kid",
        {"line_shares": len(line_names)},
    )
    return scored.select("member_id", "known_kid", "score")
