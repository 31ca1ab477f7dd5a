"""Left joins to the manually maintained lookup tables: calendar, product master, SKU lists and city lists.

All but the calendar may contain duplicate keys, in which case a line appears once per match.
Published sales figures include this join fan-out, so it is preserved; `tillworks.audits` measures it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillworks.functions import labels
from tillworks.functions.identifiers import parse_numeric_id
from tillworks.operators.sizing import broadcast_if_small


def with_retail_period(
    df: DataFrame,
    calendar: DataFrame,
    date_col: str = "payment_confirm_date",
    prefix: str = "trans",
    how: str = "left",
) -> DataFrame:
    """Add `<prefix>_year` and `<prefix>_month` for a date or timestamp column; null for dates not in the calendar."""
    periods = calendar.select(
        col("cur_date").alias("_day"),
        col("cur_year").alias(f"{prefix}_year"),
        col("cur_month").alias(f"{prefix}_month"),
    )
    return df.join(
        broadcast_if_small(periods), col(date_col).cast("date") == col("_day"), how
    ).drop("_day")


def on_calendar_days(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `trans_year` and `trans_month`, dropping lines whose payment date is not in the calendar."""
    return with_retail_period(lines, calendar, how="inner")


def with_product(
    lines: DataFrame, product: DataFrame, *columns: Column | str
) -> DataFrame:
    """Add columns from the product master; a relisted SKU's lines appear once per listing."""
    return lines.join(
        broadcast_if_small(product.select("sku_id", *columns)), "sku_id", "left"
    )


def listed_skus(sku_list: DataFrame, list_name: str) -> DataFrame:
    """Return one SKU list with `sku_id` parsed as a number, dropping IDs that cannot match an order line."""
    entries = sku_list.filter(col("list_name") == list_name)
    return entries.select(
        parse_numeric_id(col("sku_id")).alias("sku_id"), "start_date", "end_date"
    ).dropna(subset="sku_id")


def _flag_matches(
    lines: DataFrame,
    skus: DataFrame,
    flag_col: str,
    extra_condition: Column | None = None,
) -> DataFrame:
    sku_matches = col("sku_id") == col("_listed")
    lookup = broadcast_if_small(skus.withColumnRenamed("sku_id", "_listed"))
    joined = lines.join(
        lookup,
        sku_matches if extra_condition is None else sku_matches & extra_condition,
        "left",
    )
    return joined.withColumn(
        flag_col, labels.to_yes_no_flag(col("_listed").isNotNull())
    ).drop(*lookup.columns)


def with_adult_flag(
    lines: DataFrame, sku_list: DataFrame, once: bool = False
) -> DataFrame:
    """Add `adult_sku_flag`. If `once` is set, deduplicate the SKU list to avoid join fan-out."""
    adult_skus = listed_skus(sku_list, "adult").select("sku_id")
    return _flag_matches(
        lines, adult_skus.distinct() if once else adult_skus, "adult_sku_flag"
    )


def with_focus_flag(lines: DataFrame, sku_list: DataFrame) -> DataFrame:
    """Add `focus_sku_flag`: whether the SKU was promoted on the payment date, start and end dates inclusive."""
    in_promo_period = col("payment_confirm_date").between(
        col("start_date"), col("end_date")
    )
    return _flag_matches(
        lines, listed_skus(sku_list, "focus"), "focus_sku_flag", in_promo_period
    )


def with_list_flags(lines: DataFrame, sku_list: DataFrame) -> DataFrame:
    return with_focus_flag(with_adult_flag(lines, sku_list), sku_list)


def _with_city_label(
    df: DataFrame, city_list: DataFrame, list_name: str, output_col: str, label: Column
) -> DataFrame:
    lookup = broadcast_if_small(
        city_list.filter(col("list_name") == list_name).select("city_chn", "city_label")
    )
    joined = df.join(lookup, col("delivery_city") == col("city_chn"), "left")
    return joined.withColumn(output_col, label).drop("city_chn", "city_label")


def with_city_tier(df: DataFrame, city_list: DataFrame) -> DataFrame:
    """Add `delivery_city_tier` by looking up `delivery_city`."""
    return _with_city_label(
        df, city_list, "tier", "delivery_city_tier", labels.city_tier(col("city_label"))
    )


def with_city_type(df: DataFrame, city_list: DataFrame) -> DataFrame:
    """Add the marketing `city_type` by looking up `delivery_city`."""
    return _with_city_label(
        df, city_list, "type", "city_type", labels.city_type(col("city_label"))
    )
