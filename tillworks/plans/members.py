"""Marketplace account and membership attributes: registration, demographics and scalper status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillworks.functions import labels
from tillworks.functions.filters import is_before
from tillworks.functions.identifiers import parse_numeric_id, strip_commas
from tillworks.operators.lookups import with_retail_period
from tillworks.operators.skew import HotKeys
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.warehouse import Tables, read_tables

# Source system codes for a binding whose value is an order line's kyid, and for a child's birthday entry.
ACCOUNT_BINDING_TYPE = "kyid"
CHILD_PERSON_TYPE = 2


def account_bindings(member_bind: DataFrame, settings: Settings) -> DataFrame:
    """Return (kyid, first_bind_time) for each binding of a marketplace account to a membership."""
    bindings_df = member_bind.filter(
        (col("platformid") == settings.marketplace_platform)
        & (col("platform_id_type") == ACCOUNT_BINDING_TYPE)
        & is_before("first_bind_time", settings.cutoff)
    )
    return bindings_df.select(col("platform_id_value").alias("kyid"), "first_bind_time")


def registrations(member_bind: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per kyid with its earliest binding time as `tm_reg_time`."""
    return (
        account_bindings(member_bind, settings)
        .groupBy("kyid")
        .agg(F.min("first_bind_time").alias("tm_reg_time"))
    )


def child_birthday_entries(birthday_history: DataFrame) -> DataFrame:
    return birthday_history.filter(col("person_type") == CHILD_PERSON_TYPE).select(
        "member_detail_id"
    )


def _get_parent_member_ids(tables: Tables, settings: Settings) -> DataFrame:
    """Return member IDs as strings, one row per child birthday entry and per profile that reports a child."""
    birthday_ids_df = child_birthday_entries(tables.birthday_history).select(
        col("member_detail_id").cast("string")
    )
    parent_profiles_df = tables.crm_member.filter(
        (col("has_kid") == 1) & is_before("join_time", settings.run_date)
    )
    return birthday_ids_df.unionByName(
        parent_profiles_df.select(col("id").alias("member_detail_id"))
    )


def with_demographics(
    df: DataFrame, tables: Tables, settings: Settings, hot_keys: HotKeys
) -> DataFrame:
    """Add `gender`, `birthday`, `age` and `has_kid` by joining on `member_detail_id`. Preserves the row count."""
    profiles_df = tables.crm_member.select(
        parse_numeric_id(col("id")).alias("member_detail_id"), "gender", "birthday"
    )
    parents_df = (
        _get_parent_member_ids(tables, settings)
        .select(parse_numeric_id(col("member_detail_id")).alias("member_detail_id"))
        .distinct()
        .withColumn("has_kid", lit(True))
    )
    return hot_keys.join(
        df, profiles_df, parents_df, on="member_detail_id"
    ).withColumns(
        {
            "gender": labels.gender(col("gender")),
            "age": labels.age(col("birthday"), settings.age_date),
            "has_kid": labels.to_yes_no_flag(col("has_kid")),
        }
    )


def scalpers(tables: Tables, hot_keys: HotKeys) -> DataFrame:
    """Return each distinct kyid on an order that staff flagged as resale, with `is_scalper` set to true."""
    flagged_orders_df = tables.scalper_order.select(
        strip_commas(col("tmall_order_id")).alias("platform_order_id")
    )
    lines_df = tables.order_line.select("platform_order_id", "kyid")
    flagged_lines_df = hot_keys.join(
        lines_df, flagged_orders_df.distinct(), on="platform_order_id", how="left_semi"
    )
    return (
        flagged_lines_df.select("kyid").distinct().withColumn("is_scalper", lit(True))
    )


def marketplace_first_registration(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each marketplace account's first membership registration time and its retail period."""
    tables = read_tables(spark, source, "member_bind", "retail_calendar")
    return with_retail_period(
        registrations(tables.member_bind, settings),
        tables.retail_calendar,
        "tm_reg_time",
        "reg",
    )


def members_with_kid(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return members who entered a child's birthday or whose profile reports a child."""
    return _get_parent_member_ids(
        read_tables(spark, source, "birthday_history", "crm_member"), settings
    ).distinct()


def scalper_shoppers(spark: SparkSession, source: str) -> DataFrame:
    """Return accounts with orders that staff flagged as resale, across all channels and dates."""
    tables = read_tables(spark, source, "order_line", "scalper_order")
    return scalpers(
        tables, HotKeys.find(tables.order_line, "platform_order_id")
    ).select("kyid")
