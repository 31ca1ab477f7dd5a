"""The marketplace member table: every member's order lines, labelled for self-service analysis.

Each group of labels is also available as a standalone job. The table build runs its three shuffles
(by account, membership and order) while the rows are still narrow, then adds product names and
city labels with broadcast joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.functions import labels
from tillworks.functions.filters import is_in_ranges
from tillworks.operators import lookups
from tillworks.operators.skew import HotKeys
from tillworks.plans import history, members
from tillworks.plans.city_sales import order_cities
from tillworks.plans.lines import history_lines, member_lines
from tillworks.plans.reports import with_sales_periods
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.sinks import resolve_output_location, overwrite_table
from tillworks.sources.warehouse import Tables, read_table, read_tables

SOURCES = (
    "order_line",
    "order_head",
    "product",
    "member_bind",
    "crm_member",
    "birthday_history",
    "scalper_order",
    "retail_calendar",
    "sku_list",
    "city_list",
)
COLUMNS = (
    "kyid",
    "member_detail_id",
    "payment_confirm_date",
    "trans_year",
    "trans_month",
    "payment_confirm_time",
    "parent_order_id",
    "rnk_in_life",
    "piece_cnt",
    "order_rrp_amount",
    "sku_id",
    "cn_line",
    "sku_name",
    "adult_sku_flag",
    "focus_sku_flag",
    "rsp",
    "rsp_tier",
    "delivery_city",
    "delivery_city_tier",
    "city_type",
    "trans_period_fy",
    "trans_period_ytd",
    "tm_reg_time",
    "reg_year",
    "reg_month",
    "life_stage_fy",
    "life_stage_ytd",
    "gender",
    "birthday",
    "age",
    "has_kid",
    "scalper_flag",
    "launch_date",
    "novelty_flag_fy",
    "novelty_flag_2024_ytd",
)
PARTITION_BY = ("trans_year",)


def order_ranks(
    order_line: DataFrame, settings: Settings, hot_keys: HotKeys
) -> DataFrame:
    """Return (kyid, parent_order_id, porder_time, rnk_in_life) over all history before the cutoff."""
    return history.rank_orders(
        history.shopper_orders(history_lines(order_line, settings)), hot_keys
    )


def with_life_stages(
    df: DataFrame,
    tables: Tables,
    settings: Settings,
    hot_keys: HotKeys,
    *extra_lookups: DataFrame,
    past: DataFrame | None = None,
) -> DataFrame:
    """Add registration columns and both life stages to a DataFrame with `kyid`, `trans_year` and `trans_month`.

    Pass other lookups keyed by kyid as `extra_lookups` to share the shuffle. Pass `past` to reuse
    history lines that the caller has already aggregated.
    """
    calendar_df = tables.retail_calendar
    cohorts_df = history.years_per_shopper(
        history_lines(tables.order_line, settings) if past is None else past,
        calendar_df,
    )
    df = hot_keys.join(
        df,
        members.registrations(tables.member_bind, settings),
        cohorts_df,
        *extra_lookups,
        on="kyid",
    )
    df = lookups.with_retail_period(df, calendar_df, "tm_reg_time", "reg")
    return df.withColumns(labels.life_stages(col("shopping_years"))).drop(
        "shopping_years"
    )


def with_product_labels(
    lines_df: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Add product attributes, list flags, price tier and novelty flags to lines with `trans_year`."""
    launch_date = col("cn_tm_launch_date").alias("launch_date")
    lines_df = lookups.with_product(
        lines_df, tables.product, "cn_line", "sku_name", "rsp", launch_date
    )
    lines_df = lookups.with_retail_period(
        lines_df, tables.retail_calendar, "launch_date", "launch"
    )
    return lookups.with_list_flags(lines_df, tables.sku_list).withColumns(
        {
            "rsp_tier": labels.price_tier(
                col("rsp"), col("adult_sku_flag") == "y", settings
            ),
            "novelty_flag_fy": labels.to_yes_no_flag(
                col("launch_year") == col("trans_year")
            ),
            "novelty_flag_2024_ytd": labels.to_yes_no_flag(
                is_in_ranges(col("launch_date"), settings.launch_window)
            ),
        }
    )


def _dated_member_lines(tables: Tables, settings: Settings) -> DataFrame:
    return lookups.with_retail_period(
        member_lines(tables.order_line, settings), tables.retail_calendar
    )


def member_table(tables: Tables, settings: Settings) -> DataFrame:
    """Return all `COLUMNS` for every member line, with one row per combination of lookup matches."""
    hot_keys = HotKeys.find(
        tables.order_line,
        "kyid",
        "member_detail_id",
        "parent_order_id",
        "platform_order_id",
    )
    lines_df = _dated_member_lines(tables, settings)
    history_df = history.order_days(
        history_lines(tables.order_line, settings), hot_keys
    )
    lines_df = with_life_stages(
        lines_df,
        tables,
        settings,
        hot_keys,
        members.scalpers(tables, hot_keys),
        past=history_df,
    )
    lines_df = members.with_demographics(lines_df, tables, settings, hot_keys)
    # The join key is the order ID alone, so each line of an order shared by two accounts gets both ranks.
    ranks_df = history.rank_orders(history.shopper_orders(history_df), hot_keys).select(
        "parent_order_id", "rnk_in_life"
    )
    lines_df = hot_keys.join(
        lines_df,
        ranks_df,
        order_cities(tables.order_head, settings),
        on="parent_order_id",
    )
    lines_df = lookups.with_city_type(
        lookups.with_city_tier(lines_df, tables.city_list), tables.city_list
    )
    lines_df = with_sales_periods(
        with_product_labels(lines_df, tables, settings), settings
    )
    return lines_df.withColumn(
        "scalper_flag", labels.to_yes_no_flag(col("is_scalper"))
    ).select(*COLUMNS)


def marketplace_member_table_build(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the marketplace member table at `target`, overwriting any existing table, and return it.

    When `target` is set, the table is partitioned by retail year to enable partition pruning.
    """
    member_table_df = member_table(read_tables(spark, source, *SOURCES), settings)
    location = resolve_output_location(spark, source, target, "marketplace-members")
    return overwrite_table(member_table_df, location, PARTITION_BY if target else ())


def marketplace_shopper_years(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each marketplace member's active retail years, which determine the 'retained' life stage."""
    tables = read_tables(spark, source, "order_line", "retail_calendar")
    return history.shopper_years(
        history_lines(tables.order_line, settings), tables.retail_calendar
    )


def marketplace_order_rank(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each marketplace member's orders chronologically."""
    order_line = read_table(spark, source, "order_line")
    return order_ranks(order_line, settings, HotKeys.find(order_line, "kyid"))


def marketplace_product_labels(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return marketplace member lines with the price tier and the adult, focus and novelty flags."""
    tables = read_tables(
        spark, source, "order_line", "product", "sku_list", "retail_calendar"
    )
    return with_product_labels(
        _dated_member_lines(tables, settings), tables, settings
    ).select(
        "parent_order_id",
        "kyid",
        "payment_confirm_time",
        "sku_id",
        "adult_sku_flag",
        "focus_sku_flag",
        "rsp",
        "rsp_tier",
        "launch_date",
        "novelty_flag_fy",
        "novelty_flag_2024_ytd",
    )


def marketplace_life_stages(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return marketplace member lines labelled with the buyer's life stage: new, retained or other."""
    tables = read_tables(spark, source, "order_line", "member_bind", "retail_calendar")
    hot_keys = HotKeys.find(tables.order_line, "kyid")
    return with_life_stages(
        _dated_member_lines(tables, settings), tables, settings, hot_keys
    ).select(
        "parent_order_id",
        "kyid",
        "payment_confirm_time",
        "sku_id",
        "trans_year",
        "trans_month",
        "tm_reg_time",
        "reg_year",
        "reg_month",
        "life_stage_fy",
        "life_stage_ytd",
    )


def marketplace_member_profiles(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return marketplace member lines with the buyer's gender, age, parental status and scalper flag."""
    tables = read_tables(
        spark, source, "order_line", "crm_member", "birthday_history", "scalper_order"
    )
    hot_keys = HotKeys.find(
        tables.order_line, "kyid", "member_detail_id", "platform_order_id"
    )
    lines_df = hot_keys.join(
        member_lines(tables.order_line, settings),
        members.scalpers(tables, hot_keys),
        on="kyid",
    )
    return members.with_demographics(lines_df, tables, settings, hot_keys).select(
        "parent_order_id",
        "kyid",
        "member_detail_id",
        "sku_id",
        "gender",
        "birthday",
        "age",
        "has_kid",
        labels.to_yes_no_flag(col("is_scalper")).alias("scalper_flag"),
    )
