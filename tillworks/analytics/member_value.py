"""Member RFM scores and sales concentration, using exact ranks without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    datediff,
    explode,
    lit,
    when,
)

from tillworks.functions.measures import MONEY_TOTAL_TYPE, safe_divide, sum_sales, total
from tillworks.operators.distributions import compute_value_ranks
from tillworks.operators.lookups import on_calendar_days
from tillworks.plans.lines import member_lines
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.scratch import materialize
from tillworks.sources.warehouse import read_table, read_tables

NUM_SCORE_BUCKETS = 5


def compute_rfm_metrics(order_line: DataFrame, settings: Settings) -> DataFrame:
    """Compute recency (days from last purchase to the cutoff), order count and total sales per member account."""
    return (
        member_lines(order_line, settings)
        .groupBy("kyid")
        .agg(
            datediff(lit(settings.cutoff), F.max("payment_confirm_date")).alias(
                "recency_days"
            ),
            count_distinct("parent_order_id").alias("order_count"),
            sum_sales().alias("total_sales"),
        )
    )


def member_rfm_scores(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign RFM quintile scores from 1 to 5, as 1 + floor(5 * fraction of members ranked strictly lower).

    Only each score's lower bound is collected to the driver (at most 15 values) and applied as a literal.
    """
    rfm_metrics = materialize(
        compute_rfm_metrics(read_table(spark, source, "order_line"), settings)
    )
    metric_exprs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "monetary_score": col("total_sales"),
    }
    metric_values = rfm_metrics.select(
        *(
            expr.cast(MONEY_TOTAL_TYPE).alias(name)
            for name, expr in metric_exprs.items()
        )
    )
    lower_bounds = (
        compute_value_ranks(
            metric_values.unpivot([], list(metric_exprs), "name", "merit"),
            "name",
            "merit",
        )
        .groupBy(
            "name",
            F.expr(f"1 + {NUM_SCORE_BUCKETS} * below div group_rows").alias("score"),
        )
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    def build_score_expr(name: str) -> Column:
        buckets = sorted(
            ((row.score, row.lowest) for row in lower_bounds if row.name == name),
            reverse=True,
        )
        return coalesce(
            *(
                when(metric_exprs[name] >= lower_bound, score)
                for score, lower_bound in buckets
            ),
            lit(1),
        )

    return rfm_metrics.withColumns(
        {name: build_score_expr(name) for name in metric_exprs}
    )


def member_sales_concentration(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the cumulative share of each year's member sales from the top 1%, 2%, ... of shoppers."""
    tables = read_tables(spark, source, "order_line", "retail_calendar")
    lines = on_calendar_days(
        member_lines(tables.order_line, settings), tables.retail_calendar
    )
    shopper_spend = lines.groupBy("trans_year", "kyid").agg(sum_sales().alias("spend"))
    # Shoppers tied on spend occupy ranks in (`ahead`, `last`], which may span several percentile buckets.
    spend_ranks = compute_value_ranks(shopper_spend, "trans_year", "spend").withColumns(
        {
            "last": F.expr("group_rows - below"),
            "ahead": F.expr("group_rows - below - ties"),
        }
    )
    percentile_buckets = F.expr(
        "sequence(int((100 * ahead + 99) div group_rows + 1), int((100 * last - 1) div group_rows + 1))"
    )
    shoppers_in_bucket = F.expr(
        "least(last, top_percent * group_rows div 100) - greatest(ahead, (top_percent - 1) * group_rows div 100)"
    )
    year_window = Window.partitionBy("trans_year")
    cumulative_share = safe_divide(
        F.sum("total_sales").over(year_window.orderBy("top_percent")),
        F.sum("total_sales").over(year_window),
    )
    return (
        spend_ranks.withColumn("top_percent", explode(percentile_buckets))
        .withColumn("shoppers", shoppers_in_bucket)
        .filter(col("shoppers") > 0)
        .groupBy("trans_year", "top_percent")
        .agg(
            total("shoppers").alias("shoppers"),
            sum_sales(col("spend") * col("shoppers")).alias("total_sales"),
        )
        .withColumn("cumulative_share", cumulative_share)
    )
