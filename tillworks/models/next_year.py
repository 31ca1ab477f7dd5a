"""Predict member retention and spend for the next retail year.

Both models are evaluated on the last report year; the year before it is the base year. They are trained
on the year-to-year transitions completed by the end of the base year, and score that year's shoppers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    datediff,
    exp,
    expr,
    least,
    lit,
    log,
)

from tillworks.functions.measures import coalesce_to_zero, sum_sales
from tillworks.models.fitting import (
    fit_classifier,
    log_amount,
    regularisation,
    with_score,
)
from tillworks.operators.lookups import on_calendar_days
from tillworks.operators.sizing import broadcast_if_small
from tillworks.plans.lines import history_lines, member_lines
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.folders import StoragePath, OwnedDirectory
from tillworks.sources.scratch import materialize
from tillworks.sources.sinks import resolve_output_location
from tillworks.sources.warehouse import read_tables

FEATURES = (
    "idle_years",
    "log_idle_days",
    "span_years",
    "log_months",
    "log_lines",
    "log_spend",
    "log_months_before",
)


def shopper_year_features(
    lines: DataFrame, calendar: DataFrame, base_year: int
) -> DataFrame:
    """Build year-end `FEATURES` and next-year labels for each account and year up to `base_year`."""
    year_ends = calendar.groupBy(col("cur_year").alias("trans_year")).agg(
        F.max("cur_date").alias("year_end")
    )
    yearly_df = (
        on_calendar_days(lines, calendar)
        .filter(col("trans_year") <= base_year + 1)
        .groupBy("kyid", "trans_year")
        .agg(
            F.min("payment_confirm_date").alias("first_day"),
            F.max("payment_confirm_date").alias("last_day"),
            bit_count(bit_or(expr("shiftleft(1, trans_month)"))).alias("months"),
            count("*").alias("lines"),
            sum_sales().alias("spend"),
        )
        .join(broadcast_if_small(year_ends), "trans_year")
    )

    def get_at_year_offset(offset: int, column: str) -> Column:
        return F.max(column).over(
            Window.partitionBy("kyid")
            .orderBy("trans_year")
            .rangeBetween(offset, offset)
        )

    recency_days = datediff("year_end", "last_day")
    return yearly_df.select(
        "kyid",
        "trans_year",
        "spend",
        (recency_days / 365).alias("idle_years"),
        log_amount(recency_days).alias("log_idle_days"),
        (datediff("last_day", "first_day") / 365).alias("span_years"),
        log("months").alias("log_months"),
        log("lines").alias("log_lines"),
        log_amount("spend").alias("log_spend"),
        log_amount(get_at_year_offset(-1, "months")).alias("log_months_before"),
        get_at_year_offset(1, "spend").isNotNull().cast("int").alias("returned"),
        coalesce_to_zero(get_at_year_offset(1, "spend")).alias("next_spend"),
    ).filter(col("trans_year") <= base_year)


def _split_past_and_base_year(
    lines: DataFrame, calendar: DataFrame, base_year: int
) -> tuple[DataFrame, DataFrame]:
    features_df = materialize(shopper_year_features(lines, calendar, base_year))
    return features_df.filter(col("trans_year") < base_year), features_df.filter(
        col("trans_year") == base_year
    )


def save_model(spark: SparkSession, model: PipelineModel, target: str) -> None:
    """Atomically save the model as the next numbered version under `target`, keeping earlier versions."""
    model_root = StoragePath(spark, target)
    staging_dir = OwnedDirectory(model_root, "draft")
    try:
        model.save((staging_dir / "model").path)
        latest_version = max(
            (
                int(name.removeprefix("version-"))
                for name in model_root.names("version-*")
            ),
            default=0,
        )
        (staging_dir / "model").move_to(
            model_root / f"version-{latest_version + 1:06d}"
        )
    finally:
        staging_dir.discard()


def load_model(spark: SparkSession, target: str) -> PipelineModel:
    """Load the latest model version saved under `target`."""
    versions = StoragePath(spark, target).names("version-*")
    if not versions:
        raise FileNotFoundError(f"no model is saved under {target}")
    return PipelineModel.load(f"{target}/{versions[-1]}")


def member_return_model(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Train and save a next-year retention model, then score the base year's shoppers with the saved model."""
    tables = read_tables(spark, source, "order_line", "retail_calendar")
    lines = history_lines(tables.order_line, settings)
    train_df, shoppers = _split_past_and_base_year(
        lines, tables.retail_calendar, max(settings.report_years) - 1
    )
    target = resolve_output_location(spark, source, target, "return-model")
    save_model(spark, fit_classifier(train_df, FEATURES, "returned"), target)
    return with_score(shoppers, load_model(spark, target)).select(
        "kyid", "returned", "score"
    )


def _with_conditional_spend(shoppers: DataFrame, buyers: DataFrame) -> DataFrame:
    """Add `if_buying`, the expected spend given a purchase, from a log-normal model fitted on past `buyers`."""
    buyers = buyers.withColumn("label", log("next_spend"))
    stats = buyers.agg(
        F.min("label").alias("least"),
        F.max("label").alias("most"),
        count("*").alias("rows"),
    ).first()
    if stats.least == stats.most:
        return shoppers.withColumn(
            "if_buying", coalesce(exp(lit(stats.most)), lit(0.0))
        )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = Pipeline(
        stages=[assembler, LinearRegression(regParam=regularisation(stats.rows))]
    ).fit(buyers)
    log_mean = least("prediction", lit(stats.most))
    variance = model.stages[-1].summary.meanSquaredError
    return model.transform(shoppers).withColumn(
        "if_buying", exp(log_mean + variance / 2)
    )


def member_value_forecast(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each base-year shopper's next-year spend as purchase probability times conditional spend."""
    tables = read_tables(spark, source, "order_line", "retail_calendar")
    base_year = max(settings.report_years) - 1
    train_df, shoppers = _split_past_and_base_year(
        member_lines(tables.order_line, settings), tables.retail_calendar, base_year
    )
    is_buyer = col("next_spend") > 0
    propensity_model = fit_classifier(
        train_df.withColumn("buys", is_buyer.cast("int")), FEATURES, "buys"
    )
    return _with_conditional_spend(
        with_score(shoppers, propensity_model), train_df.filter(is_buyer)
    ).select(
        "kyid",
        col("spend").alias(f"sales_{base_year}"),
        col("next_spend").alias(f"sales_{base_year + 1}"),
        (col("score") * col("if_buying")).alias("predicted_sales"),
    )
