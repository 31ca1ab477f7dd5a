"""Training steps shared by the scoring models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    greatest,
    lit,
    log1p,
    pmod,
    xxhash64,
)

from tillworks.session import run_in_parallel

# Strength of coefficient shrinkage toward 0, in pseudo-observations. It only matters for small training sets.
SHRINKAGE = 20
NUM_FOLDS = 3
PRIOR_WEIGHT = 0.01


def log_amount(amount: Column | str) -> Column:
    """Return ln(1 + amount), treating refunds and nulls as 0. This limits the influence of wholesale buyers."""
    return log1p(greatest(amount, lit(0)))


def regularisation(num_examples: int) -> float:
    return SHRINKAGE / max(num_examples, 1)


def fit_classifier(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    vector_sizes: Mapping[str, int] | None = None,
) -> PipelineModel:
    """Fit a logistic regression on a 0/1 label. Features are numeric columns or vectors of the given sizes.

    A weak prior of one example per class keeps the fit defined when the training data is empty or single-class.
    """
    zeros = {
        name: array_to_vector(array_repeat(lit(0.0), size))
        for name, size in (vector_sizes or {}).items()
    }
    prior_df = train_df.sparkSession.range(0, 2, 1, 1).select(
        *(zeros.get(name, lit(0.0)).alias(name) for name in features),
        "id",
        lit(PRIOR_WEIGHT),
    )
    reg_param = regularisation(train_df.count())
    regression = LogisticRegression(
        labelCol=label, weightCol="weight", regParam=reg_param, maxIter=40, tol=1e-5
    )
    size_hints = (
        VectorSizeHint(inputCol=name, size=size)
        for name, size in (vector_sizes or {}).items()
    )
    stages = [
        *size_hints,
        VectorAssembler(inputCols=list(features), outputCol="features"),
        regression,
    ]
    return Pipeline(stages=stages).fit(
        train_df.select(*features, label, lit(1.0).alias("weight")).union(prior_df)
    )


def with_score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `score`, the probability that the label is 1."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )


def score_out_of_fold(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    vector_sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Compute out-of-fold scores for all rows, labelled or not, to avoid label leakage.

    Rows are assigned to folds by a hash of their key, and each fold is scored by a model trained on the others.
    `df` is read several times, so it should be materialized.
    """
    fold = pmod(xxhash64(key), lit(NUM_FOLDS))

    def score_fold(held_out: int) -> DataFrame:
        model = fit_classifier(
            df.filter((fold != held_out) & col(label).isNotNull()),
            features,
            label,
            vector_sizes,
        )
        return with_score(df.filter(fold == held_out), model)

    return reduce(
        DataFrame.unionByName,
        run_in_parallel(df.sparkSession, score_fold, range(NUM_FOLDS)),
    )
