"""Member segmentation for campaigns, using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, avg, col, lit, log, stddev_pop

from tillworks.analytics.member_value import compute_rfm_metrics
from tillworks.models.fitting import log_amount
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.scratch import materialize
from tillworks.sources.warehouse import read_table

# Random initialisation can leave a cluster empty; if so, retry with the next seed.
SEEDS = (1, 2, 3)
# Fitting stops when no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.005


def _with_standardised_features(members: DataFrame) -> DataFrame:
    """Add `features`, each scaled to mean 0 and variance 1. Constant features are set to 0."""
    features = [col("recency_days"), log("order_count"), log_amount("total_sales")]
    stats = members.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    scaled = (
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    )
    return members.withColumn("features", array_to_vector(array(*scaled)))


def member_segments(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS, segments: int = 5
) -> DataFrame:
    """Assign each member account a segment, numbered from 0 by ascending spend so that runs are comparable."""
    members = materialize(
        compute_rfm_metrics(read_table(spark, source, "order_line"), settings)
    )
    if members.isEmpty():
        return members.withColumn("segment", lit(0))
    features_df = _with_standardised_features(members)
    for seed in SEEDS:
        # The block solver fails when there are fewer distinct points than segments.
        model = KMeans(
            k=segments, seed=seed, maxIter=60, tol=CONVERGENCE_TOLERANCE, solver="row"
        ).fit(features_df)
        if all(model.summary.clusterSizes):
            break
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(features_df).select(
        *members.columns, segment.cast("int").alias("segment")
    )
