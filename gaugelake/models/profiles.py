"""Cluster devices by their median metric values, so that a new device can use its cluster's baseline."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.moments import deviation, moments, zscore
from gaugelake.operators.quantiles import medians
from gaugelake.operators.reshape import nullify_non_finite_metrics
from gaugelake.runtime import checkpoint
from gaugelake.schemas import METRIC_NAMES, METRICS

PROFILE_COLUMNS = {metric.name: f"median_{metric.suffix}" for metric in METRICS}
KMEANS_RESTARTS = 10


def build_device_profiles(readings: DataFrame) -> DataFrame:
    """Compute the median of each metric per device, dropping devices with no values for one or more metrics."""
    return (
        medians(nullify_non_finite_metrics(readings), ["device_id"], METRIC_NAMES)
        .dropna()
        .withColumnsRenamed(PROFILE_COLUMNS)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 42
) -> DataFrame:
    """Add a ``cluster_id`` from k-means on the standardised profiles.

    ``num_clusters`` is capped at the number of distinct profiles. k-means can leave a cluster
    empty, in which case it is retried with a different seed.
    """
    feature_columns = list(PROFILE_COLUMNS.values())
    checkpointed_df = checkpoint(profiles)
    stats = checkpointed_df.agg(
        F.count_distinct(*feature_columns).alias("distinct"),
        *(
            F.struct(
                moments(F.col(name))["mean"], deviation(moments(F.col(name)))
            ).alias(name)
            for name in feature_columns
        ),
    ).first()
    num_clusters = min(num_clusters, stats["distinct"])
    if num_clusters < 2:
        return checkpointed_df.withColumn("cluster_id", F.lit(0))

    scaled_features = (
        zscore(F.col(name), *map(F.lit, stats[name])) for name in feature_columns
    )
    features_df = checkpointed_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    for attempt in range(KMEANS_RESTARTS):
        model = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            maxIter=40,
            tol=0.01,
            predictionCol="cluster_id",
        ).fit(features_df)
        if min(model.summary.clusterSizes) > 0:
            break
    return model.transform(features_df).drop("features")
