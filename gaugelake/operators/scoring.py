"""Z-score anomaly detection: a reading is anomalous if any metric is far from its device's mean.

Baselines are computed with partial aggregation, which reduces each input split to one row per device
before the shuffle, and then joined back. A device's readings never have to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.moments import deviation, merge, moments, pool_moments, zscore
from gaugelake.operators.reshape import nullify_non_finite_metrics, per_metric
from gaugelake.operators.skew import lookup_join
from gaugelake.runtime import MeasuredFrame
from gaugelake.schemas import METRIC_NAMES, METRICS, Metric

DEFAULT_ZSCORE_THRESHOLD = 3.0
DEVICE_KEYS = ("device_id",)


def compute_device_moments(
    readings: DataFrame,
    by: Sequence[str] = DEVICE_KEYS,
    metrics: Sequence[Metric] = METRICS,
) -> DataFrame:
    """Return one row per key with its ``readings`` count and a moments struct named after each metric."""
    grouped = nullify_non_finite_metrics(readings, metrics).groupBy(*by)
    return grouped.agg(F.count("*").alias("readings"), *per_metric(moments, metrics))


def merge_moments(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Merge two outputs of :func:`compute_device_moments`, as if all their readings had been aggregated together."""
    stat_columns = ("readings", *METRIC_NAMES)
    joined_df = existing_df.join(
        incoming_df.withColumnsRenamed({name: f"new_{name}" for name in stat_columns}),
        "device_id",
        "full",
    )
    return joined_df.select(
        "device_id",
        (F.coalesce("readings", F.lit(0)) + F.coalesce("new_readings", F.lit(0))).alias(
            "readings"
        ),
        *(
            merge(F.col(name), F.col(f"new_{name}")).alias(name)
            for name in METRIC_NAMES
        ),
    )


def aggregate_moments(partials_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Like :func:`merge_moments` for any number of rows per device, also computing any ``extra_aggs``."""
    pivots = {
        f"{name}_pivot": F.min(f"{name}.mean").over(Window.partitionBy(*DEVICE_KEYS))
        for name in METRIC_NAMES
    }
    pooled_moments = (
        pool_moments(F.col(name), F.col(f"{name}_pivot")).alias(name)
        for name in METRIC_NAMES
    )
    return (
        partials_df.withColumns(pivots)
        .groupBy(*DEVICE_KEYS)
        .agg(F.sum("readings").alias("readings"), *pooled_moments, *extra_aggs)
    )


def moments_to_baselines(
    moments_df: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Replace each metric's moments with its mean and sample standard deviation."""
    columns = {}
    for metric in metrics:
        columns[metric.mean] = F.col(metric.name)["mean"]
        columns[metric.std] = deviation(F.col(metric.name))
    return moments_df.withColumns(columns).drop(*(metric.name for metric in metrics))


def compute_device_baselines(
    readings: DataFrame,
    by: Sequence[str] = DEVICE_KEYS,
    metrics: Sequence[Metric] = METRICS,
) -> DataFrame:
    """Return one row per key with its ``readings`` count and the mean and standard deviation of each metric's finite values."""
    return moments_to_baselines(compute_device_moments(readings, by, metrics), metrics)


def score(
    readings: DataFrame,
    baselines: DataFrame | MeasuredFrame | None = None,
    by: Sequence[str] = DEVICE_KEYS,
    metrics: Sequence[Metric] = METRICS,
    own_history: bool = False,
) -> DataFrame:
    """Add the baseline columns and a signed z-score per metric to every reading.

    If ``baselines`` is omitted, they are computed from ``readings``, so each reading is part of its own baseline;
    a metric then needs at least 11 values on a device before its z-score can exceed 3. A missing value,
    an unknown device or a zero-variance sensor scores 0. ``own_history`` indicates that the given
    baselines were computed from these readings, so their counts can also be used to detect skewed keys.
    """
    if baselines is None:
        baselines = compute_device_baselines(readings, by, metrics)
        own_history = True
    joined_df = lookup_join(
        nullify_non_finite_metrics(readings, metrics),
        baselines,
        by,
        weight="readings" if own_history else None,
    )
    return joined_df.withColumns(
        {m.score: zscore(F.col(m.name), F.col(m.mean), F.col(m.std)) for m in metrics}
    )


def exceeds_threshold(
    metric: Metric, threshold: Column | float = DEFAULT_ZSCORE_THRESHOLD
) -> Column:
    """Return whether the metric's absolute z-score is strictly greater than the threshold."""
    return F.abs(metric.score) > threshold


def peak_score(metrics: Sequence[Metric] = METRICS) -> Column:
    """Return the maximum absolute z-score across the metrics of a scored reading."""
    return F.greatest(F.lit(0.0), *(F.abs(metric.score) for metric in metrics))


def is_anomalous(
    threshold: Column | float = DEFAULT_ZSCORE_THRESHOLD,
    metrics: Sequence[Metric] = METRICS,
) -> Column:
    """Return whether any metric's absolute z-score is strictly greater than the threshold."""
    return peak_score(metrics) > threshold


def anomalies(
    readings: DataFrame,
    baselines: DataFrame | MeasuredFrame | None = None,
    threshold: float = DEFAULT_ZSCORE_THRESHOLD,
) -> DataFrame:
    """Return the anomalous readings with their z-scores, one row each even if several metrics exceed the threshold."""
    return score(readings, baselines).filter(is_anomalous(threshold))


def flag_anomalies(
    readings: DataFrame, threshold: float = DEFAULT_ZSCORE_THRESHOLD
) -> DataFrame:
    """Score every reading and add an ``is_anomaly`` flag."""
    return score(readings).withColumn("is_anomaly", is_anomalous(threshold))
