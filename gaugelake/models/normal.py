"""Unsupervised per-device baseline model: a mean level, daily seasonality and residual standard deviation per metric."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.times import DAY, utc_date
from gaugelake.models.planes import (
    REGRESSION_SCHEMA,
    RegressionInputs,
    compute_device_sums,
    fit_regressions,
    pool_device_sums,
    predict,
    solve_regressions,
    with_coefficients,
)
from gaugelake.operators.quantiles import compute_quantiles_single_scan
from gaugelake.operators.reshape import (
    with_columns_evaluated_once,
    nullify_non_finite_metrics,
)
from gaugelake.operators.skew import lookup_join
from gaugelake.schemas import METRICS, READING_COLUMNS, Metric

MODEL_SCHEMA = {"device_id": "string"} | {
    f"{metric.name}_cycle": REGRESSION_SCHEMA for metric in METRICS
}

# Values more than this many interquartile ranges outside the quartiles are excluded from training.
IQR_MULTIPLIER = 2.0

# Weight of the fleet-wide daily cycle prior, as an equivalent number of readings spread over a day.
FLEET_PRIOR_READINGS = 20

# Minimum standard deviation as a fraction of the expected value, since a stuck sensor has zero variance.
MIN_SPREAD = 0.005

# Euclidean distance over all three metric scores at which the outlier score reaches the 0.5 threshold.
OUTLIER_DISTANCE = 4.5


def encode_time_of_day(time_col: Column | str = "event_time") -> RegressionInputs:
    """Encode the UTC time of day as cosine and sine features, which can fit a daily sinusoid of any phase."""
    angle = F.pmod(F.unix_seconds(time_col), F.lit(DAY)) * (2 * math.pi / DAY)
    return RegressionInputs(F.cos(angle), F.sin(angle))


def mask_outliers(
    readings: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Replace metric values outside their device's IQR bounds with null."""
    metric_names = [metric.name for metric in metrics]
    finite_df = nullify_non_finite_metrics(readings, metrics)
    quartiles_df = compute_quantiles_single_scan(
        finite_df, ["device_id"], metric_names, [0.25, 0.75]
    )
    quartiles_df = quartiles_df.withColumnsRenamed(
        {name: f"{name}_box" for name in metric_names}
    )

    def mask_metric(name: str) -> Column:
        q1 = F.col(f"{name}_box")[0]
        q3 = F.col(f"{name}_box")[1]
        margin = IQR_MULTIPLIER * (q3 - q1)
        return F.when(F.col(name).between(q1 - margin, q3 + margin), F.col(name))

    masked_df = lookup_join(finite_df, quartiles_df, ["device_id"]).withColumns(
        {name: mask_metric(name) for name in metric_names}
    )
    return masked_df.select(*finite_df.columns)


def fit_daily_cycles(
    inliers_df: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Fit the model on readings whose outliers have already been masked."""
    return fit_regressions(
        inliers_df,
        _target_columns(metrics),
        encode_time_of_day(),
        FLEET_PRIOR_READINGS / 2,
    )


def fit(readings: DataFrame) -> DataFrame:
    """Fit the model, returning one row of parameters per device and a fallback row for unseen devices."""
    return fit_daily_cycles(mask_outliers(readings))


def compute_daily_sums(readings: DataFrame) -> DataFrame:
    """Compute mergeable sufficient statistics for :func:`fit` per device and ``event_date``."""
    inliers_df = mask_outliers(readings).withColumn(
        "event_date", utc_date("event_time")
    )
    return compute_device_sums(
        inliers_df, _target_columns(METRICS), encode_time_of_day(), ["event_date"]
    )


def fit_from_sums(sums_df: DataFrame) -> DataFrame:
    """Fit the model from the union of any number of :func:`compute_daily_sums` results."""
    return solve_regressions(
        pool_device_sums(sums_df),
        list(_target_columns(METRICS)),
        FLEET_PRIOR_READINGS / 2,
    )


def _target_columns(metrics: Sequence[Metric]) -> dict[str, Column]:
    return {f"{metric.name}_cycle": F.col(metric.name) for metric in metrics}


def merge_models(old_model: DataFrame, new_model: DataFrame) -> DataFrame:
    """Upsert ``new_model`` into ``old_model``, keeping the old parameters where the new ones are missing."""
    combined_df = old_model.withColumn("age", F.lit(1)).unionByName(
        new_model.withColumn("age", F.lit(0))
    )
    cycle_columns = [name for name in MODEL_SCHEMA if name != "device_id"]
    latest_params = (
        F.min_by(name, F.when(F.col(name).isNotNull(), F.col("age"))).alias(name)
        for name in cycle_columns
    )
    return combined_df.groupBy("device_id").agg(*latest_params)


def with_residuals(readings: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``expected_<metric>`` and each metric's score: its standardised residual, or 0 if unavailable."""
    time_features = encode_time_of_day()
    predictions = {
        f"expected_{metric.name}": predict(F.col(f"{metric.name}_cycle"), time_features)
        for metric in METRICS
    }
    predicted_df = with_coefficients(
        nullify_non_finite_metrics(readings), model
    ).withColumns(predictions)

    def standardise_residual(metric: Metric) -> Column:
        expected = F.col(f"expected_{metric.name}")
        std = F.greatest(
            F.col(f"{metric.name}_cycle.spread"),
            F.abs(expected) * MIN_SPREAD,
            F.lit(1e-9),
        )
        return F.coalesce((F.col(metric.name) - expected) / std, F.lit(0.0))

    return with_columns_evaluated_once(
        predicted_df,
        **{metric.score: standardise_residual(metric) for metric in METRICS},
    )


def score_outliers(readings: DataFrame, model: DataFrame) -> DataFrame:
    """Return each reading with an ``outlier_score`` from 0 to 1 (higher is more anomalous) and an ``is_outlier`` flag."""
    distance = F.sqrt(sum(F.col(metric.score) ** 2 for metric in METRICS))
    score = 1 - OUTLIER_DISTANCE / (distance + OUTLIER_DISTANCE)
    scored_df = with_residuals(readings, model).withColumn("outlier_score", score)
    return scored_df.select(
        *READING_COLUMNS,
        "outlier_score",
        (F.col("outlier_score") > 0.5).alias("is_outlier"),
    )
