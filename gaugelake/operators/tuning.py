"""Evaluate the z-score anomaly rule and compare alternative thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.moments import zscore
from gaugelake.functions.times import HOUR, time_bucket
from gaugelake.operators.faults import SPIKE_FACTORS
from gaugelake.operators.reshape import melt
from gaugelake.operators.scoring import (
    DEFAULT_ZSCORE_THRESHOLD,
    compute_device_baselines,
    is_anomalous,
    peak_score,
    score,
    exceeds_threshold,
)
from gaugelake.schemas import METRICS, Metric

SWEEP_THRESHOLDS = (2.0, 2.5, 3.0, 3.5, 4.0, 5.0)


def sweep_thresholds(
    readings: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count the readings, values of each metric, devices and event hours that each threshold would flag."""
    threshold = F.col("threshold")
    counts = {"anomaly_count": F.count("*")} | {
        f"{m.label}_count": F.count_if(exceeds_threshold(m, threshold)) for m in METRICS
    }
    exploded_thresholds = F.explode(
        F.lit([float(value) for value in thresholds])
    ).alias("threshold")
    device_hour_counts = (
        score(readings)
        .filter(is_anomalous(min(thresholds)))
        .select("*", exploded_thresholds)
        .filter(is_anomalous(threshold))
        .groupBy(
            "threshold",
            "device_id",
            time_bucket("event_time", HOUR).alias("event_hour"),
        )
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    # Add a placeholder row per threshold so that thresholds with no anomalies still appear in the output.
    padded_df = device_hour_counts.unionByName(
        readings.sparkSession.range(1).select(exploded_thresholds),
        allowMissingColumns=True,
    )
    return padded_df.groupBy("threshold").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts),
        F.count_distinct("device_id").alias("device_count"),
        F.count_distinct("event_hour").alias("hour_count"),
    )


def compute_spike_detectability(
    readings: DataFrame, factors: Sequence[float] = SPIKE_FACTORS
) -> DataFrame:
    """Compute the fraction of each sensor's normal values that would be flagged if multiplied by each factor."""

    def aggregate_metric(metric: Metric) -> Column:
        normal_value = F.when(~exceeds_threshold(metric), F.col(metric.name))

        def count_detections(factor: float) -> Column:
            is_detected = (
                F.abs(
                    zscore(normal_value * factor, F.col(metric.mean), F.col(metric.std))
                )
                > DEFAULT_ZSCORE_THRESHOLD
            )
            return F.struct(
                F.lit(factor).alias("factor"),
                F.count(normal_value).alias("normal_values"),
                F.count_if(is_detected).alias("caught"),
            )

        return F.array(*map(count_detections, factors)).alias(metric.name)

    wide_df = score(readings).groupBy("device_id").agg(*map(aggregate_metric, METRICS))
    long_df = melt(
        wide_df, ["device_id"], lambda metric: {"outcomes": F.col(metric.name)}
    )
    return (
        long_df.select("device_id", "metric", F.inline("outcomes"))
        .filter(F.col("normal_values") > 0)
        .withColumn("caught_share", F.col("caught") / F.col("normal_values"))
    )


def evaluate(
    reviews: DataFrame,
    history: DataFrame,
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Compute the confusion matrix, precision and recall for each threshold against technicians' labels."""
    is_fault = F.col("is_fault")
    scored_df = score(
        reviews.filter(is_fault.isNotNull()), compute_device_baselines(history)
    )
    labeled_df = scored_df.select(is_fault, peak_score().alias("peak"))

    def build_confusion_matrix(threshold: float) -> Column:
        is_flagged = F.col("peak") > threshold
        return F.struct(
            F.lit(float(threshold)).alias("threshold"),
            F.count_if(is_flagged & is_fault).alias("true_pos"),
            F.count_if(is_flagged & ~is_fault).alias("false_pos"),
            F.count_if(~is_flagged & is_fault).alias("false_neg"),
            F.count_if(~is_flagged & ~is_fault).alias("true_neg"),
        )

    true_pos = F.col("true_pos")
    rates = {
        "precision_rate": F.try_divide(true_pos, true_pos + F.col("false_pos")),
        "recall_rate": F.try_divide(true_pos, true_pos + F.col("false_neg")),
    }
    return (
        labeled_df.agg(F.array(*map(build_confusion_matrix, thresholds)).alias("all"))
        .select(F.inline("all"))
        .withColumns(rates)
    )
