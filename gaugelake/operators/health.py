"""Device health checks: reporting gaps, stuck sensors, location changes, missing values and drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.moments import moments
from gaugelake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    batch_timestamp,
    seconds_between,
    add_seconds,
    time_bucket,
    slot_start,
)
from gaugelake.operators.reshape import (
    SERIES_KEYS,
    nullify_non_finite_metrics,
    melt,
    melt_metric_values,
    per_metric,
)
from gaugelake.operators.scoring import moments_to_baselines, score, exceeds_threshold
from gaugelake.operators.series import bucket_by_day_with_overlap, next_value, runs
from gaugelake.operators.skew import split_by_key_skew, add_running_sums, spread
from gaugelake.runtime import checkpoint, small_tasks, stored
from gaugelake.schemas import METRIC_NAMES, METRICS, Metric


def find_reporting_gaps(
    readings: DataFrame, threshold_seconds: int = HOUR
) -> DataFrame:
    """Find gaps of more than ``threshold_seconds`` without a reading; ``gap_end`` is null for ongoing gaps.

    Such a gap cannot fit inside a time bucket of that size, so only each bucket's first and last timestamps are needed.
    """
    buckets = readings.groupBy(
        "device_id", time_bucket("event_time", threshold_seconds)
    ).agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("gap_start")
    )
    next_event_time = F.lead("first_time").over(
        Window.partitionBy("device_id").orderBy("first_time")
    )
    max_event_time = readings.agg(F.max("event_time")).scalar()
    return (
        buckets.withColumn("gap_end", next_event_time)
        .withColumn(
            "gap_seconds",
            seconds_between("gap_start", F.coalesce("gap_end", max_event_time)),
        )
        .filter(F.col("gap_seconds") > threshold_seconds)
        .select("device_id", "gap_start", "gap_end", "gap_seconds")
    )


def stuck_sensor_runs(readings: DataFrame, min_instants: int = 10) -> DataFrame:
    """Find runs of identical values. Nulls are skipped; a timestamp with conflicting values ends the run."""
    per_timestamp = (
        nullify_non_finite_metrics(readings)
        .groupBy("device_id", "event_time")
        .agg(
            *per_metric(
                lambda value: F.struct(
                    F.min(value).alias("low"), F.max(value).alias("high")
                )
            )
        )
    )

    def build_point(metric: Metric) -> dict[str, Column]:
        low = F.col(metric.name)["low"]
        high = F.col(metric.name)["high"]
        return {"measured": low.isNotNull(), "value": F.when(low == high, low)}

    points = (
        melt(per_timestamp, ["device_id", "event_time"], build_point)
        .filter("measured")
        .drop("measured")
    )
    return runs(points, SERIES_KEYS, min_instants).select(
        *SERIES_KEYS, "run_start", "run_end", "value", "instants"
    )


def sensor_outages(readings: DataFrame, min_instants: int = 10) -> DataFrame:
    """Find runs of timestamps where a device reported with a metric missing; ``recovered_at`` is null if ongoing."""
    value_counts = (
        nullify_non_finite_metrics(readings)
        .groupBy("device_id", "event_time")
        .agg(*per_metric(F.count))
    )
    points = melt(
        value_counts,
        ["device_id", "event_time"],
        lambda m: {"value": F.when(F.col(m.name) == 0, True)},
    )
    return runs(points, SERIES_KEYS, min_instants).select(
        *SERIES_KEYS,
        F.col("run_start").alias("outage_start"),
        F.col("run_end").alias("outage_end"),
        "instants",
        F.col("next_start").alias("recovered_at"),
    )


def _with_normalized_location(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-blank location and add it, trimmed and lowercased, as ``place``."""
    return readings.filter(F.trim("location") != "").withColumn(
        "place", F.lower(F.trim("location"))
    )


def find_shared_device_ids(readings: DataFrame) -> DataFrame:
    """Find device IDs that report from multiple locations in the same minute, so their baseline mixes several devices."""
    by_minute = _with_normalized_location(readings).groupBy(
        "device_id", time_bucket("event_time", MINUTE).alias("minute")
    )
    device_stats = (
        by_minute.agg(F.count_distinct("place").alias("places"))
        .groupBy("device_id")
        .agg(
            F.count("*").alias("active_minutes"),
            F.count_if(F.col("places") > 1).alias("shared_minutes"),
            F.max("places").alias("most_places"),
        )
    )
    with small_tasks(readings.sparkSession):
        return checkpoint(device_stats.filter(F.col("shared_minutes") > 0))


def location_history(readings: DataFrame) -> DataFrame:
    """Build each device's location history as SCD Type 2 validity intervals, ignoring case and padding."""
    points = (
        _with_normalized_location(readings)
        .groupBy("device_id", "event_time")
        .agg(F.min("place").alias("value"))
    )
    return runs(points, ["device_id"]).select(
        "device_id",
        F.col("run_start").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("value").alias("location"),
        "instants",
    )


def resample_and_fill(readings: DataFrame, max_minutes: int = 30) -> DataFrame:
    """Resample to one mean per device, metric and minute, linearly interpolating gaps of up to ``max_minutes``."""
    minute_means = (
        nullify_non_finite_metrics(readings)
        .groupBy("device_id", slot_start("event_time", MINUTE).alias("minute_start"))
        .agg(*per_metric(F.avg))
    )
    with small_tasks(readings.sparkSession):
        minute_means = stored(minute_means)
    day_buckets = spread(
        bucket_by_day_with_overlap(
            minute_means, "minute_start", after=max_minutes * MINUTE
        ),
        minute_means.count(),
        ["device_id", "day"],
    )
    day_window = Window.partitionBy("device_id", "day").orderBy("minute_start")
    lead_cols = {}
    for name in METRIC_NAMES:
        lead_cols[f"next_{name}"] = next_value(name, day_window)
        lead_cols[f"next_{name}_at"] = next_value(
            f"if({name} IS NULL, NULL, minute_start)", day_window
        )
    with_next = day_buckets.withColumns(lead_cols).filter("own")

    def build_segment(metric: Metric) -> dict[str, Column]:
        span_minutes = (
            seconds_between("minute_start", f"next_{metric.name}_at") / MINUTE
        ).cast("int")
        return {
            "value": F.col(metric.name),
            "rise": F.col(f"next_{metric.name}") - F.col(metric.name),
            "span": F.when(span_minutes <= max_minutes, span_minutes).otherwise(1),
        }

    step = F.col("step")
    is_interpolated = F.col("step") > 0
    segments = melt(with_next, ["device_id", "minute_start"], build_segment).filter(
        F.col("value").isNotNull()
    )
    return segments.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    ).select(
        *SERIES_KEYS,
        add_seconds("minute_start", step * MINUTE).alias("minute_start"),
        (
            F.col("value")
            + F.when(is_interpolated, F.col("rise") * step / F.col("span")).otherwise(
                0.0
            )
        ).alias("value"),
        is_interpolated.alias("filled"),
    )


def distribution_drift(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each sensor's historical and incoming values.

    A device's values rarely repeat within a scan task, so map-side aggregation saves little. Readings are
    shuffled once and counted within each partition; only skewed devices are pre-aggregated before the shuffle.
    """
    combined = history.select("device_id", *METRIC_NAMES, F.lit(False).alias("is_new"))
    combined = combined.unionByName(
        incoming.select("device_id", *METRIC_NAMES, F.lit(True).alias("is_new"))
    )
    with small_tasks(history.sparkSession):
        non_skewed_df, skewed_df = split_by_key_skew(
            combined, ["device_id"], len(METRICS)
        )
        distances = _compute_distribution_distances(non_skewed_df, gathered=True)
        return checkpoint(
            distances
            if skewed_df is None
            else distances.unionByName(
                _compute_distribution_distances(skewed_df, gathered=False)
            )
        )


def _compute_distribution_distances(combined: DataFrame, gathered: bool) -> DataFrame:
    values = melt_metric_values(combined, ["device_id", "is_new"])
    counts = values.groupBy(*SERIES_KEYS, "value").agg(
        F.count_if(~F.col("is_new")).alias("history"), F.count_if("is_new").alias("new")
    )
    cdf_diff = F.col("history_so_far") / F.col("history_total") - F.col(
        "new_so_far"
    ) / F.col("new_total")
    aggregates = (
        F.sum("history").alias("history_count"),
        F.sum("new").alias("new_count"),
        (F.sum(F.col("value") * F.col("history")) / F.sum("history")).alias(
            "history_mean"
        ),
        (F.sum(F.col("value") * F.col("new")) / F.sum("new")).alias("new_mean"),
        F.max(F.abs(cdf_diff)).alias("distance"),
    )
    cumulative_counts = add_running_sums(
        counts, SERIES_KEYS, ["value"], ["history", "new"], gathered
    )
    return (
        cumulative_counts.filter("history_total > 0 AND new_total > 0")
        .groupBy(*SERIES_KEYS)
        .agg(*aggregates)
    )


def fit_drift_trends(readings: DataFrame) -> DataFrame:
    """Fit a least-squares line to each sensor's non-anomalous values, given at least two distinct timestamps."""
    by_device = nullify_non_finite_metrics(readings).groupBy("device_id")
    stats = by_device.agg(
        F.count("*").alias("readings"),
        F.min("event_time").alias("origin"),
        *per_metric(moments),
    )
    # Measure days from the device's first reading, since large epoch-based values would lose precision.
    inliers = score(readings, moments_to_baselines(stats), own_history=True).select(
        "device_id",
        (seconds_between("origin", "event_time") / DAY).alias("days"),
        *(
            F.when(~exceeds_threshold(metric), F.col(metric.name)).alias(metric.name)
            for metric in METRICS
        ),
    )

    def fit_trend(value: Column) -> Column:
        days = F.when(value.isNotNull(), F.col("days"))
        value_moments = moments(value)
        has_variance = F.min(value) < F.max(value)
        covariance = F.covar_pop(value, days)
        slope = F.when(
            has_variance, F.try_divide(covariance, F.var_pop(days))
        ).otherwise(0.0)
        trend = F.struct(
            value_moments["n"].alias("value_count"),
            slope.alias("slope_per_day"),
            (value_moments["mean"] + slope * (F.max(days) - F.avg(days))).alias(
                "end_value"
            ),
            F.when(
                has_variance, F.try_divide(slope * covariance, F.var_pop(value))
            ).alias("r_squared"),
        )
        return F.when(F.min(days) < F.max(days), trend)

    trends = melt(
        inliers.groupBy("device_id").agg(*per_metric(fit_trend)),
        ["device_id"],
        lambda m: {"line": F.col(m.name)},
    )
    return trends.filter(F.col("line").isNotNull()).select(*SERIES_KEYS, "line.*")


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return each device's latest reading, reading count and latest batch hour. Supports streaming DataFrames."""
    latest = F.max(
        F.struct(F.col("event_time").alias("last_event_time"), *METRIC_NAMES)
    ).alias("latest")
    devices = readings.groupBy("device_id").agg(
        latest,
        F.count("*").alias("reading_count"),
        F.max(batch_timestamp()).alias("last_batch"),
    )
    return devices.select("device_id", "latest.*", "reading_count", "last_batch")


def flag_silent_devices(devices: DataFrame, timeout_seconds: int = DAY) -> DataFrame:
    """Add ``silent``, true when a device's last batch lags the latest batch overall by more than ``timeout_seconds``."""
    latest_batch = devices.agg(F.max("last_batch")).scalar()
    return devices.withColumn(
        "silent", seconds_between("last_batch", latest_batch) > timeout_seconds
    )
