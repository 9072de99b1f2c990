"""Queries for alternative anomaly detectors, incident grouping, threshold tuning and fault injection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugelake.operators import (
    clipping,
    detectors,
    faults,
    incidents,
    scoring,
    shifts,
    sketches,
    tuning,
)
from gaugelake.queries.extracts import read_extract, history


def leave_one_out_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect outliers by leave-one-out z-score, which also works for devices with few readings."""
    return detectors.detect_leave_one_out_outliers(history(spark, folder))


def young_device_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect outliers by location baseline for sensors with under 11 values, which the 3-sigma rule can never flag."""
    return detectors.detect_cold_start_outliers(history(spark, folder))


def rolling_zscore_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect outliers against each device's trailing one-hour window, so drift and old data cannot mask them."""
    return detectors.detect_rolling_outliers(history(spark, folder))


def robust_zscore_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect outliers by per-device median and MAD, including drops masked by a spike-inflated standard deviation."""
    return detectors.robust(history(spark, folder))


def seasonal_zscore_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect anomalous readings against a baseline per device and hour of day."""
    return detectors.detect_seasonal_anomalies(history(spark, folder))


def location_peer_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each device's hourly median with its peers at the same location to expose systematic sensor bias."""
    return detectors.compute_peer_deviation(history(spark, folder))


def multivariate_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect anomalous combinations of the three metrics by per-device Mahalanobis distance."""
    return detectors.detect_multivariate_anomalies(history(spark, folder))


def approx_fence_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Count each sensor's values outside the Tukey (IQR) fences, using approximate quartiles."""
    return sketches.fence_outliers(history(spark, folder))


def sigma_clipped_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sensor's mean and standard deviation after iterative sigma clipping."""
    return clipping.sigma_clipped_baselines(history(spark, folder))


def ewma_control_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timestamps at which a sensor's exponentially weighted moving average is outside its control limits."""
    return shifts.ewma_chart(history(spark, folder))


def cusum_shift_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Detect small sustained shifts using the cumulative sum (CUSUM) of each sensor's z-scores."""
    return shifts.cusum_alarms(history(spark, folder))


def change_point_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each device's temperature history at its level shifts (change points)."""
    return shifts.segment_by_change_points(history(spark, folder))


def anomaly_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each device's anomalies into episodes, so that a burst is reported once."""
    return incidents.group_anomaly_episodes(scoring.anomalies(history(spark, folder)))


def anomaly_context(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the device's normal readings around each anomalous timestamp, for triage."""
    return incidents.context(scoring.flag_anomalies(history(spark, folder)))


def site_wide_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Find 10-minute windows in which most devices at a location are anomalous, suggesting a site-level cause."""
    return incidents.find_site_wide_incidents(
        scoring.flag_anomalies(history(spark, folder))
    )


def incident_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster anomalies into incidents connected by a shared device or location."""
    return incidents.cluster_incidents(scoring.anomalies(history(spark, folder)))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the readings, devices and hours flagged at each candidate z-score threshold."""
    return tuning.sweep_thresholds(history(spark, folder))


def spike_detectability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sensor's detection rate for simulated spikes and drops of typical magnitudes."""
    return tuning.compute_spike_detectability(history(spark, folder))


def detector_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall of the z-score rule against technician labels at several thresholds."""
    return tuning.evaluate(
        read_extract(spark, folder, "reviewed_readings"), history(spark, folder)
    )


def inject_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Inject labelled spikes and drops into 3% of the historical values, for testing detectors."""
    return faults.inject_spikes(history(spark, folder))


def mask_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Set 2% of the historical values to null, to test how cleaning and scoring handle missing data."""
    return faults.mask_missing(history(spark, folder))
