"""Queries for monitoring device and sensor health over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugelake.operators import health
from gaugelake.operators.cleaning import clean
from gaugelake.queries.extracts import history, read_raw_readings


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in which a device missed at least one hourly batch, including ongoing gaps."""
    return health.find_reporting_gaps(history(spark, folder))


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensors stuck at one value for 10 or more consecutive timestamps, which z-score rules would miss."""
    return health.stuck_sensor_runs(history(spark, folder))


def device_location_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each device's location history as validity intervals (SCD Type 2)."""
    return health.location_history(history(spark, folder))


def resample_and_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each sensor to one-minute intervals and linearly interpolate gaps of up to 30 minutes."""
    return health.resample_and_fill(history(spark, folder))


def distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure distribution drift between each sensor's incoming and historical values to detect stale baselines."""
    return health.distribution_drift(
        history(spark, folder), clean(read_raw_readings(spark, folder))
    )


def device_drift_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend to each sensor's non-anomalous values to detect calibration drift and rising vibration."""
    return health.fit_drift_trends(history(spark, folder))


def sensor_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensor outages on active devices: 10 or more consecutive timestamps of nulls, which score as normal."""
    return health.sensor_outages(history(spark, folder))


def shared_device_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find IDs shared by multiple physical devices (e.g. a factory default), whose pooled baselines are unreliable."""
    return health.find_shared_device_ids(history(spark, folder))
