"""Humidity imputation from temperature and time of day, which are strong predictors for any given device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.models import normal
from gaugelake.models.planes import (
    RegressionInputs,
    fit_regressions,
    predict,
    with_coefficients,
)
from gaugelake.operators.reshape import nullify_non_finite_metrics
from gaugelake.schemas import HUMIDITY, READING_COLUMNS, TEMPERATURE

# Weight of the fleet-wide slope prior, in squared degrees of a device's own temperature variation.
FLEET_PRIOR_WEIGHT = 50.0

# A temperature more than this many degrees from baseline is treated as a sensor fault rather than weather.
MAX_TEMP_RESIDUAL = 8.0


def _regression_inputs() -> RegressionInputs:
    """Return the baseline temperature at the reading's time and its residual, which is zeroed if null or implausible."""
    expected_temp = F.coalesce(
        predict(F.col("temp_c_cycle"), normal.encode_time_of_day()), F.lit(0.0)
    )
    residual = F.col("temp_c") - expected_temp
    return RegressionInputs(
        expected_temp,
        F.when(F.abs(residual) <= MAX_TEMP_RESIDUAL, residual).otherwise(0.0),
    )


def impute_humidity(history: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``humidity_estimate``, fitted on ``history``, and ``humidity_filled``, which uses it for missing values.

    A reading's own humidity is not used in its estimate. New devices, and those whose humidity
    sensor never worked, fall back to the fleet-wide regression of humidity on temperature.
    """
    clean_history = normal.mask_outliers(history, (TEMPERATURE, HUMIDITY))
    cycles = normal.fit_daily_cycles(clean_history, (TEMPERATURE,))
    humidity_model = fit_regressions(
        with_coefficients(clean_history, cycles),
        {"humidity": F.col("humidity_pc")},
        _regression_inputs(),
        FLEET_PRIOR_WEIGHT,
    )

    enriched = with_coefficients(
        with_coefficients(nullify_non_finite_metrics(readings), cycles), humidity_model
    )
    estimated = enriched.select(
        *READING_COLUMNS,
        predict(F.col("humidity"), _regression_inputs()).alias("humidity_estimate"),
    )
    return estimated.withColumn(
        "humidity_filled", F.coalesce("humidity_pc", "humidity_estimate")
    )
