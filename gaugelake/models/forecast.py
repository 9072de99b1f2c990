"""Hourly temperature forecasting for each device."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.times import HOUR, seconds_between, add_seconds
from gaugelake.models.normal import encode_time_of_day
from gaugelake.models.planes import fit_regressions, predict, with_coefficients
from gaugelake.operators.quantiles import compute_hourly_medians
from gaugelake.runtime import checkpoint

# Weight of the fleet-wide daily cycle prior, as an equivalent number of hourly observations spread over a day.
FLEET_PRIOR_HOURS = 1.0

# Half-life of the exponential decay used to weight hourly residuals when estimating the current level.
HALF_LIFE = 8 * HOUR


def forecast_temperature(
    history: DataFrame, start: datetime, hours: int = 24
) -> DataFrame:
    """Return hourly ``forecast_temp_c`` values for each device in ``history``, for ``hours`` hours from ``start``.

    The forecast is the device's daily cycle plus its exponentially weighted mean residual, which tracks
    drift and level shifts. The model is fitted on hourly medians only, so all devices cost about the same.
    """
    hourly_medians = checkpoint(compute_hourly_medians(history, "temp_c"))
    time_features = encode_time_of_day("hour_start")
    fitted = with_coefficients(
        hourly_medians,
        fit_regressions(
            hourly_medians,
            {"cycle": F.col("temp_c")},
            time_features,
            FLEET_PRIOR_HOURS / 2,
        ),
    )
    cycle = F.coalesce(predict(F.col("cycle"), time_features), F.lit(0.0))

    # The floor prevents all weights from underflowing to zero for a device that has not reported in a long time.
    weight = F.greatest(
        F.pow(0.5, seconds_between("hour_start", F.lit(start)) / HALF_LIFE),
        F.lit(1e-200),
    )
    mean_residual = F.sum(weight * (F.col("temp_c") - cycle)) / F.sum(weight)
    device_params = fitted.groupBy("device_id", "cycle").agg(
        mean_residual.alias("departure")
    )

    forecast_steps = device_params.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(hours - 1)))
    )
    forecast_hours = forecast_steps.withColumn(
        "hour_start", add_seconds(F.lit(start), F.col("ahead") * HOUR)
    )
    return forecast_hours.select(
        "device_id", "hour_start", (cycle + F.col("departure")).alias("forecast_temp_c")
    )
