"""Detection of sustained level shifts that are too small to make any single reading an outlier."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.times import DAY, time_bucket
from gaugelake.operators.quantiles import compute_hourly_medians
from gaugelake.operators.recurrences import UNCUT, Recurrence, scan
from gaugelake.operators.reshape import SERIES_KEYS, melt
from gaugelake.operators.scoring import (
    DEFAULT_ZSCORE_THRESHOLD,
    compute_device_baselines,
    score,
    exceeds_threshold,
)
from gaugelake.operators.skew import lookup_join
from gaugelake.runtime import MeasuredFrame, get_max_group_rows, measure
from gaugelake.schemas import METRICS, SCORE_COLUMNS, Metric

# Offset added to day numbers so that no day in a four-digit year collides with the UNCUT sentinel.
_DAYS_BEFORE_EPOCH = 1_000_000


def ewma_chart(readings: DataFrame, weight: float = 0.2) -> DataFrame:
    """Return the points where a sensor's exponentially weighted moving average is outside its control limits (Roberts, 1959).

    The EWMA starts at the sensor's mean and is never reset. The limits are three standard deviations of
    the EWMA itself, which for the default weight equals one standard deviation of the values.
    """
    limit = DEFAULT_ZSCORE_THRESHOLD * (weight / (2 - weight)) ** 0.5
    recurrence = Recurrence(
        start=[0.0],
        advance=lambda state, value: F.array(weight * value + (1 - weight) * state[0]),
        signal=lambda state: F.when(F.abs(state[0]) > limit, state[0]),
    )
    baselines = _materialize_baselines(readings)
    signals_df = _run_recurrence_on_scores(
        readings, baselines, lambda metric: F.col(metric.name).isNotNull(), recurrence
    )
    sensor_stats_df = melt(
        baselines.frame,
        ["device_id"],
        lambda m: {"mean_value": F.col(m.mean), "std_value": F.col(m.std)},
    )
    ewma = F.col("mean_value") + F.col("signal") * F.col("std_value")
    return lookup_join(signals_df, sensor_stats_df, SERIES_KEYS).select(
        *SERIES_KEYS, "event_time", ewma.alias("ewma"), "mean_value", "std_value"
    )


def cusum_alarms(
    readings: DataFrame, slack: float = 0.5, limit: float = 5.0
) -> DataFrame:
    """Return the alarms from a two-sided CUSUM of each sensor's z-scores (Page, 1954), excluding outliers from the sums."""

    def alarm_signal(sums: Column) -> Column:
        return F.when(sums[0] > limit, sums[0]).when(sums[1] > limit, -sums[1])

    def update_sums(sums: Column, value: Column) -> Column:
        upper_sum, lower_sum = (
            F.when(alarm_signal(sums).isNull(), sums[side]).otherwise(0.0)
            for side in (0, 1)
        )
        return F.array(
            F.greatest(F.lit(0.0), upper_sum + value - slack),
            F.greatest(F.lit(0.0), lower_sum - value - slack),
        )

    def is_inlier(metric: Metric) -> Column:
        return F.col(metric.name).isNotNull() & ~exceeds_threshold(metric)

    signals_df = _run_recurrence_on_scores(
        readings,
        _materialize_baselines(readings),
        is_inlier,
        Recurrence([0.0, 0.0], update_sums, alarm_signal),
    )
    direction = F.when(F.col("signal") > 0, "up").otherwise("down")
    return signals_df.select(
        *SERIES_KEYS,
        "event_time",
        direction.alias("direction"),
        F.abs("signal").alias("cusum"),
    )


def _materialize_baselines(readings: DataFrame) -> MeasuredFrame:
    return measure(compute_device_baselines(readings), longest=F.max("readings"))


def _run_recurrence_on_scores(
    readings: DataFrame,
    baselines: MeasuredFrame,
    predicate: Callable[[Metric], Column],
    recurrence: Recurrence,
) -> DataFrame:
    """Run a recurrence over each sensor's mean z-score per timestamp, skipping zero-variance sensors.

    Each block is collected into one row. A block holds a device's full history only if its row count is
    within the group size limit; otherwise it holds one day, which has at most 86,400 whole-second timestamps.
    """
    limit = get_max_group_rows(readings.sparkSession)
    block = F.when(
        F.col("readings") > limit, time_bucket("event_time", DAY) + _DAYS_BEFORE_EPOCH
    ).otherwise(UNCUT)
    blocks_df = (
        score(readings, baselines, own_history=True)
        .groupBy("device_id", block.alias("block"), "event_time")
        .agg(
            *(
                F.avg(F.when(predicate(m) & (F.col(m.std) > 0), F.col(m.score))).alias(
                    m.score
                )
                for m in METRICS
            )
        )
        .groupBy("device_id", "block")
        .agg(
            F.sort_array(F.collect_list(F.struct("event_time", *SCORE_COLUMNS))).alias(
                "points"
            )
        )
    )

    def extract_metric_points(metric: Metric) -> dict[str, Column]:
        def to_point(point: Column) -> Column:
            return F.struct(
                point["event_time"].alias("event_time"),
                point[metric.score].alias("value"),
            )

        return {
            "points": F.transform(
                F.filter("points", lambda point: point[metric.score].isNotNull()),
                to_point,
            )
        }

    series_df = melt(blocks_df, ["device_id", "block"], extract_metric_points)
    return scan(
        series_df,
        SERIES_KEYS,
        recurrence,
        any_cut=(baselines.facts["longest"] or 0) > limit,
    )


def segment_by_change_points(
    readings: DataFrame, min_points: int = 6, min_gain: float = 30.0
) -> DataFrame:
    """Split each device's hourly median temperatures at their change points using binary segmentation.

    A split must leave at least ``min_points`` hours on each side and reduce the squared error by more than
    ``min_gain``. Readings are aggregated to medians in Spark first, so a device's series has one point per hour.
    """

    def find_best_split(values: np.ndarray) -> int | None:
        size = len(values)
        if size < 2 * min_points:
            return None
        left_sizes = np.arange(min_points, size - min_points + 1)
        gains = (
            np.cumsum(values - values.mean())[left_sizes - 1] ** 2
            * size
            / (left_sizes * (size - left_sizes))
        )
        # Treat gains within floating-point tolerance as ties and choose the earliest split.
        return (
            int(left_sizes[np.argmax(gains >= gains.max() * (1 - 1e-12))])
            if gains.max() > min_gain
            else None
        )

    def find_segments(values: np.ndarray) -> list[dict[str, float]]:
        segments, pending = [], [(0, len(values))]
        while pending:
            start, end = pending.pop()
            split = find_best_split(values[start:end])
            if split is None:
                segments.append(
                    {
                        "start": start,
                        "points": end - start,
                        "level": values[start:end].mean(),
                    }
                )
            else:
                pending += [(start, start + split), (start + split, end)]
        return segments

    @F.pandas_udf("array<struct<start: int, points: int, level: double>>")
    def find_segments_udf(series: pd.Series) -> pd.Series:
        return series.map(find_segments)

    by_device = compute_hourly_medians(readings, "temp_c").groupBy("device_id")
    series_df = by_device.agg(
        F.sort_array(F.collect_list(F.struct("hour_start", "temp_c"))).alias("hours")
    )
    segments_df = series_df.select(
        "device_id", "hours.hour_start", F.inline(find_segments_udf("hours.temp_c"))
    )
    return segments_df.select(
        "device_id",
        F.get("hour_start", F.col("start")).alias("first_hour"),
        F.get("hour_start", F.col("start") + F.col("points") - 1).alias("last_hour"),
        "points",
        "level",
    )
