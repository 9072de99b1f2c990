"""Outlier-robust baselines computed by iterative sigma clipping."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.moments import deviation, pool_moments, constant_moments
from gaugelake.functions.parsing import finite_or_null
from gaugelake.operators.reshape import SERIES_KEYS, melt_metric_values
from gaugelake.operators.scoring import DEFAULT_ZSCORE_THRESHOLD
from gaugelake.operators.skew import lookup_join
from gaugelake.runtime import checkpoint, measure, small_tasks

# Per-sensor state columns carried between iterations, with their initial values.
_INITIAL_STATE = {
    "value_count": None,
    "rounds": 0,
    "pivot": 0.0,
    "floor": -math.inf,
    "ceiling": math.inf,
}

# Sums centred on a pivot more than this many standard deviations from the mean lose too much precision to use.
_MAX_PIVOT_DISTANCE = 300


def sigma_clipped_baselines(
    readings: DataFrame,
    threshold: float = DEFAULT_ZSCORE_THRESHOLD,
    max_rounds: int = 10,
) -> DataFrame:
    """Compute per-sensor baselines, dropping values beyond the threshold until convergence or ``max_rounds``.

    The readings are aggregated once into counts per distinct value. Each iteration narrows the bounds of
    unconverged sensors and sums the counts within them, so the retained values need not be rewritten.
    """
    with small_tasks(readings.sparkSession):
        counts_df = checkpoint(
            melt_metric_values(readings, ["device_id"])
            .groupBy(*SERIES_KEYS, "value")
            .count()
        )
    agg_exprs = _baseline_aggregates()
    next_state_exprs = _next_state(threshold, max_rounds)
    retained_df = counts_df.withColumns(
        {name: F.lit(initial_value) for name, initial_value in _INITIAL_STATE.items()}
    )
    converged_dfs, checkpointed_sensor_count = [], 0
    while True:
        next_state_df = (
            retained_df.groupBy(*SERIES_KEYS)
            .agg(*agg_exprs)
            .select(*SERIES_KEYS, "value_count", "stats", *next_state_exprs)
        )
        state = measure(next_state_df, unsettled=F.count_if("unsettled"))
        converged_dfs.append(state.frame.filter("NOT unsettled"))
        if not state.facts["unsettled"]:
            break
        unconverged = state.narrowed(
            state.frame.filter("unsettled").select(*SERIES_KEYS, *_INITIAL_STATE)
        )
        retained_df = lookup_join(counts_df, unconverged, SERIES_KEYS, "inner").filter(
            "value BETWEEN `floor` AND `ceiling`"
        )
        # Most sensors converge early, so prune their counts to avoid rescanning them in later iterations.
        checkpointed_sensor_count = checkpointed_sensor_count or state.rows
        if 4 * state.facts["unsettled"] <= checkpointed_sensor_count:
            retained_df = checkpoint(retained_df)
            checkpointed_sensor_count = state.facts["unsettled"]
            counts_df = retained_df.select(*counts_df.columns)
    return reduce(DataFrame.unionByName, converged_dfs).select(
        *SERIES_KEYS,
        "value_count",
        F.col("stats.n").alias("kept_count"),
        "rounds",
        F.col("stats.mean").alias("mean_value"),
        deviation(F.col("stats")).alias("std_value"),
    )


def _baseline_aggregates() -> list[Column]:
    """Build the aggregates over a sensor's retained value counts: its state columns, ``stats``, ``low`` and ``high``."""
    min_value = F.min("value")
    max_value = F.max("value")
    total_count = F.sum("count")
    pooled_moments = pool_moments(
        constant_moments(F.col("value"), F.col("count")), F.col("pivot")
    )
    stats = F.when(
        min_value == max_value, constant_moments(min_value, total_count)
    ).otherwise(pooled_moments)
    state_exprs = {name: F.min(name) for name in _INITIAL_STATE} | {
        "value_count": F.coalesce(F.min("value_count"), total_count)
    }
    return [
        expr.alias(name)
        for name, expr in (
            state_exprs | {"stats": stats, "low": min_value, "high": max_value}
        ).items()
    ]


def _next_state(threshold: float, max_rounds: int) -> list[Column]:
    """Build the next iteration's state columns, moving the pivot to the mean. Clipping is skipped if the sums were imprecise."""
    mean = F.col("stats.mean")
    std = deviation(F.col("stats"))
    has_variance = (F.col("low") < F.col("high")) & finite_or_null(mean).isNotNull()
    # Double precision limits how close the pivot can get to the mean.
    pivot_tolerance = F.greatest(
        _MAX_PIVOT_DISTANCE * std, 1e-14 * F.abs(mean), F.lit(1e-150)
    )
    is_imprecise = has_variance & (F.abs(mean - F.col("pivot")) > pivot_tolerance)
    lower_bound = mean - threshold * std
    upper_bound = mean + threshold * std
    has_outliers = (
        (std > 0)
        & finite_or_null(std).isNotNull()
        & ((F.col("low") < lower_bound) | (F.col("high") > upper_bound))
    )
    should_clip = (
        has_variance & ~is_imprecise & has_outliers & (F.col("rounds") < max_rounds)
    )
    return [
        (is_imprecise | should_clip).alias("unsettled"),
        (F.col("rounds") + should_clip.cast("int")).alias("rounds"),
        F.greatest("floor", F.when(should_clip, lower_bound)).alias("floor"),
        F.least("ceiling", F.when(should_clip, upper_bound)).alias("ceiling"),
        mean.alias("pivot"),
    ]
