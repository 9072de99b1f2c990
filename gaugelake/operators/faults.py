"""Inject labeled faults into real readings to evaluate detectors and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.draws import choice, uniform
from gaugelake.operators.reshape import nullify_non_finite_metrics
from gaugelake.schemas import METRIC_NAMES, METRICS, READING_COLUMNS

# Multipliers that simulate a faulty sensor: two for drops and two for spikes.
SPIKE_FACTORS = (0.2, 0.3, 3.0, 3.5)


def _with_original_values(readings: DataFrame) -> DataFrame:
    original_cols = {f"orig_{metric.suffix}": F.col(metric.name) for metric in METRICS}
    return (
        nullify_non_finite_metrics(readings)
        .select(*READING_COLUMNS)
        .withColumns(original_cols | {"identity": F.xxhash64(*READING_COLUMNS)})
    )


def inject_spikes(readings: DataFrame, rate: float = 0.03, seed: int = 42) -> DataFrame:
    """Multiply a fraction ``rate`` of values by a fault factor, recording the change in ``orig_*`` and ``factor_*``."""
    factor_cols, spiked_cols = {}, {}
    for metric in METRICS:
        value = F.col(metric.name)
        factor_name = f"factor_{metric.suffix}"
        is_sampled = value.isNotNull() & (
            uniform(seed, f"spike/{metric.name}", F.col("identity")) < rate
        )
        factor_cols[factor_name] = F.when(
            is_sampled,
            choice(SPIKE_FACTORS, uniform(seed, factor_name, F.col("identity"))),
        )
        spiked_cols[metric.name] = F.coalesce(
            F.round(value * F.col(factor_name), 2), value
        )
    return (
        _with_original_values(readings)
        .withColumns(factor_cols)
        .withColumns(spiked_cols)
        .drop("identity")
    )


def mask_missing(readings: DataFrame, rate: float = 0.02, seed: int = 42) -> DataFrame:
    """Set a fraction ``rate`` of values to null, independently per metric, keeping the originals in ``orig_*``."""
    random_cols = {
        name: uniform(seed, f"mask/{name}", F.col("identity")) for name in METRIC_NAMES
    }
    masked_cols = {
        name: F.when(random_value >= rate, F.col(name))
        for name, random_value in random_cols.items()
    }
    return _with_original_values(readings).withColumns(masked_cols).drop("identity")
