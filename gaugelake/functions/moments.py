"""Count, mean and sum of squared deviations as a single mergeable struct.

Baselines stored in this form can be merged without rereading the source rows. Constant input
always yields exactly that value as the mean and exactly zero variance. Plain floating-point
sums do not guarantee this, and it determines whether a stuck sensor is scored at all.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

MOMENTS_SCHEMA = "struct<n: bigint, mean: double, m2: double>"


def pack_moments(n: Column, mean: Column, m2: Column) -> Column:
    return F.struct(n.alias("n"), mean.alias("mean"), m2.alias("m2"))


def moments(value: Column) -> Column:
    """Aggregate the non-null values into a moments struct."""
    n, min_value = F.count(value), F.min(value)
    is_constant = min_value == F.max(value)
    mean = F.when(is_constant, min_value).otherwise(F.avg(value))
    return pack_moments(
        n, mean, F.when(is_constant, 0.0).otherwise(F.var_pop(value) * n)
    )


def constant_moments(value: Column, count: Column) -> Column:
    """Return the moments of a single value repeated ``count`` times."""
    return pack_moments(count, value, F.lit(0.0))


def merge(left: Column, right: Column) -> Column:
    """Merge two moments structs (Chan, Golub and LeVeque, 1979). Either may be null or empty."""
    n = left["n"] + right["n"]
    delta = right["mean"] - left["mean"]
    right_weight = F.try_divide(right["n"], n)
    merged = pack_moments(
        n,
        left["mean"] + delta * right_weight,
        left["m2"] + right["m2"] + delta * delta * left["n"] * right_weight,
    )
    return (
        F.when((left["n"] > 0) & (right["n"] > 0), merged)
        .when(left["n"] > 0, left)
        .otherwise(F.coalesce(right, left))
    )


def pool_moments(
    stats: Column, pivot: Column, window: WindowSpec | None = None
) -> Column:
    """Aggregate partial moments over ``window`` or over a group.

    Sums are centred on ``pivot``, which must be the same for all rows. Using one of the partial
    means as the pivot preserves precision and keeps the variance of constant input at zero.
    """
    offset = stats["mean"] - pivot
    totals = [
        F.sum(stats["n"]),
        F.sum(stats["n"] * offset),
        F.sum(stats["m2"] + stats["n"] * offset * offset),
    ]
    n, offset_sum, squared_offset_sum = (
        totals if window is None else (total.over(window) for total in totals)
    )
    mean_offset = F.try_divide(offset_sum, n)
    centre = F.min(pivot) if window is None else pivot
    return pack_moments(
        F.coalesce(n, F.lit(0)),
        centre + mean_offset,
        F.greatest(squared_offset_sum - offset_sum * mean_offset, F.lit(0.0)),
    )


def deviation(stats: Column) -> Column:
    """Return the sample standard deviation: null for fewer than two values, zero if all are equal."""
    return F.when(stats["n"] > 1, F.sqrt(stats["m2"] / (stats["n"] - 1)))


def zscore(value: Column, mean: Column, std: Column) -> Column:
    """Return the signed z-score, or 0 if the value is null or the standard deviation is zero or undefined."""
    zero = F.lit(0.0)
    return F.coalesce(F.nanvl(F.try_divide(value - mean, std), zero), zero)
