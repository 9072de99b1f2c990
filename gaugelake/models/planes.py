"""Per-device linear regression on two features, fitted from sufficient statistics.

Each device's slopes are shrunk toward the fleet-wide slopes (ridge regression), so a device with a few
minutes of data stays close to the prior while one with a long history is fitted to its own data. The
model is a table with one row per device, plus a fallback row with a null device ID for unseen devices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.parsing import finite_or_null
from gaugelake.operators.reshape import with_columns_evaluated_once
from gaugelake.operators.skew import lookup_join
from gaugelake.runtime import checkpoint

REGRESSION_SCHEMA = (
    "struct<intercept: double, first: double, second: double, spread: double>"
)

# Devices whose magnitude exceeds this multiple of the median device's are down-weighted in the fleet-wide fit.
MAX_TYPICAL_RATIO = 10

# Sufficient statistics for the features a and b and the target y.
_PRODUCT_COLUMNS = ("aa", "ab", "bb", "ay", "by", "yy")
_SUM_COLUMNS = ("n", "a", "b", "y", *_PRODUCT_COLUMNS)
SUMS_SCHEMA = {"device_id": "string", "target": "string"} | dict.fromkeys(
    _SUM_COLUMNS, "double"
)


class RegressionInputs(NamedTuple):
    """The two feature columns of a regression. Both must be non-null."""

    first: Column
    second: Column


def fit_regressions(
    df: DataFrame,
    targets: Mapping[str, Column],
    features: RegressionInputs,
    ridge: float,
) -> DataFrame:
    """Fit one regression per device and target, skipping rows where that target is null.

    Sums of products are centred on each device's means, so large values do not need to be excluded.
    ``ridge`` is the weight of the fleet-wide prior slopes, in the units of the features' sums of squares.
    """
    return solve_regressions(
        compute_device_sums(df, targets, features), list(targets), ridge
    )


def solve_regressions(
    sums_df: DataFrame, targets: Sequence[str], ridge: float
) -> DataFrame:
    """Solve for the :func:`fit_regressions` coefficients from one row of sums per device and target."""
    device_sums = checkpoint(sums_df)
    weighted_sums = _weight_device_sums(device_sums)
    uncentred_products = {
        pair: F.expr(f"`{pair}` + {pair[0]} * {pair[1]} / n")
        for pair in _PRODUCT_COLUMNS
    }
    fleet_sums = _centre_sums(
        _total(weighted_sums.withColumns(uncentred_products), _SUM_COLUMNS)
    )

    # Estimate the prior slopes from within-device variation, so differences in device means do not bias them.
    within_device_sums = _total(weighted_sums, ("n", *_PRODUCT_COLUMNS))
    priors_df = _solve_slopes(
        within_device_sums.selectExpr("*", "0D AS prior_first", "0D AS prior_second"),
        ridge,
    ).selectExpr(
        "target",
        "first AS prior_first",
        "second AS prior_second",
        "greatest(error / n, 1e-18) AS noise",
    )
    # The priors have one row per target, so they are safe to broadcast.
    sums_with_priors = device_sums.unionByName(
        fleet_sums, allowMissingColumns=True
    ).join(F.broadcast(priors_df), "target")

    # Variances differ multiplicatively between devices, so add the fleet's as two pseudo-observations on a log scale.
    variance_sql = "exp(((n - 1) * ln(greatest(error / greatest(n - 1, 1), noise / 1e4)) + 2 * ln(noise)) / (n + 1))"
    coefficients_sql = f"struct((y - first * a - second * b) / n AS intercept, first, second, sqrt({variance_sql}) AS spread)"
    coefficients_df = _solve_slopes(
        _shrink_prior_slopes(sums_with_priors), ridge
    ).selectExpr("device_id", "target", f"{coefficients_sql} AS plane")
    pivot_exprs = (
        F.expr(f"max(if(target = '{name}', plane, NULL)) AS {name}") for name in targets
    )
    return checkpoint(coefficients_df.groupBy("device_id").agg(*pivot_exprs))


def with_coefficients(df: DataFrame, model: DataFrame) -> DataFrame:
    """Join each row to its device's coefficients, falling back to the fleet-wide ones where they are missing."""
    fleet_row = model.filter(F.col("device_id").isNull()).first()

    def get_fallback(name: str) -> Column:
        return (
            F.struct(*map(F.lit, fleet_row[name]))
            if fleet_row and fleet_row[name]
            else F.lit(None)
        ).cast(REGRESSION_SCHEMA)

    target_names = [name for name in model.columns if name != "device_id"]
    return lookup_join(df, model, ["device_id"]).withColumns(
        {name: F.coalesce(name, get_fallback(name)) for name in target_names}
    )


def predict(coefficients: Column, features: RegressionInputs) -> Column:
    return (
        coefficients["intercept"]
        + coefficients["first"] * features.first
        + coefficients["second"] * features.second
    )


def compute_device_sums(
    df: DataFrame,
    targets: Mapping[str, Column],
    features: RegressionInputs,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``SUMS_SCHEMA`` statistics per device, target and ``extra_keys``.

    Products are centred on each group's means. Groups with no non-null target values are omitted.
    """

    def build_sums_sql(target: str) -> str:
        factors = {
            symbol: f"if({target} IS NULL, NULL, {value})"
            for symbol, value in zip("naby", ("1D", "a", "b", target))
        }
        sum_exprs = [f"sum({value}) AS `{symbol}`" for symbol, value in factors.items()]
        sum_exprs += [
            f"covar_pop({factors[left]}, {factors[right]}) * count({target}) AS `{left}{right}`"
            for left, right in _PRODUCT_COLUMNS
        ]
        return f"struct('{target}' AS target, {', '.join(sum_exprs)})"

    target_columns = (target.alias(name) for name, target in targets.items())
    training_df = df.select(
        "device_id",
        *extra_keys,
        features.first.alias("a"),
        features.second.alias("b"),
        *target_columns,
    )
    aggregated_df = training_df.groupBy("device_id", *extra_keys).agg(
        F.expr(f"array({', '.join(map(build_sums_sql, targets))}) AS sums")
    )
    return aggregated_df.select("device_id", *extra_keys, F.inline("sums")).filter(
        "n > 0"
    )


def pool_device_sums(
    partial_sums: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Merge :func:`compute_device_sums` results per device, target and ``extra_keys``, as if aggregated in one pass."""
    keys = ["device_id", "target", *extra_keys]
    n = F.col("n")
    window = Window.partitionBy(*keys)
    mean_offsets = {
        f"off_{name}": F.col(name) / n
        - F.sum(name).over(window) / F.sum(n).over(window)
        for name in "aby"
    }
    recentred_products = {
        pair: F.expr(f"`{pair}` + n * off_{pair[0]} * off_{pair[1]}")
        for pair in _PRODUCT_COLUMNS
    }
    sum_exprs = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    return (
        partial_sums.withColumns(mean_offsets)
        .withColumns(recentred_products)
        .groupBy(*keys)
        .agg(*sum_exprs)
    )


def _weight_device_sums(device_sums: DataFrame) -> DataFrame:
    """Down-weight the sums of devices with extreme values so that they cannot dominate the fleet-wide fit."""
    magnitudes_df = device_sums.withColumn(
        "size", F.expr("sqrt((aa + yy) / n) + (abs(a) + abs(y)) / n")
    )
    medians_df = magnitudes_df.groupBy("target").agg(
        F.percentile_approx("size", 0.5).alias("typical")
    )
    weight = F.expr(
        f"if(size <= {MAX_TYPICAL_RATIO} * typical, 1, pow({MAX_TYPICAL_RATIO} * typical / size, 4))"
    )
    weighted_df = (
        magnitudes_df.join(F.broadcast(medians_df), "target")
        .withColumn("weight", weight)
        .filter("nanvl(weight, 0) > 0")
    )
    return weighted_df.withColumns(
        {name: F.col(name) * F.col("weight") for name in _SUM_COLUMNS}
    )


def _total(device_sums: DataFrame, columns: Sequence[str]) -> DataFrame:
    return device_sums.groupBy("target").agg(
        *(F.sum(name).alias(name) for name in columns)
    )


def _centre_sums(sums_df: DataFrame) -> DataFrame:
    """Centre each row's sums of products on its means."""
    return sums_df.withColumns(
        {
            pair: F.expr(f"`{pair}` - {pair[0]} * {pair[1]} / n")
            for pair in _PRODUCT_COLUMNS
        }
    )


def _shrink_prior_slopes(centred_sums: DataFrame) -> DataFrame:
    """Scale down prior slopes that predict more variance than the device shows, e.g. for a stuck sensor."""
    predicted_variation_sql = "prior_first * (prior_first * aa + 2 * prior_second * ab) + prior_second * prior_second * bb"
    scale_factor = F.expr(
        f"if(n > 2, sqrt(least(greatest(yy, 0) / nullif(abs({predicted_variation_sql}), 0), 1)), 1)"
    )
    scaled_priors = {
        name: F.col(name) * F.col("share") for name in ("prior_first", "prior_second")
    }
    return with_columns_evaluated_once(centred_sums, share=scale_factor).withColumns(
        scaled_priors
    )


def _solve_slopes(centred_sums: DataFrame, ridge: float) -> DataFrame:
    """Add the slopes ``first`` and ``second``, solved by Cramer's rule, and the residual sum of squares ``error``."""
    aa = f"(aa + {ridge})"
    ay = f"(ay + {ridge} * prior_first)"
    bb = f"(bb + {ridge})"
    by = f"(`by` + {ridge} * prior_second)"

    def compute_slope(numerator: str) -> Column:
        return F.coalesce(
            finite_or_null(F.expr(f"try_divide({numerator}, {aa} * {bb} - ab * ab)")),
            F.lit(0.0),
        )

    slopes_df = with_columns_evaluated_once(
        centred_sums,
        first=compute_slope(f"{ay} * {bb} - {by} * ab"),
        second=compute_slope(f"{by} * {aa} - {ay} * ab"),
    )
    error_sql = "yy - first * (2 * ay - first * aa - 2 * second * ab) - second * (2 * `by` - second * bb)"
    return slopes_df.withColumn("error", F.expr(error_sql))
