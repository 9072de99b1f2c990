"""Reshaping helpers, mostly for transforming all three metrics at once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.parsing import finite_or_null
from gaugelake.schemas import METRICS, Metric

# Key columns that identify a sensor in long format.
SERIES_KEYS = ("device_id", "metric")


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but evaluate each expensive expression only once.

    Predicate pushdown inlines a projected expression into every downstream filter that references it.
    Wrapping the expression in a generator prevents this.
    """
    packed = F.struct(*(value.alias(name) for name, value in columns.items()))
    exploded_df = df.select("*", F.explode(F.array(packed)).alias("_computed"))
    return exploded_df.withColumns(
        {name: F.col(f"_computed.{name}") for name in columns}
    ).drop("_computed")


def nullify_non_finite_metrics(
    readings: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Replace NaN and infinite metric values with null."""
    return readings.withColumns(
        {metric.name: finite_or_null(F.col(metric.name)) for metric in metrics}
    )


def per_metric(
    agg_fn: Callable[[Column], Column], metrics: Sequence[Metric] = METRICS
) -> list[Column]:
    """Apply ``agg_fn`` to each metric column and alias the result with the metric name."""
    return [agg_fn(F.col(metric.name)).alias(metric.name) for metric in metrics]


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    fields: Callable[[Metric], Mapping[str, Column]],
) -> DataFrame:
    """Unpivot to one row per input row and metric, with ``id_columns``, ``metric`` and that metric's ``fields``.

    Operators aggregate in wide format and melt last, which shuffles a third as many rows.
    """
    structs = (
        F.struct(
            F.lit(metric.name).alias("metric"),
            *(value.alias(name) for name, value in fields(metric).items()),
        )
        for metric in METRICS
    )
    return df.select(*id_columns, F.inline(F.array(*structs)))


def melt_metric_values(readings: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per finite metric value, with ``id_columns``, ``metric`` and ``value``."""
    return melt(
        readings,
        id_columns,
        lambda metric: {"value": finite_or_null(F.col(metric.name))},
    ).filter(F.col("value").isNotNull())
