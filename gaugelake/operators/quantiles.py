"""Exact quantiles per key, with handling for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.parsing import finite_or_null
from gaugelake.functions.times import HOUR, slot_start
from gaugelake.operators.skew import (
    find_skewed_keys,
    split_by_key_skew,
    lookup_join,
    add_running_sums,
)
from gaugelake.runtime import checkpoint, get_max_group_rows, measure, small_tasks


def medians(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return the median of each column per key, averaging the two middle values for an even count."""
    return compute_quantiles(rows, keys, columns, [0.5]).select(
        *keys, *(F.col(name)[0].alias(name) for name in columns)
    )


def compute_hourly_medians(readings: DataFrame, metric: str) -> DataFrame:
    """Return the median of a metric's finite values per device and ``hour_start``, which is robust to outliers."""
    finite_df = readings.filter(finite_or_null(F.col(metric)).isNotNull())
    hourly_df = finite_df.withColumn("hour_start", slot_start("event_time", HOUR))
    return medians(hourly_df, ["device_id", "hour_start"], [metric])


def compute_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Return an array of interpolated quantiles per column for each non-null key, or null if there are no values.

    Spark's ``percentile`` buffers a whole group in one task's memory, so it is only used for groups
    known to be small. Skewed groups are reduced to value counts and ranked with distributed running sums.
    """
    rows = rows.select(*keys, *columns)
    skewed_keys = find_skewed_keys(rows, keys)
    non_skewed_df = (
        lookup_join(rows, skewed_keys, keys, "anti") if skewed_keys.rows else rows
    )
    quantiles_df = non_skewed_df.groupBy(*keys).agg(
        *(F.percentile(name, list(probabilities)).alias(name) for name in columns)
    )
    if not skewed_keys.rows:
        return quantiles_df
    counts_df = value_counts(
        lookup_join(rows, skewed_keys, keys, "semi"), keys, columns
    )
    return quantiles_df.unionByName(
        _pivot_quantiles(
            _quantiles_by_rank(counts_df, keys, probabilities), keys, columns
        )
    )


def value_counts(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the count ``_n`` of each ``_value`` per key and column index ``_column``.

    Sensor values have low cardinality, so this shrinks the data. Nulls are kept with a count of
    zero so that a key with no values still appears in the output.
    """
    long_df = rows.select(
        *keys, F.posexplode(F.array(*columns)).alias("_column", "_value")
    )
    return long_df.groupBy(*keys, "_column", "_value").agg(
        F.count("_value").alias("_n")
    )


def compute_quantiles_single_scan(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Like :func:`compute_quantiles`, using checkpointed value arrays. Suits groups as large as a device's full history.

    A device's values rarely repeat within a partition, so value counts would shuffle nearly one row per value.
    Values are shuffled as one array per partition and key instead, and only skewed keys use value counts.
    """
    by_partition = rows.withColumn("_task", F.spark_partition_id()).groupBy(
        *keys, "_task"
    )
    with small_tasks(rows.sparkSession):
        arrays_df = checkpoint(
            by_partition.agg(
                F.count("*").alias("_rows"),
                *(F.collect_list(c).alias(c) for c in columns),
            )
        )
        group_sizes_df = arrays_df.groupBy(*keys).agg(F.sum("_rows").alias("_rows"))
        skewed_keys = measure(
            group_sizes_df.filter(
                F.col("_rows") > get_max_group_rows(rows.sparkSession)
            ).drop("_rows")
        )
        non_skewed_df = (
            lookup_join(arrays_df, skewed_keys, keys, "anti")
            if skewed_keys.rows
            else arrays_df
        )
        sorted_df = non_skewed_df.groupBy(*keys).agg(
            *(F.sort_array(F.flatten(F.collect_list(c))).alias(c) for c in columns)
        )
        result_df = sorted_df.select(
            *keys,
            *(
                _quantiles_from_sorted(F.col(name), probabilities).alias(name)
                for name in columns
            ),
        )
        if skewed_keys.rows:
            skewed_df = lookup_join(arrays_df, skewed_keys, keys, "semi").select(
                *keys, F.inline_outer(F.arrays_zip(*columns))
            )
            counts_df = checkpoint(value_counts(skewed_df, keys, columns))
            result_df = result_df.unionByName(
                _pivot_quantiles(
                    _quantiles_from_counts(counts_df, keys, probabilities),
                    keys,
                    columns,
                )
            )
        return checkpoint(result_df)


def compute_median_and_mad(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each column's median and median absolute deviation (MAD) per non-null key, from a single scan.

    Each key is shuffled once and both medians are computed in the same partition. Only skewed keys need extra stages.
    """
    series_keys = [*keys, "_column"]
    median = F.percentile("_value", 0.5, F.col("_n")).over(
        Window.partitionBy(*series_keys)
    )
    median_and_mad = F.array(
        F.max("_median"), F.percentile(_absolute_deviation(), 0.5, F.col("_n"))
    ).alias("_quantiles")
    with small_tasks(rows.sparkSession):
        non_skewed_df, skewed_df = split_by_key_skew(
            rows.select(*keys, *columns).dropna(subset=list(keys)), keys, len(columns)
        )
        with_median_df = value_counts(non_skewed_df, keys, columns).withColumn(
            "_median", median
        )
        result_df = _pivot_quantiles(
            with_median_df.groupBy(*series_keys).agg(median_and_mad), keys, columns
        )
        return checkpoint(
            result_df
            if skewed_df is None
            else result_df.unionByName(
                _median_and_mad_distributed(skewed_df, keys, columns)
            )
        )


def _median_and_mad_distributed(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Like :func:`compute_median_and_mad`, without loading all rows of a key into one task."""
    series_keys = [*keys, "_column"]
    abs_deviation = _absolute_deviation().alias("_value")
    counts_df = checkpoint(value_counts(rows, keys, columns))
    medians_df = checkpoint(
        _quantiles_from_counts(counts_df, keys, [0.5]).select(
            *series_keys, F.col("_quantiles")[0].alias("_median")
        )
    )
    deviations_df = checkpoint(
        lookup_join(counts_df, medians_df, series_keys)
        .groupBy(*series_keys, abs_deviation)
        .agg(F.sum("_n").alias("_n"))
    )
    joined_df = _quantiles_from_counts(deviations_df, keys, [0.5]).join(
        medians_df, series_keys
    )
    return _pivot_quantiles(
        joined_df.withColumn("_quantiles", F.array("_median", F.col("_quantiles")[0])),
        keys,
        columns,
    )


def _absolute_deviation() -> Column:
    return F.abs(F.col("_value") - F.col("_median"))


def _quantiles_from_sorted(values: Column, probabilities: Sequence[float]) -> Column:
    def quantile(probability: float) -> Column:
        rank = (F.size(values) - 1) * float(probability)
        lower, upper = (
            F.get(values, round_fn(rank).cast("int")) for round_fn in (F.floor, F.ceil)
        )
        return _interpolate(lower, upper, rank - F.floor(rank))

    return F.when(F.size(values) > 0, F.array(*map(quantile, probabilities)))


def _interpolate(lower: Column, upper: Column, part: Column) -> Column:
    return F.when(lower == upper, lower).otherwise((1 - part) * lower + part * upper)


def _quantiles_from_counts(
    counts_df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    series_keys = [*keys, "_column"]
    skewed_keys = find_skewed_keys(counts_df, series_keys)
    non_skewed_df = (
        lookup_join(counts_df, skewed_keys, series_keys, "anti")
        if skewed_keys.rows
        else counts_df
    )
    quantiles_df = non_skewed_df.groupBy(*series_keys).agg(
        F.percentile("_value", list(probabilities), F.col("_n")).alias("_quantiles")
    )
    return (
        quantiles_df.unionByName(
            _quantiles_by_rank(
                lookup_join(counts_df, skewed_keys, series_keys, "semi"),
                keys,
                probabilities,
            )
        )
        if skewed_keys.rows
        else quantiles_df
    )


def _quantiles_by_rank(
    counts_df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    ranked_df = add_running_sums(counts_df, [*keys, "_column"], ["_value"], ["_n"])

    def value_at(rank: Column) -> Column:
        contains_rank = (F.col("_n_so_far") - F.col("_n") <= rank) & (
            rank < F.col("_n_so_far")
        )
        return F.max(F.when(contains_rank, F.col("_value")))

    def quantile(probability: float) -> Column:
        rank = (F.col("_n_total") - 1) * probability
        return _interpolate(
            value_at(F.floor(rank)), value_at(F.ceil(rank)), F.max(rank - F.floor(rank))
        )

    return ranked_df.groupBy(*keys, "_column").agg(
        F.when(F.max("_n_total") > 0, F.array(*map(quantile, probabilities))).alias(
            "_quantiles"
        )
    )


def _pivot_quantiles(
    long_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    pivot_exprs = (
        F.max(F.when(F.col("_column") == index, F.col("_quantiles"))).alias(name)
        for index, name in enumerate(columns)
    )
    return long_df.groupBy(*keys).agg(*pivot_exprs)
