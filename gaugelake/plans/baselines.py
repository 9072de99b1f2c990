"""Maintain the device baselines table incrementally, merging new batches without rereading history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.moments import deviation
from gaugelake.operators.cleaning import clean
from gaugelake.operators.reshape import melt
from gaugelake.operators.scoring import (
    compute_device_moments,
    merge_moments,
    aggregate_moments,
)
from gaugelake.plans.manifest import BatchChanges
from gaugelake.schemas import BATCH_COLUMNS, FILE_VERSION_COLUMNS, Metric
from gaugelake.sources.lake import BatchHour, Lake, filter_batch_hours
from gaugelake.sources.table import ROOT_PARTITION, Table, commit, stage_all


def baseline_parts(lake: Lake) -> Table:
    """Return the table of moments for the history and each batch hour, partitioned so that each can be replaced."""
    columns = lake.baselines.columns | {"batch": "string"}
    return lake.table(
        "baseline_parts", columns, ["batch"], commits_with=lake.baselines.name
    )


def merged_batches_table(lake: Lake) -> Table:
    """Return the table of fingerprints for the batch hours already merged into the baselines."""
    return lake.table(
        "baseline_batches",
        BATCH_COLUMNS | FILE_VERSION_COLUMNS,
        commits_with=lake.baselines.name,
    )


def build_baselines(lake: Lake, history: DataFrame) -> None:
    """Rebuild the baselines from ``history``, replacing the existing ones."""
    lake.baselines.recover()
    merged_batches = merged_batches_table(lake)
    all_partitions = [ROOT_PARTITION]
    staged = baseline_parts(lake).stage(
        compute_device_moments(history).withColumn("batch", F.lit("history")),
        all_partitions,
    )
    commit(
        staged,
        *stage_all(
            (lake.baselines, staged.read(), all_partitions),
            (merged_batches, merged_batches.empty(), all_partitions),
        ),
    )


def update_baselines(lake: Lake, raw_df: DataFrame) -> list[BatchHour]:
    """Merge the new or changed batch hours of ``raw_df`` into the baselines, and return those hours.

    A redelivered hour is a no-op if its rows are unchanged; otherwise it replaces its previous
    contribution. The partial moments are re-aggregated, because subtracting would lose precision.
    """
    parts_table = baseline_parts(lake)
    changes = BatchChanges.of(raw_df, merged_batches_table(lake))
    if changed_hours := changes.changed:
        readings = clean(filter_batch_hours(raw_df, changed_hours)).withColumn(
            "batch", F.concat_ws("T", *BATCH_COLUMNS)
        )
        staged = parts_table.stage(
            compute_device_moments(readings, ["device_id", "batch"]),
            map(parts_table.folder, changed_hours),
        )
        existing_df = lake.baselines.read()
        if parts_table.existing(staged.replaces):
            existing_df = parts_table.read().filter(
                ~F.col("batch").isin([str(hour) for hour in changed_hours])
            )
        merged_df = aggregate_moments(
            staged.read().unionByName(existing_df, allowMissingColumns=True)
        )
        commit(
            staged,
            *stage_all((lake.baselines, merged_df, [ROOT_PARTITION]), changes.record),
        )
    return changed_hours


def merge_into_baselines(
    baselines: Table, readings: DataFrame, receipts: Sequence[str]
) -> None:
    """Merge the moments of ``readings`` into a table of moments. Cost scales with fleet size, not history length."""
    baselines.overwrite(
        merge_moments(baselines.read(), compute_device_moments(readings)), receipts
    )


def read_baselines(lake: Lake) -> DataFrame:
    """Return one row per device and metric with its count, mean and sample standard deviation."""

    def build_stat_cols(metric: Metric) -> dict[str, Column]:
        moments = F.col(metric.name)
        return {
            "value_count": moments["n"],
            "mean_value": moments["mean"],
            "std_value": deviation(moments),
        }

    return melt(lake.baselines.read(), ["device_id"], build_stat_cols)
