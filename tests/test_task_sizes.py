"""Test that shuffle volume and task size stay small regardless of input file layout. All readings are synthetic."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from statistics import mean, stdev

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.models import faults, imputation, normal
from gaugelake.operators import clipping, detectors, health, shifts, skew
from gaugelake.plans import loading, maintenance
from gaugelake.runtime import (
    BROADCAST_BYTES_CONF,
    GROUP_ROWS_CONF,
    measure,
    setting,
    small_tasks,
)
from tests.comparing import assert_same_rows
from tests.samples import frame, at_minute, readings

FILES, FILE_ROWS = 8, 20


class PackedReadings:
    """Readings stored in several files that the session would pack into a single input partition."""

    def __init__(self, stored_df: DataFrame) -> None:
        self.stored = stored_df

    def check(self, job: Callable[[DataFrame], object]) -> None:
        """Assert that the job performs a full scan using tasks that read at most two files each."""
        small_task_rows = self.stored.sparkSession.sparkContext.accumulator(0)
        max_task_rows = 2 * FILE_ROWS

        def count_small_task_rows(batches):
            buffered_batches = list(batches)
            row_count = sum(batch.num_rows for batch in buffered_batches)
            small_task_rows.add(row_count if row_count <= max_task_rows else 0)
            yield from buffered_batches

        job(self.stored.mapInArrow(count_small_task_rows, self.stored.schema))
        assert small_task_rows.value >= FILES * FILE_ROWS


@pytest.fixture
def packed(spark, tmp_path) -> Iterator[PackedReadings]:
    rows = [
        (at_minute(n), f"dev-{n % 2}", float(n % 9), float(n % 5), 0.5, "site")
        for n in range(FILES * FILE_ROWS)
    ]
    readings(spark, rows).coalesce(1).write.option(
        "maxRecordsPerFile", FILE_ROWS
    ).parquet(str(tmp_path / "readings"))
    with setting(spark, "spark.sql.files.minPartitionNum", "1"):
        yield PackedReadings(spark.read.parquet(str(tmp_path / "readings")))


def test_small_tasks_keeps_smaller_partition_size_and_restores_config(spark):
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1k"):
        original_conf = spark.conf.getAll
        with small_tasks(spark):
            assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1024"
        assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("limit", [0, 640])
def test_join_prefilter_has_no_false_negatives(spark, limit):
    df = spark.range(1000)
    with setting(spark, BROADCAST_BYTES_CONF, str(limit)):
        candidates_df, unmatched_df = skew.split_by_join_candidates(
            df, measure(df.filter("id % 10 = 0")), ["id"]
        )
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert_same_rows(
        candidates_df.union(unmatched_df), [(row_id,) for row_id in range(1000)]
    )


def test_rolling_scores_use_one_shuffle_and_no_joins(spark, capsys):
    detectors.detect_rolling_outliers(
        readings(spark, [(at_minute(step), "dev", float(step)) for step in range(20)])
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    "limit", ["1000", "40"], ids=["by reading", "one device by instant"]
)
def test_rolling_baselines_span_midnight_and_exclude_current_timestamp(spark, limit):
    midnight = 24 * 60 - 60 * at_minute(0).hour - at_minute(0).minute
    offsets_by_device = {
        "quiet": range(-65, 0, 3),
        "busy": [*range(-65, 10), *range(-65, 10)],
    }
    rows, expected = [], []
    for device, offsets in offsets_by_device.items():
        rows += [
            (at_minute(midnight + offset), device, float(offset % 7))
            for offset in offsets
        ]
        rows += [
            (at_minute(midnight + 1), device, value) for value in (90.0, 90.0, None)
        ]
        baseline_values = [offset % 7 for offset in offsets if -59 <= offset < 1]
        expected += [
            (
                device,
                len(baseline_values),
                float(mean(baseline_values)),
                stdev(baseline_values),
            )
        ] * 2
    with setting(spark, GROUP_ROWS_CONF, limit):
        result_df = detectors.detect_rolling_outliers(readings(spark, rows))
    assert_same_rows(
        result_df.select("device_id", "base_count", "base_mean", "base_std"), expected
    )


def test_resampling_uses_small_tasks(packed):
    packed.check(lambda df: health.resample_and_fill(df).collect())


def test_fault_classifier_aggregates_context_in_small_tasks(packed):
    packed.check(
        lambda df: faults.FaultClassifier.train(
            packed.stored.withColumn("is_fault", F.lit(False)), df
        )
    )


def test_robust_detector_counts_values_in_small_tasks(packed):
    packed.check(lambda df: detectors.robust(df).collect())


def test_normal_behavior_model_counts_values_in_small_tasks(packed):
    packed.check(lambda df: normal.fit(df))


def test_locations_per_minute_are_counted_in_small_tasks(packed):
    packed.check(lambda df: health.find_shared_device_ids(df).collect())


def test_cusum_aggregates_points_in_small_tasks(packed):
    packed.check(lambda df: shifts.cusum_alarms(df).collect())


def test_ewma_aggregates_points_in_small_tasks(packed):
    packed.check(lambda df: shifts.ewma_chart(df).collect())


def test_drift_counts_values_in_small_tasks(packed):
    packed.check(lambda df: health.distribution_drift(df, packed.stored).collect())


def test_per_file_row_counts_do_not_shuffle_readings(spark, lake, capsys):
    keys = [f"bronze/dt=2024-03-01/hour=01/{name}.csv" for name in "abc"]
    for key, values in zip(keys, ([1.0, 1.0, 2.0], [1.0, 3.0])):
        df = readings(spark, [(at_minute(0), "dev", value) for value in values])
        lake.silver.append(df.withColumn("object_key", F.lit(key)))
    maintenance.deduplicate(lake)
    uploads_df = frame(
        spark, {"upload_id": "bigint", "object_key": "string"}, enumerate(keys)
    )
    summary_df = loading.describe_uploads(lake, uploads_df)
    summary_df.explain()
    assert "hashpartitioning(event_time" not in capsys.readouterr().out
    assert_same_rows(
        summary_df.select("object_key", "silver_rows"), zip(keys, [3, 2, 0])
    )


def test_imputation_counts_values_in_small_tasks(packed):
    packed.check(lambda df: imputation.impute_humidity(df, packed.stored))


def test_clipping_counts_values_in_small_tasks(packed):
    packed.check(lambda df: clipping.sigma_clipped_baselines(df).collect())
