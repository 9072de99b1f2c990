"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from gaugelake.models import imputation, normal
from gaugelake.operators import (
    cleaning,
    detectors,
    health,
    quality,
    reports,
    scoring,
    shifts,
)
from gaugelake.plans import dashboards
from gaugelake.queries.extracts import history, read_raw_readings
from gaugelake.schemas import READING_COLUMNS


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_scoring_uses_broadcast_join_and_column_pruning(spark, small_folder, plan_of):
    plan = plan_of(scoring.anomalies(history(spark, small_folder)).select("device_id"))
    assert "BroadcastHashJoin" in plan
    assert not any(
        fragment in plan
        for fragment in ("hashpartitioning", "Window", "Python", "location:string")
    )


def test_cleaning_scans_once_without_shuffles_or_python_udfs(
    spark, small_folder, plan_of
):
    plan = plan_of(
        cleaning.to_silver(read_raw_readings(spark, small_folder)).select(
            *READING_COLUMNS
        )
    )
    assert plan.count("FileScan") == 1 and "IsNotNull(device_id)" in plan
    assert "Exchange" not in plan and "Python" not in plan


def test_daily_top_devices_limit_is_applied_before_the_shuffle(
    spark, small_folder, plan_of
):
    plan = plan_of(
        reports.rank_top_devices_per_day(
            scoring.flag_anomalies(history(spark, small_folder))
        )
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "operator",
    [
        health.stuck_sensor_runs,
        health.sensor_outages,
        health.location_history,
        health.resample_and_fill,
    ],
)
def test_device_series_is_never_shuffled_to_a_single_partition(
    spark, small_folder, plan_of, operator
):
    plan = plan_of(operator(history(spark, small_folder)))
    shuffle_keys = [
        set(re.findall(r"(\w+)#", keys))
        for keys in re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    ]
    assert shuffle_keys and all(keys - {"device_id", "metric"} for keys in shuffle_keys)
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("chart", [shifts.ewma_chart, shifts.cusum_alarms])
def test_control_charts_use_no_python_udfs(spark, small_folder, plan_of, chart):
    assert "Python" not in plan_of(chart(history(spark, small_folder)))


@pytest.mark.parametrize(
    "job, scans",
    [
        (lambda lake, df: dashboards.refresh_dashboards(lake, df), 2),
        (lambda _, df: detectors.robust(df).collect(), 2),
        (lambda _, df: normal.score_outliers(df, normal.fit(df)).collect(), 3),
        (lambda lake, df: imputation.impute_humidity(df, lake.readings()).collect(), 3),
        (
            lambda lake, df: quality.count_rows_by_stage(
                df.select(*(F.col(name).cast("string") for name in READING_COLUMNS)),
                lake.readings(),
            ).collect(),
            2,
        ),
    ],
    ids=["dashboards", "robust scores", "outlier scores", "imputation", "stage counts"],
)
def test_job_does_not_exceed_expected_scan_count(lake, small_folder, job, scans):
    history_df = history(lake.spark, small_folder)
    rows_read = lake.spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    job(lake, history_df.mapInArrow(count_rows, history_df.schema))
    assert 0 < rows_read.value <= scans * history_df.count()
