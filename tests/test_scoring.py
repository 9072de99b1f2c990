"""Tests for z-score anomaly detection, covering hand-computed cases and the query plan."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from gaugelake.operators import detectors, scoring
from gaugelake.queries.extracts import history
from gaugelake.schemas import SCORE_COLUMNS, Metric
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import frame, readings, make_series

# Each case is (input values, mean, standard deviation, z-score of the last value, anomaly count).
CASES = {
    "single": ([5.0], 5.0, None, 0.0, 0),
    "constant": ([0.1] * 12, 0.1, 0.0, 0.0, 0),
    "dead": ([None, math.nan], None, None, 0.0, 0),
    "too few": ([20.0] * 9 + [80.0], 26.0, 18.973666, 2.846050, 0),
    "just enough": ([20.0] * 10 + [80.0], 25.454545, 18.090681, 3.015113, 1),
    "low side": ([50.0] * 10 + [10.0], 46.363636, 12.060454, -3.015113, 1),
    "gaps skipped": (
        [None, math.nan, math.inf] + [20.0] * 10 + [80.0],
        25.454545,
        18.090681,
        3.015113,
        1,
    ),
    "withdrawn": ([20.0] * 10 + [80.0] * 2, 30.0, 23.354968, 2.140872, 0),
}


def test_scores_match_hand_computed_values(spark):
    df = readings(
        spark,
        [
            row
            for device, (values, *_) in CASES.items()
            for row in make_series(device, values)
        ],
    )
    result_df = (
        scoring.flag_anomalies(df.repartition(5))
        .groupBy("device_id")
        .agg(
            F.max("avg_t"),
            F.max("std_t"),
            F.max_by("z_temp", "event_time"),
            F.count_if("is_anomaly"),
        )
    )
    for device, *stats in collect_rows(result_df):
        assert stats == pytest.approx(list(CASES[device][1:]), abs=1e-6), device


def test_threshold_is_exclusive_and_flags_each_reading_once(spark):
    scores = [
        (3.0, -3.0, 0.0),
        (3.000001, 0.0, 0.0),
        (0.0, 0.0, -3.000001),
        (4.0, 5.0, 6.0),
    ]
    assert_same_rows(
        frame(spark, SCORE_COLUMNS, scores).filter(scoring.is_anomalous()), scores[1:]
    )


def test_variance_overflow_flags_no_anomalies(spark):
    assert (
        scoring.anomalies(
            readings(spark, make_series("huge", [1e308, -1e308, 1.7e308] * 5))
        ).count()
        == 0
    )


def test_z_scores_have_zero_mean_and_unit_stddev(spark, small_folder):
    scored_df = scoring.score(history(spark, small_folder)).filter(
        "std_t > 0 AND temp_c IS NOT NULL"
    )
    stats = collect_rows(
        scored_df.groupBy("device_id")
        .agg(F.avg("z_temp"), F.stddev_samp("z_temp"))
        .drop("device_id")
    )
    assert len(stats) > 10
    assert_same_rows(stats, [(0.0, 1.0)] * len(stats))


def test_anomalies_are_independent_of_row_order_and_partitioning(spark, odd_folder):
    df = history(spark, odd_folder)
    shuffled_df = df.repartition(7).sortWithinPartitions(F.desc("temp_c"))
    assert_same_rows(
        scoring.anomalies(shuffled_df), collect_rows(scoring.anomalies(df))
    )


def test_merged_moments_match_full_recompute(spark, odd_folder):
    df = history(spark, odd_folder)
    early_df, late_df = (
        scoring.compute_device_moments(df.filter(predicate))
        for predicate in ("day = 29", "day <> 29")
    )
    merged_df = scoring.moments_to_baselines(scoring.merge_moments(early_df, late_df))
    assert_same_rows(merged_df, collect_rows(scoring.compute_device_baselines(df)))
    assert collect_rows(
        merged_df.filter("device_id = 'frozen'").select("avg_t", "std_t")
    ) == [(0.1, 0.0)]


def test_score_supports_custom_keys_and_metrics(spark):
    pressure = Metric("pressure", "p", "pressure")
    df = frame(
        spark, {"pump": "string", "pressure": "double"}, [("a", 1.0), ("a", 3.0)]
    )
    scored_df = scoring.score(df, by=["pump"], metrics=[pressure])
    assert_same_rows(
        scored_df.select("pressure", pressure.score),
        [(1.0, -(0.5**0.5)), (3.0, 0.5**0.5)],
    )


def test_leave_one_out_flags_outlier_in_sample_too_small_for_z_score(spark):
    df = readings(
        spark,
        make_series("young", [20.0, 21.0, 22.0, 80.0])
        + make_series("others equal", [20.0] * 20 + [80.0]),
    )
    result_df = detectors.detect_leave_one_out_outliers(df).select(
        "device_id", "value", "base_count", "base_mean", "base_std", "score"
    )
    assert_same_rows(result_df, [("young", 80.0, 3, 21.0, 1.0, 59.0)])
