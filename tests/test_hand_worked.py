"""Small boundary cases for each rule, with hand-calculated expected results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from gaugelake.models import imputation
from gaugelake.operators import (
    alerts,
    detectors,
    health,
    incidents,
    quality,
    recurrences,
    scoring,
    shifts,
    summaries,
    tuning,
    uploads,
)
from gaugelake.queries.extracts import EXTRACT_SCHEMAS
from gaugelake.schemas import DOCUMENT_COLUMNS, READING_COLUMNS
from tests.comparing import assert_same_rows
from tests.samples import at, frame, at_minute, raw, readings, make_series


def flagged(spark, rows):
    """Build a readings DataFrame where `is_anomaly` is true only for rows whose location is "anomaly"."""
    return frame(spark, READING_COLUMNS, rows).withColumn(
        "is_anomaly", F.col("location").eqNullSafe("anomaly")
    )


def anomaly(minute: float) -> tuple:
    return at_minute(minute), "a", None, None, None, "anomaly"


def test_surge_after_anomaly_free_day_triggers_alert(spark):
    normal_rows = [
        (at_minute(60 * hour + minute), "a")
        for hour in range(24)
        for minute in range(10)
    ]
    surges_df = alerts.detect_surges(
        flagged(spark, normal_rows + [anomaly(24 * 60)] * 100)
    )
    rate = 0.5 / 241
    score = (100 - 100 * rate) / math.sqrt(100 * rate * (1 - rate))
    assert_same_rows(
        surges_df.filter("status = 'ALERT'").select("hour_start", "surge_score"),
        [(at_minute(24 * 60), score)],
    )


def test_context_window_extends_600_seconds_and_ignores_extreme_values_outside_it(
    spark,
):
    second = 1 / 60
    normal = [
        (-600, 1e17),
        (-10 - second, 1.0),
        (-10, 40.0),
        (0, 50.0),
        (10, 60.0),
        (10 + second, 1e17),
    ]
    rows = [(at_minute(700 + minute), "a", None, value) for minute, value in normal] + [
        anomaly(700),
        anomaly(3000),
    ]
    context_df = incidents.context(flagged(spark, rows)).drop(
        "device_id", "avg_temp_c", "avg_vibration_g"
    )
    expected = [
        (at_minute(700), at_minute(690), at_minute(710), 3, 50.0),
        (at_minute(3000), at_minute(710 + second), None, 0, None),
    ]
    assert_same_rows(context_df, expected)


def test_robust_scores_use_median_and_mad(spark):
    # The median is 3.5 and the median absolute deviation (MAD) is 1.5. The second device has a MAD of zero.
    rows = make_series("a", [1.0, 2.0, 3.0, 4.0, 5.0, 20.0]) + make_series(
        "b", [1.0, 1.0, 1.0, 50.0]
    )
    outliers_df = detectors.robust(readings(spark, rows)).select(
        "device_id", "value", "median_value", "mad", "score"
    )
    assert_same_rows(outliers_df, [("a", 20.0, 3.5, 1.5, detectors.MAD_SCALE * 11)])


def test_stage_counts_require_eleven_values_to_flag_anomaly(spark):
    history_df = readings(
        spark, make_series("ten", [20.0] * 9) + make_series("eleven", [20.0] * 10)
    )
    incoming_df = raw(
        spark,
        "2024-03-01T00",
        [
            *make_series("ten", [80.0]),
            *make_series("eleven", [80.0]),
            ("junk", "eleven", 900.0),
        ],
    )
    expected_counts = {
        "raw": 3,
        "cleaned": 2,
        "partitioned": 2,
        "silver": 21,
        "anomalies": 1,
    }
    assert_same_rows(
        quality.count_rows_by_stage(incoming_df, history_df), expected_counts.items()
    )


def test_upload_is_assigned_to_batch_by_arrival_hour(spark):
    key = "bronze/dt=2024-02-29/hour=23/a.csv"
    upload_log = frame(
        spark,
        EXTRACT_SCHEMAS["bronze_files"],
        [(1, key, at_minute(60 - 1 / 60), ""), (2, key, at_minute(60), "")],
    )
    expected = [
        (1, at("2024-02-29 23:00"), "20240229T230000Z", False),
        (2, at("2024-03-01"), "20240301T000000Z", True),
    ]
    assert_same_rows(
        uploads.assign_upload_batches(upload_log).select(
            "upload_id", "batch_time", "stamp", "missed"
        ),
        expected,
    )


def test_invalid_documents_report_first_error_and_next_valid_version(spark, crowded):
    errors_by_body = {
        " \t\r\n": "blank",
        "\x0c": "invalid_json",
        "[{}] []": "invalid_json",
        "{},{}": "invalid_json",
        "[{'anomaly_count': 1}]": "invalid_json",
        '[{"anomaly_count": NaN}]': "invalid_json",
        '"{}"': "bad_shape",
        "null": "bad_shape",
        '[{"anomaly_count": null}, "{}"]': "bad_shape",
        "[null]": "bad_shape",
        '{"anomaly_count": null}': "bad_count",
        '[{"anomaly_count": 1, "anomaly_count": "many"}]': "bad_count",
        '[{"anomaly_count": [1]}]': "bad_count",
        '[{"anomaly_count": "Infinity"}]': "bad_count",
    }
    valid_bodies = [
        " [ ] ",
        '{"a": {"b": 1, "b": 2}}',
        '[{"anomaly_count": true, "anomaly_count": "-2.5"}, {"anomaly_count": 1e999}]',
    ]
    rows = [
        (version_id, "b", "k", at_minute(0), body)
        for version_id, body in enumerate([*errors_by_body, *valid_bodies])
    ]
    rows += [
        (50, "b", "k", at_minute(-1), "[]"),
        (-1, "b", "k", at_minute(1), ""),
        (60, "b", "K", at_minute(2), "[]"),
    ]
    invalid_df = summaries.find_invalid_versions(
        frame(spark, DOCUMENT_COLUMNS, rows)
    ).select("version_id", "problem", "mended_by")
    assert_same_rows(
        invalid_df,
        [
            *(
                (version_id, error, len(errors_by_body))
                for version_id, error in enumerate(errors_by_body.values())
            ),
            (-1, "blank", None),
        ],
    )


def test_duplicate_json_keys_are_valid_with_default_session_config(spark):
    default_session = spark.newSession()
    default_session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    documents_df = frame(
        default_session,
        {"body": "string"},
        [('[{"hour":1,"hour":2,"anomaly_count":5},{"anomaly_count":2,"hour":"3"}]',)],
    )
    assert_same_rows(summaries.compute_document_totals(documents_df), [(False, 7)])
    assert_same_rows(
        summaries.explode_summary_hours(summaries.parse(documents_df)).select("hour"),
        [(2,), (None,)],
    )


@pytest.mark.parametrize("level", [5e6, 1e15])
def test_imputation_fits_extreme_values_without_biasing_other_devices(spark, level):
    def estimate_humidity(history, devices):
        incoming_df = readings(
            spark, [(at_minute(90), device, 20.0) for device in devices]
        )
        imputed_rows = (
            imputation.impute_humidity(readings(spark, history), incoming_df)
            .orderBy("device_id")
            .collect()
        )
        return [row.humidity_estimate for row in imputed_rows]

    extreme_rows = [(at_minute(minute), "huge", 20.0, level) for minute in range(20)]
    normal_rows = [
        (at_minute(minute), device, 20.0, 50.0)
        for minute in range(20)
        for device in "abc"
    ]
    assert estimate_humidity(extreme_rows, ["huge", "new"]) == pytest.approx(
        [level, level]
    )
    assert estimate_humidity(
        extreme_rows + normal_rows, ["a", "huge", "new"]
    ) == pytest.approx([50, level, 50], rel=1e-3)


def test_all_null_days_add_no_passes_for_skewed_device(spark, crowded, monkeypatch):
    passes, original_measure = [], recurrences.measure
    monkeypatch.setattr(
        recurrences,
        "measure",
        lambda *args, **kwargs: passes.append(1) or original_measure(*args, **kwargs),
    )

    def count_passes(null_days: int) -> int:
        null_rows = [(at_minute(1440 * day), "a") for day in range(1, null_days + 1)]
        rows = (
            make_series("a", [1.0, 2.0, 9.0] * 4)
            + null_rows
            + make_series("a", [9.0, 1.0] * 4, 1440 * 40)
        )
        passes.clear()
        shifts.ewma_chart(readings(spark, rows)).count()
        return len(passes)

    assert count_passes(30) == count_passes(0)


def test_episode_gap_threshold_is_inclusive(spark):
    rows = make_series("a", [20.0] * 200, -300) + [
        (at_minute(minute), "a", 80.0) for minute in (0, 10, 20 + 1 / 60)
    ]
    episodes_df = incidents.group_anomaly_episodes(
        scoring.anomalies(readings(spark, rows)), 600
    )
    expected = [
        (at_minute(0), at_minute(10), 2),
        (at_minute(20 + 1 / 60), at_minute(20 + 1 / 60), 1),
    ]
    assert_same_rows(
        episodes_df.select("episode_start", "episode_end", "anomaly_count"), expected
    )


def test_rolling_baseline_looks_back_3600_seconds_and_requires_ten_values(spark):
    # Five values of 19 and five of 21 have mean 20 and variance 10 / 9. The late device's first is outside the window.
    rows = make_series("on time", [19.0, 21.0] * 5) + make_series(
        "late", [19.0, 21.0] * 5
    )
    rows += [(at_minute(60), "on time", 30.0)] * 2 + [
        (at_minute(60 + 1 / 60), "late", 30.0)
    ]
    outliers_df = detectors.detect_rolling_outliers(readings(spark, rows)).select(
        "device_id", "base_count", "base_mean", "score"
    )
    assert_same_rows(outliers_df, [("on time", 10, 20.0, 10 / math.sqrt(10 / 9))] * 2)


def test_simplex_vertices_have_equal_mahalanobis_distance(spark):
    # Simplex vertices have squared distance (n - 1)^2 / n from their mean. Three readings give a singular covariance.
    vertices = [(0.0, 0.0, 0.0), (2.0, 0.0, 0.0), (1.0, 30.0, 0.0), (5.0, 1.0, 0.5)]
    rows = [
        (at_minute(0), device, *vertex)
        for device, size in (("a", 4), ("b", 3))
        for vertex in vertices[:size]
    ]
    anomalies_df = detectors.detect_multivariate_anomalies(
        readings(spark, rows), limit=2.2
    ).select("device_id", "distance_sq")
    assert_same_rows(anomalies_df, [("a", 2.25)] * 4)


def test_cold_start_device_is_scored_against_established_devices_at_same_location(
    spark,
):
    established_rows = [
        (at_minute(minute), "old", value, None, None, "hall")
        for minute, value in enumerate([19.0, 21.0] * 5 + [20.0])
    ]
    cold_start_rows = [
        (at_minute(0), "new", value, None, None, location)
        for value, location in ((22.9, "hall"), (24.0, "hall"), (99.0, "yard"))
    ]
    outliers_df = detectors.detect_cold_start_outliers(
        readings(spark, established_rows + cold_start_rows)
    ).select("device_id", "value", "score")
    assert_same_rows(outliers_df, [("new", 24.0, 4.0)])


def test_sweep_counts_only_scores_above_each_threshold(spark):
    # A single outlier among n values has z-score (n - 1) / sqrt(n), which is 3.75 for n = 16 and 2.67 for n = 9.
    rows = make_series("a", [20.0] * 15 + [80.0]) + make_series(
        "b", [20.0] * 8 + [80.0], 60
    )
    sweep_df = tuning.sweep_thresholds(readings(spark, rows)).select(
        "threshold", "anomaly_count", "hum_count", "hour_count"
    )
    assert_same_rows(
        sweep_df,
        [
            (threshold, count, 0, count)
            for threshold, count in zip(
                (2.0, 2.5, 3.0, 3.5, 4.0, 5.0), (2, 2, 1, 1, 0, 0)
            )
        ],
    )


def test_reporting_gap_must_exceed_3600_seconds(spark):
    last_ts = at_minute(120 + 1 / 60)
    rows = [
        (at_minute(0), "a"),
        (at_minute(60), "a"),
        (last_ts, "a"),
        (at_minute(60), "silent"),
        (at_minute(60 + 1 / 60), "just"),
    ]
    expected = [
        ("a", at_minute(60), last_ts, 3601),
        ("silent", at_minute(60), None, 3601),
    ]
    assert_same_rows(health.find_reporting_gaps(readings(spark, rows)), expected)


def test_drift_trend_matches_least_squares_fit(spark):
    rows = [
        (at_minute(1440 * day), "a", value, 5.0)
        for day, value in enumerate([1.0, 3.0, 2.0])
    ] + make_series("once", [1.0])
    expected = [
        ("a", "temp_c", 3, 0.5, 2.5, 0.25),
        ("a", "humidity_pc", 3, 0.0, 5.0, None),
    ]
    assert_same_rows(health.fit_drift_trends(readings(spark, rows)), expected)


def test_outage_requires_ten_consecutive_timestamps_with_missing_values(spark):
    rows = make_series("dead", [1.0] + [None] * 9 + [float("nan"), 2.0]) + make_series(
        "nine", [None] * 9 + [1.0]
    )
    outages_df = (
        health.sensor_outages(readings(spark, rows))
        .filter("metric = 'temp_c'")
        .drop("metric")
    )
    assert_same_rows(
        outages_df, [("dead", at_minute(1), at_minute(10), 10, at_minute(11))]
    )


def test_device_id_is_shared_if_seen_at_two_locations_in_same_minute(spark):
    observations = [
        ("a", 0, "north"),
        ("a", 59 / 60, "south"),
        ("a", 1, "north"),
        ("moved", 59 / 60, "north"),
        ("moved", 1, "south"),
    ]
    rows = [
        (at_minute(minute), device, None, None, None, location)
        for device, minute, location in observations
    ]
    assert_same_rows(
        health.find_shared_device_ids(readings(spark, rows)), [("a", 2, 1, 2)]
    )


def test_clock_is_faulty_if_ahead_or_over_thirty_days_behind(spark):
    cutoff_minute = -30 * 1440
    rows = [
        (at_minute(0), "fine"),
        (at_minute(cutoff_minute), "fine"),
        (at_minute(1 / 60), "ahead"),
        (at_minute(cutoff_minute - 1 / 60), "reset"),
    ]
    assert_same_rows(
        quality.detect_clock_faults(raw(spark, "2024-02-29T23", rows)),
        [("ahead", 1, 1, 0, 1), ("reset", 1, 0, 1, 0)],
    )


def test_incoming_rows_are_classified_as_new_duplicate_or_conflicting(spark):
    history_df = readings(
        spark, make_series("a", [1.0, float("nan")]) * 2 + make_series("a", [2.0])
    )
    incoming_rows = (
        make_series("a", [2.0, None]) * 2
        + make_series("a", [3.0])
        + make_series("A", [1.0])
        + [("junk", "a")]
    )
    assert_same_rows(
        quality.reconcile_with_history(
            raw(spark, "2024-03-01T00", incoming_rows), history_df
        ),
        [("2024-03-01", "00", 1, 4, 1)],
    )
