"""Test exactly-once processing when a stream restarts after partially writing a micro-batch."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gaugelake.models import normal
from gaugelake.plans.baselines import build_baselines
from gaugelake.plans.loading import import_history
from gaugelake.schemas import BRONZE_COLUMNS, DOCUMENT_COLUMNS, NOTIFICATION_COLUMNS
from gaugelake.sources.lake import Lake
from gaugelake.sources.replay import read_table_stream
from gaugelake.streaming import adaptive, alerts, detection, silver, status
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import frame, at_minute, raw, readings, make_series
from tests.stops import stop_at

STEADY_ROWS = make_series("a", [20.0, 21.0] * 6)
SPIKE_ROWS = make_series("a", [80.0], 30)
ALERTING_BODY = '[{"anomaly_count": 1}]'


def replay_with_crash(
    source_table, batch_dfs, start_query: Callable, crash_path: str
) -> None:
    """Stream all batches, crashing during the last, then restart twice: once to recover and once with no new data."""
    for batch_df in batch_dfs[:-1]:
        source_table.append(batch_df)
        start_query().awaitTermination()
    source_table.append(batch_dfs[-1])
    with pytest.raises(StreamingQueryException, match="Stopped"), stop_at(
        touching=crash_path
    ):
        start_query().awaitTermination()
    for _ in range(2):
        start_query().awaitTermination()


def replay_readings_with_crash(
    lake, job: Callable, batches: list[list[tuple]], crash_path: str
) -> None:
    source_table = lake.table("inbox", BRONZE_COLUMNS)
    batch_dfs = [
        raw(lake.spark, f"2024-03-0{1 + 2 * index}T00", rows)
        for index, rows in enumerate(batches)
    ]
    replay_with_crash(
        source_table,
        batch_dfs,
        lambda: job(lake, read_table_stream(source_table)),
        crash_path,
    )


def read_temperatures(table):
    return table.read().select("event_time", "device_id", "temp_c")


def test_new_files_are_cleaned_exactly_once(lake):
    batch_dfs = [
        raw(lake.spark, "2024-03-01T05", STEADY_ROWS),
        raw(lake.spark, "2024-03-01T00", STEADY_ROWS + [("junk", "a")]),
    ]
    replay_with_crash(
        lake.bronze, batch_dfs, lambda: silver.clean_new_files(lake), "silver/finished"
    )
    assert_same_rows(read_temperatures(lake.silver), STEADY_ROWS * 2)


def test_files_are_ingested_regardless_of_modification_time(lake):
    for batch in ("2024-03-01T05", "2024-03-01T00"):
        lake.bronze.append(raw(lake.spark, batch, SPIKE_ROWS))
        for path in Path(lake.bronze.path).rglob("hour=00/part-*"):
            os.utime(path, (86_400, 86_400))
        silver.clean_new_files(lake).awaitTermination()
    assert_same_rows(read_temperatures(lake.silver), SPIKE_ROWS * 2)


def test_long_running_stream_starts_with_empty_source(lake):
    query = silver.clean_new_files(lake, every="100 milliseconds")
    try:
        for batch in ("2024-03-01T00", "2024-03-01T01"):
            lake.bronze.append(raw(lake.spark, batch, SPIKE_ROWS))
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(read_temperatures(lake.silver), SPIKE_ROWS * 2)


def test_deduplicates_across_restarts(lake):
    rows_with_duplicates = [
        (at_minute(0), "a", "20.00"),
        *STEADY_ROWS,
        *SPIKE_ROWS,
        *SPIKE_ROWS,
    ]
    replay_readings_with_crash(
        lake,
        silver.append_distinct,
        [STEADY_ROWS * 2, rows_with_duplicates],
        "silver/receipts",
    )
    assert_same_rows(read_temperatures(lake.silver), STEADY_ROWS + SPIKE_ROWS)


def test_location_metrics_do_not_double_count(lake):
    replay_readings_with_crash(
        lake,
        status.track_locations,
        [make_series("a", [1.0, 2.0], 59), make_series("b", [4.0])],
        "location_hourly/finished",
    )
    result_df = (
        status.location_metrics_table(lake)
        .read()
        .select("location", "hour_start", "reading_count", "avg_temp_c")
    )
    assert_same_rows(
        result_df, [(None, at_minute(0), 2, 2.5), (None, at_minute(60), 1, 2.0)]
    )


def test_late_row_does_not_overwrite_device_status(lake):
    replay_readings_with_crash(
        lake,
        status.track_devices,
        [SPIKE_ROWS + make_series("b", [1.0]), STEADY_ROWS],
        "device_status/finished",
    )
    result_df = (
        status.device_status(lake)
        .read()
        .select("device_id", "temp_c", "reading_count", "silent")
    )
    assert_same_rows(result_df, [("a", 80.0, 13, False), ("b", 1.0, 1, True)])


def test_stored_baselines_flag_each_anomaly_exactly_once(lake):
    build_baselines(lake, readings(lake.spark, STEADY_ROWS))
    replay_readings_with_crash(
        lake,
        detection.flag_against_stored,
        [SPIKE_ROWS, SPIKE_ROWS + make_series("unknown", [999.0])],
        "live_anomalies/finished",
    )
    assert_same_rows(read_temperatures(detection.live_anomalies(lake)), SPIKE_ROWS * 2)


def test_running_baselines_update_once_per_batch(lake):
    replay_readings_with_crash(
        lake,
        detection.flag_against_earlier,
        [STEADY_ROWS, SPIKE_ROWS],
        "running_baselines/pending",
    )
    assert_same_rows(read_temperatures(detection.running_anomalies(lake)), SPIKE_ROWS)
    assert collect_rows(
        lake.moments_table("running_baselines").read().select("readings")
    ) == [(13,)]


def test_gold_retracts_anomaly_after_restart(lake):
    replay_readings_with_crash(
        lake,
        detection.keep_gold_current,
        [STEADY_ROWS + SPIKE_ROWS, SPIKE_ROWS],
        "gold/pending",
    )
    assert_same_rows(read_temperatures(lake.silver), STEADY_ROWS + SPIKE_ROWS * 2)
    assert lake.gold.read().count() == 0


def test_adaptive_detector_tracks_level_shift_and_retains_model_versions(lake):
    import_history(
        lake,
        readings(
            lake.spark,
            make_series("a", [20.0, 21.0] * 6, -10 * 24 * 60)
            + make_series("off", [5.0], -10 * 24 * 60),
        ),
    )
    batches = [
        make_series("a", [40.0, 41.0] * 6),
        make_series("a", [40.5, 20.5], 48 * 60) + make_series("off", [5.0], 48 * 60),
    ]
    replay_readings_with_crash(
        lake, adaptive.score_and_retrain, batches, "adaptive/pending"
    )
    result_df = (
        adaptive.adaptive_scores(lake)
        .read()
        .select("model_version", "temp_c", "is_outlier")
    )
    assert_same_rows(
        result_df,
        [(0, row[2], True) for row in batches[0]]
        + [(1, 40.5, False), (1, 20.5, True), (1, 5.0, False)],
    )
    assert adaptive.model_versions_table(lake).folders() == [
        "version=0",
        "version=1",
        "version=2",
    ]


def test_retraining_does_not_rescan_history_or_double_count_replayed_batch(
    lake, monkeypatch
):
    import_history(
        lake, readings(lake.spark, make_series("a", [20.0, 21.0, 23.0] * 4, -30))
    )
    scans, original_read = [], Lake.readings
    monkeypatch.setattr(
        Lake, "readings", lambda *args: scans.append(1) or original_read(*args)
    )
    batches = [make_series("a", [22.0, 20.5, 21.5] * 4, start) for start in (0, 6 * 60)]
    replay_readings_with_crash(
        lake, adaptive.score_and_retrain, batches, "adaptive/pending"
    )
    assert len(scans) == 1
    models = adaptive.model_versions_table(lake).read().filter(
        "version = 2"
    ), normal.fit(lake.readings())
    incremental_fit, full_fit = (
        collect_rows(model.select("device_id", "temp_c_cycle.*")) for model in models
    )
    assert_same_rows(incremental_fit, full_fit)


def documents(lake, *minutes):
    return frame(
        lake.spark,
        DOCUMENT_COLUMNS,
        [(minute, "b", "k", at_minute(minute), ALERTING_BODY) for minute in minutes],
    )


def test_each_document_is_evaluated_exactly_once(lake):
    source_table = lake.table("inbox", DOCUMENT_COLUMNS)
    replay_with_crash(
        source_table,
        [documents(lake, 1), documents(lake, 2)],
        lambda: alerts.judge_documents(lake, read_table_stream(source_table)),
        "/finished",
    )
    assert_same_rows(
        alerts.document_verdicts_table(lake).read().select("version_id", "status"),
        [(1, "ALERT"), (2, "ALERT")],
    )


def test_throttle_state_persists_across_restarts(lake):
    source_table = lake.table("inbox", DOCUMENT_COLUMNS)
    batch_dfs = [documents(lake, 0, 10), documents(lake, 359, 360, 719)]
    replay_with_crash(
        source_table,
        batch_dfs,
        lambda: alerts.throttle_alerts(lake, read_table_stream(source_table)),
        "sent_alerts/pending",
    )
    decisions_df = (
        alerts.throttle_decisions(lake).read().select("version_id", "sent_version_id")
    )
    assert_same_rows(decisions_df, [(0, 0), (10, 0), (359, 0), (360, 360), (719, 360)])
    assert_same_rows(
        alerts.sent_alerts(lake).read().select("version_id"), [(0,), (360,)]
    )


def test_late_notification_matches_document_from_previous_day(lake):
    documents_table = lake.table("documents", DOCUMENT_COLUMNS)
    notifications_table = lake.table("notices", NOTIFICATION_COLUMNS)
    documents_table.append(documents(lake, 54, 55, 66))
    notification_df = frame(
        lake.spark,
        NOTIFICATION_COLUMNS,
        [(1, at_minute(65), [{"bucket": "b", "object_key": "k"}])],
    )

    def start_query():
        return alerts.match_notices(
            lake,
            read_table_stream(documents_table),
            read_table_stream(notifications_table),
        )

    replay_with_crash(
        notifications_table,
        [notification_df.limit(0), notification_df],
        start_query,
        "unannounced/pending",
    )
    assert_same_rows(
        alerts.unnotified_documents_table(lake).read().select("version_id"),
        [(54,), (66,)],
    )
