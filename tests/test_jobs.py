"""Tests for batch job output, idempotency and recovery after an interruption."""

from __future__ import annotations

import json
import logging
import random
import uuid
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gaugelake import Lake
from gaugelake.operators.alerts import ALERT_SUBJECT
from gaugelake.plans import alerting, baselines, hourly, loading, maintenance
from gaugelake.queries.extracts import EXTRACT_SCHEMAS
from gaugelake.runtime import setting
from gaugelake.schemas import (
    BRONZE_COLUMNS,
    DOCUMENT_COLUMNS,
    NOTIFICATION_COLUMNS,
    RAW_COLUMNS,
    READING_COLUMNS,
    SILVER_COLUMNS,
)
from gaugelake.sources import bronze, catalog
from gaugelake.sources.lake import BatchHour
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import (
    as_text,
    at,
    make_csv_text,
    frame,
    at_minute,
    raw,
    readings,
    make_series,
)
from tests.stops import Stopped, stop_at

FIRST, SECOND = "2024-03-01T00", "2024-03-01T01"
ROWS_WITH_SPIKE = make_series("007", [20.0] * 10 + [80.0])
SECOND_SPIKE_ROWS = make_series("007", [80.0], 70)


def database() -> str:
    return f"test_{uuid.uuid4().hex}"


def select_temperatures(df):
    return df.select("event_time", "device_id", "temp_c")


def get_data_file_paths(table) -> set[str]:
    return {
        str(path.relative_to(table.path)) for path in Path(table.path).rglob("part-*")
    }


def test_landing_round_trips_special_characters(lake):
    rng = random.Random(0)
    # Generate random text from characters that need special handling in CSV.
    tokens = [",", '"', "\\", " ", "\t", "\n", "\r", "\r\n", "#", "null", "é", "第"]
    records = [
        ["".join(rng.choices(tokens, k=rng.randint(0, 4))) or None for _ in RAW_COLUMNS]
        for _ in range(400)
    ]
    rows = [
        [*fields, "2024-03-01", "09"] for fields in [*records, [None] * 6, RAW_COLUMNS]
    ]
    loading.land(lake, frame(lake.spark, BRONZE_COLUMNS, rows))
    assert_same_rows(lake.bronze.read(), rows)
    assert all(
        Path(lake.bronze.path, file_path)
        .read_text()
        .startswith(",".join(RAW_COLUMNS) + "\n")
        for file_path in get_data_file_paths(lake.bronze)
    )


def test_landing_overwrites_only_the_redelivered_hour(lake):
    loading.land(
        lake,
        raw(lake.spark, FIRST, ROWS_WITH_SPIKE).union(
            raw(lake.spark, SECOND, ROWS_WITH_SPIKE)
        ),
    )
    loading.land(lake, raw(lake.spark, SECOND, SECOND_SPIKE_ROWS))
    assert_same_rows(
        lake.bronze.read().groupBy("hour").count(), [("00", 11), ("01", 1)]
    )


@pytest.mark.parametrize("by_device", [True, False])
def test_lake_detects_partition_layout_and_rejects_a_mismatch(
    spark, tmp_path, by_device
):
    loading.import_history(
        Lake(spark, str(tmp_path), by_device), readings(spark, ROWS_WITH_SPIKE)
    )
    assert Lake(spark, str(tmp_path)).by_device is by_device
    with pytest.raises(ValueError, match="cannot be mixed"):
        Lake(spark, str(tmp_path), not by_device)


def test_batch_hour_is_loaded_once_and_missing_hour_stays_pending(lake):
    hours = [BatchHour.parse(FIRST), BatchHour.parse(SECOND)]
    loading.land(lake, raw(lake.spark, FIRST, ROWS_WITH_SPIKE))
    assert loading.run_silver(lake, hours).hours == hours[:1]
    loading.land(lake, raw(lake.spark, SECOND, SECOND_SPIKE_ROWS))
    assert loading.run_silver(lake, hours).hours == hours[1:]
    assert loading.run_silver(lake, hours).hours == []
    assert_same_rows(
        select_temperatures(lake.readings()), ROWS_WITH_SPIKE + SECOND_SPIKE_ROWS
    )


def test_load_reports_counts_when_all_rows_are_rejected(lake):
    loading.land(
        lake, raw(lake.spark, FIRST, [("2024-03-01T08:00:00Z", "dev-001")] * 3)
    )
    report = loading.run_silver(lake, [BatchHour.parse(FIRST)])
    assert (report.raw, report.cleaned) == (3, 0)


def test_large_upload_is_read_in_splits_using_its_header(lake):
    rows = [as_text(row) for row in make_series("dev-001", map(float, range(300)))]
    partition_dir = Path(lake.bronze.path, BatchHour.parse(FIRST).folder)
    partition_dir.mkdir(parents=True)
    (partition_dir / "reversed.csv").write_bytes(
        ("﻿" + make_csv_text(list(RAW_COLUMNS)[::-1], rows, "\r\n")).encode()
    )
    with setting(lake.spark, "spark.sql.files.maxPartitionBytes", "2000"):
        bronze_df = bronze.read_bronze_rows(
            lake, bronze.list_bronze_files(lake, [BatchHour.parse(FIRST)])
        ).select(*RAW_COLUMNS)
        assert bronze_df.select(F.spark_partition_id()).distinct().count() > 3
        assert_same_rows(bronze_df, rows)


def test_quarantine_counts_reasons_and_is_cleared_by_valid_redelivery(lake):
    invalid_df = raw(lake.spark, FIRST, [("junk", "a"), ("junk", None), (None, "a")])
    assert loading.quarantine(lake, invalid_df) == {"bad_time": 2, "missing_time": 1}
    assert loading.quarantine(lake, raw(lake.spark, FIRST, ROWS_WITH_SPIKE)) == {}
    assert lake.quarantine.read().count() == 0


@pytest.mark.parametrize(
    "place",
    ["/silver/", "_runs/", "lake/silver_manifest", "_journal/gold_summary/finished"],
)
def test_interrupted_hourly_run_resumes_without_data_loss_or_duplicates(lake, place):
    loading.import_history(lake, readings(lake.spark, ROWS_WITH_SPIKE[:5]))
    raw_df = raw(
        lake.spark, FIRST, ROWS_WITH_SPIKE[5:] + make_series("dev-001", [1.0], 60)
    )
    db_name = database()
    with pytest.raises(Stopped), stop_at(
        step=int(place in ("/silver/", "_runs/")), touching=place
    ):
        hourly.run_hourly(lake, raw_df, db_name)
    result = hourly.run_hourly(lake, raw_df, db_name)
    assert (result.status, result.anomalies, result.fetched) == ("ALERT", 1, {})
    assert [tuple(row) for row in result.latest] == [("2024-02-29", "23", 1)]
    assert_same_rows(
        hourly.count_rows_by_layer(lake),
        [(at_minute(0), 11, 1, 1), (at_minute(60), 1, 0, 0)],
    )


def test_validation_fails_when_summary_table_is_missing(spark):
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        hourly.validate_summary(spark, database())


def test_table_registration_handles_special_characters_and_rejects_another_lake(
    spark, tmp_path
):
    db_name = database()
    source_lake = Lake(spark, str(tmp_path / "it's a 100% lake"))
    loading.import_history(source_lake, readings(spark, ROWS_WITH_SPIKE))
    assert spark.table(
        catalog.declare_table(
            source_lake.silver, db_name, catalog.SILVER_EVENTS, SILVER_COLUMNS
        )
    ).count() == len(ROWS_WITH_SPIKE)
    with pytest.raises(ValueError, match="already declared"):
        catalog.register_tables(Lake(spark, str(tmp_path / "other")), db_name)


def test_repair_adds_new_partitions_and_drops_missing_ones(lake):
    loading.import_history(lake, readings(lake.spark, make_series("a", [1.0, 2.0], 59)))
    table_name = catalog.declare_table(
        lake.silver, database(), catalog.SILVER_EVENTS, SILVER_COLUMNS
    )
    lake.silver.replace(
        readings(lake.spark, make_series("a", [3.0], 120)),
        [lake.silver.folder(2024, 2, 29, 23)],
    )

    def repair():
        return catalog.repair_partitions(lake.spark, table_name).select(
            F.col("partition")["hour"], "change"
        )

    assert_same_rows(repair(), [("23", "dropped"), ("0", "kept"), ("1", "added")])
    assert_same_rows(repair(), [("0", "kept"), ("1", "kept")])
    assert_same_rows(lake.spark.table(table_name).select("temp_c"), [(2.0,), (3.0,)])


def test_time_range_read_prunes_hour_partitions(lake):
    rows = [
        (at("2023-12-30 21:00") + timedelta(minutes=30 * i), "a", float(i))
        for i in range(64)
    ]
    loading.import_history(lake, readings(lake.spark, rows))
    start = at("2023-12-30 23:30")
    end = at("2024-01-01 02:00")
    range_df = lake.readings_between(start, end)
    assert_same_rows(
        select_temperatures(range_df), [row for row in rows if start <= row[0] < end]
    )
    assert len(range_df.inputFiles()) == 27
    assert lake.readings_between(at("2030-01-01"), at("2030-02-01")).count() == 0
    assert lake.readings_between(end, start).count() == 0


def test_reupload_replaces_only_its_own_rows_after_interruption(lake):
    def make_uploads(*files):
        upload_rows = [
            (
                upload_id,
                key,
                at_minute(0),
                make_csv_text(list(RAW_COLUMNS), map(as_text, rows)),
            )
            for upload_id, (key, rows) in enumerate(files)
        ]
        return frame(lake.spark, EXTRACT_SCHEMAS["bronze_files"], upload_rows)

    upload_log = [
        ("a.csv", make_series("a", [1.0, 2.0], 59)),
        ("b.csv", make_series("a", [1.0], 59)),
        ("a.csv", make_series("a", [3.0], 200)),
    ]
    loading.load_uploads(lake, make_uploads(*upload_log[:2]))
    with pytest.raises(Stopped), stop_at(touching="silver_manifest"):
        loading.load_uploads(lake, make_uploads(*upload_log))
    upload_log.append(("a.csv", make_series("a", [4.0], 400)))
    assert [
        loading.load_uploads(lake, make_uploads(*upload_log)).loaded_files
        for _ in range(2)
    ] == [1, 0]
    silver_df = lake.silver.read().select(
        F.substring_index("object_key", "/", -1), "temp_c"
    )
    assert_same_rows(silver_df, [("b.csv", 1.0), ("a.csv", 4.0)])
    assert_same_rows(
        loading.describe_uploads(lake, make_uploads(*upload_log)),
        [("a.csv", 3, 3, 1), ("b.csv", 1, 1, 1)],
    )


def test_deduplication_is_idempotent(lake):
    rows = make_series("a", [1.0, float("nan"), None]) * 3 + make_series(
        "a", [2.0, None]
    )
    loading.import_history(lake, readings(lake.spark, rows))
    assert [maintenance.deduplicate(lake) for _ in range(2)] == [6, 0]
    assert sorted(
        copies for (copies,) in collect_rows(lake.silver.read().select("copies"))
    ) == [1, 1, 3, 3, 3]


@pytest.mark.parametrize("layout, files_left", [("lake", 2), ("device_lake", 3)])
def test_interrupted_compaction_preserves_all_rows(request, layout, files_left):
    lake = request.getfixturevalue(layout)
    batch_rows = make_series("007", [1.0, float("nan"), None]) + make_series(
        "b", [float("inf")]
    )
    for rows in (batch_rows, batch_rows, batch_rows + make_series("b", [2.0], 90)):
        loading.import_history(lake, readings(lake.spark, rows))
    rows_before = collect_rows(lake.readings())
    with pytest.raises(Stopped), stop_at(touching="lake/silver/"):
        maintenance.compact(lake)
    assert maintenance.compact(lake) == 0
    assert len(get_data_file_paths(lake.silver)) == files_left
    assert_same_rows(lake.readings(), rows_before)


def test_compaction_respects_target_file_size(lake):
    for i in range(4):
        loading.import_history(
            lake, readings(lake.spark, make_series(f"dev-{i}", map(float, range(50))))
        )
    total_bytes = sum(
        Path(lake.silver.path, file_path).stat().st_size
        for file_path in get_data_file_paths(lake.silver)
    )
    assert maintenance.compact(lake, target_bytes=total_bytes // 4) == 0
    assert maintenance.compact(lake, target_bytes=total_bytes // 2 + 1) == 1
    assert len(get_data_file_paths(lake.silver)) <= 2 and lake.readings().count() == 200


def test_late_rows_are_appended_to_an_archived_day(lake):
    old_rows = make_series("a", [1.0], -3 * 24 * 60)
    recent_rows = make_series("a", [2.0, 3.0], 59)
    loading.import_history(lake, readings(lake.spark, old_rows + recent_rows))
    assert [maintenance.archive_old_days(lake, 2) for _ in range(2)] == [
        [date(2024, 2, 26)],
        [],
    ]
    loading.import_history(lake, readings(lake.spark, old_rows))
    maintenance.archive_old_days(lake, 2)
    assert_same_rows(select_temperatures(lake.archive.read()), old_rows * 2)
    assert_same_rows(select_temperatures(lake.readings()), recent_rows)


def test_redelivered_batch_is_merged_into_baselines_once(lake):
    baselines.build_baselines(
        lake, frame(lake.spark, READING_COLUMNS, make_series("a", [1.0]))
    )
    first_df = raw(
        lake.spark, FIRST, make_series("a", [2.0]) + make_series("b", [None])
    )
    second_df = raw(lake.spark, SECOND, make_series("a", [3.0]))
    assert [
        len(baselines.update_baselines(lake, batch_df))
        for batch_df in (first_df, first_df.union(second_df), second_df)
    ] == [1, 1, 0]
    baselines_df = (
        baselines.read_baselines(lake).filter("metric = 'temp_c'").drop("metric")
    )
    assert_same_rows(baselines_df, [("a", 3, 2.0, 1.0), ("b", 0, None, None)])


def test_notifications_are_processed_once_and_only_alerts_are_published(lake, caplog):
    documents_df = frame(
        lake.spark,
        DOCUMENT_COLUMNS,
        [
            (1, "b", "k", at_minute(0), '[{"anomaly_count": 2}]'),
            (2, "b", "k", at_minute(5), "[{"),
        ],
    )
    records = [{"bucket": "b", "object_key": "k"}]
    notifications_df = frame(
        lake.spark,
        NOTIFICATION_COLUMNS,
        [
            (10, at_minute(-1), records),
            (11, at_minute(1), records),
            (12, at_minute(5), records),
        ],
    )
    with caplog.at_level(logging.WARNING, "gaugelake"):
        for _ in range(2):
            alerting.process_notices(lake, notifications_df, documents_df)
    assert "1 documents are not valid JSON" in caplog.text
    assert_same_rows(
        alerting.notice_verdicts(lake).read().select("notice_id", "status"),
        [(10, "FAILED"), (11, "ALERT"), (12, "OK")],
    )
    assert_same_rows(
        alerting.notice_alerts_table(lake).read().select("subject", "message"),
        [(ALERT_SUBJECT, "2 anomalies detected in b/k")],
    )


def test_upsert_does_not_overwrite_a_newer_summary(lake):
    def make_document(version_id, seconds, anomaly_count):
        body = json.dumps(
            [
                {
                    "year": 2024,
                    "month": 2,
                    "day": 29,
                    "hour": 9,
                    "anomaly_count": anomaly_count,
                }
            ]
        )
        return frame(
            lake.spark,
            DOCUMENT_COLUMNS,
            [(version_id, "b", "k", at_minute(seconds / 60), body)],
        )

    for documents_df in (
        make_document(1, 0.000002, 5),
        make_document(2, 0.000001, 7),
        make_document(1, 0.000002, 5),
    ):
        alerting.upsert_summaries(lake, documents_df)
        assert_same_rows(
            alerting.fleet_summary(lake)
            .read()
            .select("hour", "anomaly_count", "version_id"),
            [("09", 5, 1)],
        )


def test_hourly_run_returns_ok_for_empty_input(lake):
    result = hourly.run_hourly(lake, raw(lake.spark, FIRST, []), database())
    assert (result.status, result.anomalies, result.latest) == ("OK", 0, [])
