"""Redelivery tests: what each job rereads and rewrites for late, modified and duplicate files."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gaugelake.operators import uploads
from gaugelake.plans import alerting, baselines, hourly, loading, maintenance
from gaugelake.queries.extracts import EXTRACT_SCHEMAS
from gaugelake.runtime import setting
from gaugelake.schemas import (
    DOCUMENT_COLUMNS,
    NOTIFICATION_COLUMNS,
    RAW_COLUMNS,
    SILVER_COLUMNS,
)
from gaugelake.sources import bronze, catalog
from gaugelake.sources.lake import BatchHour
from gaugelake.streaming.runner import start_stream
from gaugelake.streaming.silver import clean_new_files
from tests.comparing import assert_same_rows
from tests.samples import (
    as_text,
    make_csv_text,
    frame,
    at_minute,
    raw,
    readings,
    make_series,
)
from tests.stops import Stopped, stop_at
from tests.test_jobs import (
    FIRST,
    SECOND,
    ROWS_WITH_SPIKE,
    get_data_file_paths,
    database,
    select_temperatures,
)

HOUR = BatchHour.parse(FIRST)
FILE_COLUMNS = dict.fromkeys(("dt", "hour", "name", "body"), "string")


def files(spark, bodies: dict[str, str]):
    return frame(
        spark,
        FILE_COLUMNS,
        [(*HOUR, name, content) for name, content in bodies.items()],
    )


def body(rows, header=tuple(RAW_COLUMNS)) -> str:
    return make_csv_text(header, map(as_text, rows))


def get_file_sizes(lake) -> dict[Path, int]:
    return {
        path: path.stat().st_size
        for path in Path(lake.root).rglob("*")
        if path.is_file()
    }


def test_redelivered_hour_is_reloaded_only_if_changed(lake):
    db_name = database()
    extended_rows = ROWS_WITH_SPIKE + make_series("b", [1.0] * 4)
    assert (
        hourly.run_hourly(
            lake, raw(lake.spark, FIRST, ROWS_WITH_SPIKE[:10]), db_name
        ).status
        == "OK"
    )
    assert (
        hourly.run_hourly(lake, raw(lake.spark, FIRST, extended_rows), db_name).status
        == "ALERT"
    )
    assert lake.bronze.read().count() == 15
    assert_same_rows(select_temperatures(lake.readings()), extended_rows)
    sizes_before = get_file_sizes(lake)
    hourly.run_hourly(lake, raw(lake.spark, FIRST, extended_rows[::-1]), db_name)
    assert get_file_sizes(lake) == sizes_before


def test_redelivered_hour_replaces_original_in_baselines(lake):
    def apply_batch(hour, rows):
        baselines.update_baselines(lake, raw(lake.spark, hour, rows))
        return baselines.read_baselines(lake).filter("metric = 'temp_c'").drop("metric")

    baselines.build_baselines(lake, readings(lake.spark, make_series("a", [1.0])))
    with stop_at(touching="lake/baselines"), pytest.raises(Stopped):
        apply_batch(FIRST, make_series("a", [1e17]) + make_series("gone", [4.0]))
    assert_same_rows(
        apply_batch(SECOND, make_series("a", [3.0])).select("device_id", "value_count"),
        [("a", 3), ("gone", 1)],
    )
    corrected_rows = make_series("a", [2.0]) + make_series("late", [7.0, 7.0])
    for rows in (corrected_rows, corrected_rows[::-1]):
        assert_same_rows(
            apply_batch(FIRST, rows), [("a", 3, 2.0, 1.0), ("late", 2, 7.0, 0.0)]
        )


def test_batch_and_streaming_loads_share_manifest(lake):
    loading.land(lake, raw(lake.spark, FIRST, ROWS_WITH_SPIKE))
    loading.run_silver(lake, [HOUR])
    lake.bronze.append(raw(lake.spark, FIRST, make_series("late", [1.0])))
    assert loading.run_silver(lake, [HOUR]).raw == 1
    lake.bronze.append(raw(lake.spark, FIRST, make_series("later", [2.0])))
    clean_new_files(lake).awaitTermination()
    assert loading.run_silver(lake, [HOUR]).hours == []
    assert_same_rows(
        select_temperatures(lake.readings()),
        ROWS_WITH_SPIKE + make_series("late", [1.0]) + make_series("later", [2.0]),
    )
    loading.land(lake, raw(lake.spark, FIRST, ROWS_WITH_SPIKE[:2]))
    clean_new_files(lake).awaitTermination()
    assert_same_rows(select_temperatures(lake.readings()), ROWS_WITH_SPIKE[:2])


@pytest.mark.parametrize(
    "place", ["bronze_arrivals/pending", "silver/replaced", "silver_manifest/replaced"]
)
def test_modified_file_replaces_only_its_own_rows_after_crash(device_lake, place):
    lake, db_name = device_lake, database()
    initial_files = {
        "a.csv": body(make_series("x", [1.0, 2.0], 59)),
        "_b =1.csv": body(make_series("x", [3.0], 59)),
        "c.csv": body(ROWS_WITH_SPIKE),
    }
    hourly.run_uploads(lake, files(lake.spark, initial_files), db_name)
    updated_files_df = files(
        lake.spark,
        initial_files | {"a.csv": body(make_series("x", [4.0], 200)), "c.csv": ""},
    )
    unchanged_path = Path(lake.bronze.path, HOUR.folder, "_b =1.csv")
    original_mtime_ns = unchanged_path.stat().st_mtime_ns
    with pytest.raises(Stopped), stop_at(touching=place):
        hourly.run_uploads(lake, updated_files_df, db_name)
    assert hourly.run_uploads(lake, updated_files_df, db_name).status == "OK"
    assert_same_rows(
        select_temperatures(lake.readings()),
        make_series("x", [3.0], 59) + make_series("x", [4.0], 200),
    )
    assert (unchanged_path.read_text(), unchanged_path.stat().st_mtime_ns) == (
        initial_files["_b =1.csv"],
        original_mtime_ns,
    )


def test_stream_with_new_checkpoint_generates_distinct_receipts(lake, spark, tmp_path):
    receipts = []
    lake.bronze.append(raw(spark, FIRST, ROWS_WITH_SPIKE))
    for checkpoint_lake in (lake, type(lake)(spark, str(tmp_path / "reset"))):
        start_stream(
            checkpoint_lake,
            "job",
            bronze.stream_file_arrivals(lake),
            lambda _, receipt: receipts.append(receipt),
        ).awaitTermination()
    assert len(set(receipts)) == 2 and all(
        receipt.endswith("-0") for receipt in receipts
    )


@pytest.mark.parametrize("split_bytes", ["40", "128m"])
def test_all_readers_parse_headers_consistently(lake, split_bytes):
    csv_text = "\ufeff" + body(ROWS_WITH_SPIKE[:2], [*RAW_COLUMNS][::-1])
    upload_log = frame(
        lake.spark,
        EXTRACT_SCHEMAS["bronze_files"],
        [(1, f"bronze/{HOUR.folder}/a.csv", at_minute(0), csv_text)],
    )
    assert uploads.audit(upload_log).first().header_status == "compatible"
    assert_same_rows(
        uploads.parse_upload_rows(upload_log, []).select(*RAW_COLUMNS),
        map(as_text, ROWS_WITH_SPIKE[:2]),
    )
    with setting(lake.spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        loading.run_silver(
            lake, bronze.land_files(lake, uploads.uploads_to_files(upload_log))
        )
    assert_same_rows(select_temperatures(lake.readings()), ROWS_WITH_SPIKE[:2])


@pytest.mark.parametrize("split_bytes", ["150", "128m"])
def test_load_line_count_matches_audit_for_any_split_size(lake, split_bytes):
    upload_log = [
        (i, f"bronze/{HOUR.folder}/{i}.csv", at_minute(0), body(ROWS_WITH_SPIKE) * i)
        for i in range(4)
    ]
    upload_log = frame(lake.spark, EXTRACT_SCHEMAS["bronze_files"], upload_log)
    with setting(lake.spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        report = loading.load_uploads(lake, upload_log)
    assert (report.raw, report.cleaned) == (
        uploads.audit(upload_log).agg(F.sum("data_lines")).first()[0],
        66,
    )
    assert bronze.list_bronze_files(lake, [HOUR]).count() == report.loaded_files == 4


def test_new_column_requires_no_rewrite_and_is_null_in_older_rows(lake):
    loading.run_silver(
        lake,
        bronze.land_files(
            lake, files(lake.spark, {"old.csv": body(make_series("a", [1.0]))})
        ),
    )
    paths_before = get_data_file_paths(lake.silver)
    new_files_df = files(
        lake.spark,
        {
            "new.csv": body(
                make_series("a", [2.0]), ["co2 (ppm)", *RAW_COLUMNS, "Year", ""]
            )
        },
    )
    loading.run_silver(lake, bronze.land_files(lake, new_files_df))
    assert paths_before < get_data_file_paths(
        lake.silver
    ) and loading.count_added_columns(lake) == {"Year": 1, "co2 (ppm)": 1}
    result_df = loading.read_with_evolved_schema(lake).select(
        "temp_c", "Year_2", "`co2 (ppm)`"
    )
    assert_same_rows(result_df, [(1.0, None, None), (2.0, "extra", "extra")])


@pytest.mark.parametrize("layout", ["lake", "device_lake"])
def test_only_changed_partitions_are_registered_in_a_fixed_number_of_statements(
    request, layout, monkeypatch
):
    lake = request.getfixturevalue(layout)
    db_name = database()
    statements = []
    monkeypatch.setattr(
        lake.spark,
        "sql",
        lambda statement, run_sql=lake.spark.sql: statements.append(statement)
        or run_sql(statement),
    )

    def register_and_read_table():
        statements.clear()
        table_name = catalog.declare_table(
            lake.silver, db_name, catalog.SILVER_EVENTS, SILVER_COLUMNS
        )
        assert [statement.split()[0] for statement in statements] == [
            "CREATE",
            "CREATE",
            "DESCRIBE",
            "DESCRIBE",
            "SHOW",
            "ALTER",
        ]
        partition_count = lake.spark.sql(f"SHOW PARTITIONS {table_name}").count()
        assert (
            partition_count
            == lake.readings().select(*lake.silver.partitions).distinct().count()
        )
        return select_temperatures(lake.spark.table(table_name))

    old_rows = make_series("a", [1.0], -3 * 24 * 60)
    recent_rows = make_series("a", [2.0])
    loading.import_history(lake, readings(lake.spark, old_rows + recent_rows))
    assert_same_rows(register_and_read_table(), old_rows + recent_rows)
    devices = ("a", "007", "a ", "x/y:z=%41", "it's \\ ${odd}")
    late_rows = [
        row for device in devices for row in make_series(device, [3.0, 4.0], 59)
    ]
    loading.import_history(lake, readings(lake.spark, late_rows))
    assert_same_rows(register_and_read_table(), old_rows + recent_rows + late_rows)
    assert not any("'26'" in statement for statement in statements)
    maintenance.archive_old_days(lake, 2)
    assert_same_rows(register_and_read_table(), recent_rows + late_rows)


def test_archiving_does_not_duplicate_data(lake):
    def get_total_parquet_bytes() -> int:
        return sum(
            size
            for path, size in get_file_sizes(lake).items()
            if path.suffix == ".parquet"
        )

    loading.import_history(
        lake,
        readings(lake.spark, make_series("a", [1.0, 2.0], -5000) + ROWS_WITH_SPIKE),
    )
    bytes_before = get_total_parquet_bytes()
    maintenance.archive_old_days(lake, 1)
    assert (
        get_total_parquet_bytes() == bytes_before and lake.archive.read().count() == 2
    )


def test_import_merges_into_many_existing_partitions(device_lake):
    rows = [row for device in range(40) for row in make_series(f"dev-{device}", [1.0])]
    for _ in range(2):
        loading.import_history(device_lake, readings(device_lake.spark, rows))
    assert_same_rows(select_temperatures(device_lake.readings()), rows * 2)


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_referenced_invalid_documents_are_recorded_for_any_broadcast_threshold(
    lake, limit
):
    documents = [
        (i, "b", key, at_minute(i), "[{") for i, key in enumerate(["k", "k", "unnamed"])
    ]
    notifications_df = frame(
        lake.spark,
        NOTIFICATION_COLUMNS,
        [(1, at_minute(9), [{"bucket": "b", "object_key": "k"}])],
    )
    with setting(lake.spark, "spark.gaugelake.broadcastBytes", limit):
        for _ in range(2):
            alerting.process_notices(
                lake, notifications_df, frame(lake.spark, DOCUMENT_COLUMNS, documents)
            )
    assert_same_rows(
        alerting.invalid_documents(lake).read().drop("date"),
        [row[:4] for row in documents[:2]],
    )
