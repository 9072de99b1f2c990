"""Tests that loading, deduplication, archiving and purging never lose, duplicate or reintroduce readings."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from gaugelake.plans import loading, maintenance
from gaugelake.queries.extracts import EXTRACT_SCHEMAS
from gaugelake.sources import bronze
from gaugelake.streaming.silver import clean_new_files
from tests.comparing import assert_same_rows
from tests.samples import frame, at_minute, raw, readings, make_series
from tests.stops import Stopped, stop_at
from tests.test_deliveries import HOUR, get_file_sizes, body, files
from tests.test_jobs import select_temperatures

INITIAL_ROWS = make_series("a", [1.0, 2.0, None, 4.0, 5.0])
ADDITIONAL_ROWS = make_series("a", [6.0], 5)


def load(lake, rows_by_file: dict[str, list[tuple]]) -> loading.LoadReport:
    csv_by_file = {
        name: body(rows) if rows else "" for name, rows in rows_by_file.items()
    }
    return loading.run_silver(
        lake, bronze.land_files(lake, files(lake.spark, csv_by_file))
    )


def uploads(spark, *upload_log: tuple[int, str, list[tuple]]):
    rows = [
        (upload_id, f"bronze/{HOUR.folder}/{name}", at_minute(0), body(file_rows))
        for upload_id, name, file_rows in upload_log
    ]
    return frame(spark, EXTRACT_SCHEMAS["bronze_files"], rows)


def test_deduplicated_reading_is_retained_while_any_source_file_contains_it(
    device_lake, crowded
):
    lake = device_lake
    load(lake, {"a.csv": INITIAL_ROWS, "b.csv": INITIAL_ROWS})
    assert maintenance.deduplicate(lake) == 5
    load(lake, {"b.csv": ADDITIONAL_ROWS})
    assert_same_rows(
        select_temperatures(lake.readings()), INITIAL_ROWS + ADDITIONAL_ROWS
    )
    assert load(lake, {"a.csv": []}) == loading.LoadReport(
        [HOUR], loaded_files=1, withdrawn_files=1
    )
    assert_same_rows(select_temperatures(lake.readings()), ADDITIONAL_ROWS)


@pytest.mark.parametrize(
    "place", ["silver/pending", "archive/replaced", "lake/silver_manifest"]
)
def test_replaced_file_rows_are_removed_from_archive_after_interruption(lake, place):
    loading.import_history(lake, readings(lake.spark, INITIAL_ROWS[:1]))
    load(lake, {"a.csv": INITIAL_ROWS})
    maintenance.deduplicate(lake)
    maintenance.archive_before(lake, at_minute(60))
    with pytest.raises(Stopped), stop_at(touching=place):
        load(lake, {"a.csv": INITIAL_ROWS[1:] + ADDITIONAL_ROWS})
    loading.run_silver(lake)
    assert_same_rows(select_temperatures(lake.archive.read()), INITIAL_ROWS[:1])
    assert_same_rows(
        select_temperatures(lake.readings()), INITIAL_ROWS[1:] + ADDITIONAL_ROWS
    )


def test_loaders_share_the_manifest_and_all_steps_are_idempotent(lake):
    def run_all_steps() -> None:
        loading.load_uploads(
            lake,
            uploads(
                lake.spark,
                (5, "a.csv", INITIAL_ROWS * 2),
                (4, "a.csv", ADDITIONAL_ROWS),
            ),
        )
        loading.run_silver(lake)
        maintenance.deduplicate(lake)
        maintenance.archive_before(lake, at_minute(60))

    run_all_steps()
    clean_new_files(lake).awaitTermination()
    sizes_before = get_file_sizes(lake)
    run_all_steps()
    assert (
        loading.load_uploads(
            lake, uploads(lake.spark, (4, "a.csv", ADDITIONAL_ROWS))
        ).loaded_files
        == 0
    )
    assert get_file_sizes(lake) == sizes_before
    assert_same_rows(select_temperatures(lake.both_tiers()), INITIAL_ROWS)
    expected_entry = (
        f"bronze/{HOUR.folder}/a.csv",
        10,
        ["year=2024/month=2/day=29/hour=23"],
    )
    assert_same_rows(
        lake.manifest.read().select("object_key", "rows", "folders"), [expected_entry]
    )


def test_rows_from_a_missing_bronze_partition_are_removed(lake, tmp_path):
    load(lake, {"a.csv": INITIAL_ROWS})
    Path(lake.bronze.path, HOUR.folder).rename(tmp_path / "elsewhere")
    assert loading.run_silver(lake) == loading.LoadReport(
        [HOUR], loaded_files=0, withdrawn_files=1
    )
    assert lake.readings().isEmpty() and lake.manifest.read().isEmpty()
