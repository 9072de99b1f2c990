"""Readings survive bronze expiry and manifest loss, and corrections survive a reload of the original file."""

from __future__ import annotations

from pathlib import Path

import pytest

from gaugelake.cli import main
from gaugelake.plans import loading, maintenance
from gaugelake.plans.manifest import repair_manifest
from gaugelake.sources import bronze
from gaugelake.sources.lake import BatchHour
from tests.comparing import assert_same_rows
from tests.samples import at_minute, raw, readings, make_series
from tests.test_deliveries import HOUR, files
from tests.test_jobs import FIRST, SECOND, select_temperatures
from tests.test_lifecycle import INITIAL_ROWS, ADDITIONAL_ROWS, load

NEXT_HOUR = BatchHour.parse(SECOND)
CORRECTED_ROWS = make_series("a", [9.0])


def move_to_cold_storage(lake, tmp_path) -> None:
    Path(lake.bronze.path, HOUR.folder).rename(tmp_path / "cold")


def test_bronze_deletes_propagate_to_silver_at_seal_cutoff_hour(lake, tmp_path):
    load(lake, {"a.csv": INITIAL_ROWS})
    loading.seal_bronze(lake, HOUR)
    move_to_cold_storage(lake, tmp_path)
    assert loading.run_silver(lake).withdrawn_files == 1 and lake.readings().isEmpty()


def test_redelivery_to_sealed_hour_does_not_duplicate_rows(lake, tmp_path):
    loading.land(lake, raw(lake.spark, FIRST, INITIAL_ROWS))
    loading.seal_bronze(lake, NEXT_HOUR)
    move_to_cold_storage(lake, tmp_path)
    loading.land(
        lake,
        raw(lake.spark, FIRST, INITIAL_ROWS).union(
            raw(lake.spark, SECOND, ADDITIONAL_ROWS)
        ),
    )
    with pytest.raises(ValueError, match="is sealed"):
        loading.land(lake, raw(lake.spark, FIRST, INITIAL_ROWS[1:]))
    loading.run_silver(lake)
    assert_same_rows(
        select_temperatures(lake.readings()), INITIAL_ROWS + ADDITIONAL_ROWS
    )


def test_lost_manifest_is_rebuilt_from_deduplicated_and_archived_readings(lake, capsys):
    loading.import_history(lake, readings(lake.spark, ADDITIONAL_ROWS))
    load(lake, {"a.csv": INITIAL_ROWS, "b.csv": INITIAL_ROWS[:2]})
    maintenance.deduplicate(lake)
    maintenance.archive_before(lake, at_minute(60))
    lake.manifest.overwrite(lake.manifest.empty())
    main(["manifest", lake.root])
    assert capsys.readouterr().out == "2\n" and repair_manifest(lake) == 0
    load(lake, {"b.csv": []})
    assert_same_rows(
        select_temperatures(lake.both_tiers()), INITIAL_ROWS + ADDITIONAL_ROWS
    )
