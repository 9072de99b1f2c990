"""Tests that concurrent jobs on the same lake do not lose or duplicate readings."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import pytest

from gaugelake.plans import loading, maintenance
from gaugelake.runtime import setting, run_actions_concurrently
from gaugelake.schemas import BRONZE_COLUMNS
from gaugelake.sources import bronze
from gaugelake.sources.lake import Lake
from gaugelake.sources.replay import replay_deliveries
from gaugelake.sources.table import ConcurrentWriteError, Table
from gaugelake.sources.turns import MAX_ATTEMPTS, takes_turns
from gaugelake.streaming.silver import append_distinct
from tests.comparing import assert_same_rows
from tests.samples import raw, readings, make_series
from tests.test_deliveries import body, files
from tests.test_jobs import SECOND, select_temperatures
from tests.test_lifecycle import INITIAL_ROWS, ADDITIONAL_ROWS, load

CORRECTED_ROWS = make_series("a", [9.0])


@contextmanager
def overtaken_by(
    rival: Callable[[], object], owner: type = Table, step: str = "stage"
) -> Iterator[None]:
    """Simulate another process running ``rival`` right after the job under test first calls the method named by ``step``."""
    original_method = getattr(owner, step)
    pending_jobs = [rival]

    def inject_concurrent_job(instance, *args, **kwargs):
        result = original_method(instance, *args, **kwargs)
        if pending_jobs and getattr(instance, "name", "silver") == "silver":
            with pytest.MonkeyPatch.context() as lock_patch:
                lock_patch.setattr("gaugelake.sources.turns._turns", {})
                pending_jobs.pop()()
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, step, inject_concurrent_job)
        yield
    assert not pending_jobs


def test_concurrent_processes_load_a_pending_file_once(lake):
    bronze.land_files(lake, files(lake.spark, {"a.csv": body(INITIAL_ROWS)}))
    with overtaken_by(partial(loading.run_silver, lake)):
        assert loading.run_silver(lake).loaded_files == 0
    assert_same_rows(select_temperatures(lake.readings()), INITIAL_ROWS)


def test_load_does_not_restore_a_concurrently_purged_device(lake):
    other_device_rows = make_series("b", [1.0])
    with overtaken_by(partial(maintenance.purge_devices, lake, ["a"])):
        load(lake, {"a.csv": INITIAL_ROWS + other_device_rows})
    assert_same_rows(select_temperatures(lake.readings()), other_device_rows)


def test_loads_in_the_same_process_run_serially(lake):
    bronze.land_files(lake, files(lake.spark, {"a.csv": body(INITIAL_ROWS)}))
    lake_handles = [
        Lake(lake.spark, root, by_device=False)
        for root in (lake.root, f"{lake.root}/", lake.uri)
    ]
    reports = run_actions_concurrently(
        *(partial(loading.run_silver, handle) for handle in lake_handles)
    )
    assert sorted(report.loaded_files for report in reports) == [0, 0, 1]
    assert_same_rows(select_temperatures(lake.readings()), INITIAL_ROWS)


def test_stream_deduplicates_against_archived_readings(lake):
    loading.import_history(lake, readings(lake.spark, INITIAL_ROWS))
    maintenance.archive_old_days(lake, keep_days=0)
    replay_deliveries(
        lake.table("inbox", BRONZE_COLUMNS),
        [raw(lake.spark, SECOND, INITIAL_ROWS + ADDITIONAL_ROWS)],
        partial(append_distinct, lake),
    )
    assert_same_rows(select_temperatures(lake.readings()), ADDITIONAL_ROWS)


def test_job_retries_only_write_conflicts_up_to_max_attempts(lake):
    attempts = []

    @takes_turns
    def run_job(lake: Lake, simulate_conflict: bool) -> None:
        attempts.append(version := lake.silver.version())
        if not simulate_conflict:
            raise ValueError
        lake.silver.move_to(lake.archive, [])
        lake.silver.check_version(version)

    with pytest.raises(ConcurrentWriteError):
        run_job(lake, simulate_conflict=True)
    assert len(set(attempts)) == MAX_ATTEMPTS
    with pytest.raises(ValueError):
        run_job(lake, simulate_conflict=False)
    assert len(attempts) == MAX_ATTEMPTS + 1


def test_table_version_changes_despite_clock_skew(lake, monkeypatch):
    versions = set()
    for timestamp in ("20240302T000001", "20240301T235959", "20240302T000000"):
        monkeypatch.setattr(
            "gaugelake.sources.table.unique_name", partial(str, timestamp)
        )
        lake.silver.move_to(lake.archive, [])
        versions.add(lake.silver.version())
    assert len(versions) == 3


def test_overlapping_overrides_restore_session_config(spark):
    key = "spark.gaugelake.example"
    first_override = setting(spark, key, "1")
    second_override = setting(spark, key, "2")
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert spark.conf.get(key) == "2"
    assert spark.conf.get(key, None) is None
