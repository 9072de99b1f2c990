"""Incremental partition registration produces the same catalog state as a full repair."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from gaugelake.plans.loading import import_history
from gaugelake.schemas import SILVER_COLUMNS
from gaugelake.sources import catalog
from tests.comparing import assert_same_rows
from tests.samples import at, readings
from tests.stops import Stopped
from tests.test_jobs import database, select_temperatures

MARCH_PARTITION = "year=2024/month=3"


def day(day_of_month: int, *devices: str) -> list[tuple]:
    return [
        (at(f"2024-03-{day_of_month:02d} 08:00"), device, 1.0) for device in devices
    ]


def register_silver_table(lake, rows: list[tuple]) -> str:
    import_history(lake, readings(lake.spark, rows))
    return catalog.declare_table(
        lake.silver,
        database(),
        catalog.SILVER_EVENTS,
        SILVER_COLUMNS,
        changes_only=True,
    )


def assert_catalog_in_sync(spark, table_name: str, expected_rows: list[tuple]) -> None:
    assert_same_rows(select_temperatures(spark.table(table_name)), expected_rows)
    assert spark.sql(f"SHOW PARTITIONS {table_name}").count() == len(set(expected_rows))


def archive_partition(lake, partition_path: str) -> None:
    lake.silver.move_to(lake.archive, [partition_path])


@pytest.mark.parametrize(("singly", "partitions_read"), [(64, 3), (0, 6)])
def test_only_changed_days_are_read_from_the_catalog(
    device_lake, monkeypatch, singly, partitions_read
):
    spark = device_lake.spark
    unchanged_rows = day(10, "a", "b", "c")
    new_rows = day(1, "it's 1/2") + day(4, "a")
    table_name = register_silver_table(
        device_lake, day(1, "a") + day(2, "a", "b") + unchanged_rows
    )
    original_sql = SparkSession.sql
    partition_counts = []

    def spy_sql(session, statement):
        result = original_sql(session, statement)
        if statement.startswith("SHOW"):
            partition_counts.append(result.count())
        return result

    with monkeypatch.context() as patch:
        patch.setattr(SparkSession, "sql", spy_sql)
        patch.setattr(catalog, "_DAYS_ASKED_SINGLY", singly)
        assert (
            catalog.register_changes(spark, table_name) == [] and not partition_counts
        )
        import_history(device_lake, readings(spark, new_rows))
        archive_partition(device_lake, f"{MARCH_PARTITION}/day=2")
        assert catalog.register_changes(spark, table_name) == [
            f"{MARCH_PARTITION}/day={day_of_month}" for day_of_month in (1, 2, 4)
        ]
        assert (
            catalog.register_changes(spark, table_name) == []
            and sum(partition_counts) == partitions_read
        )
    assert_catalog_in_sync(spark, table_name, day(1, "a") + unchanged_rows + new_rows)


def test_new_files_in_registered_partition_are_visible_immediately(lake):
    table_name = register_silver_table(lake, day(1, "a"))
    assert_catalog_in_sync(lake.spark, table_name, day(1, "a"))
    import_history(lake, readings(lake.spark, day(1, "a")))
    assert catalog.register_changes(lake.spark, table_name) == []
    assert_catalog_in_sync(lake.spark, table_name, day(1, "a", "a"))


@pytest.mark.parametrize("between", ["stop", "repair"])
def test_partition_restored_to_last_recorded_state_is_reregistered(
    lake, monkeypatch, between
):
    table_name = register_silver_table(lake, day(1, "a") + day(2, "a"))
    original_reconcile = catalog._reconcile
    archive_partition(lake, f"{MARCH_PARTITION}/day=2")

    def reconcile_then_crash(*args):
        original_reconcile(*args)
        raise Stopped

    if between == "repair":
        catalog.repair_partitions(lake.spark, table_name)
    else:
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(catalog, "_reconcile", reconcile_then_crash)
            catalog.register_changes(lake.spark, table_name)
    import_history(lake, readings(lake.spark, day(2, "a")))
    catalog.register_changes(lake.spark, table_name)
    assert_catalog_in_sync(lake.spark, table_name, day(1, "a") + day(2, "a"))
