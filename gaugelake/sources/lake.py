"""Lake layout: the location, format and partitioning of each table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions.moments import MOMENTS_SCHEMA
from gaugelake.operators.skew import lookup_join
from gaugelake.schemas import (
    ARRIVAL_COLUMNS,
    BATCH_COLUMNS,
    BRONZE_COLUMNS,
    CALENDAR_COLUMNS,
    FILE_VERSION_COLUMNS,
    GOLD_COLUMNS,
    READING_KEY,
    LINEAGE_COLUMNS,
    MANIFEST_COLUMNS,
    METRIC_NAMES,
    SILVER_COLUMNS,
    SUMMARY_COLUMNS,
    Columns,
)
from gaugelake.sources.storage import Storage
from gaugelake.sources.table import Table

# Standard CSV that round-trips strings exactly, except that empty strings and nulls become indistinguishable.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class BatchHour(NamedTuple):
    """The ingestion partition of a batch: a UTC date (``yyyy-MM-dd``) and a two-digit hour."""

    dt: str
    hour: str

    @classmethod
    def parse(cls, text: str) -> BatchHour:
        """Parse a string such as ``2024-03-01T08``."""
        timestamp = datetime.strptime(text, "%Y-%m-%dT%H")
        return cls(timestamp.date().isoformat(), f"{timestamp.hour:02d}")

    def __str__(self) -> str:
        return f"{self.dt}T{self.hour}"

    @property
    def folder(self) -> str:
        return f"dt={self.dt}/hour={self.hour}"

    @property
    def start(self) -> datetime:
        return datetime.fromisoformat(f"{self}:00:00+00:00")


def collect_batch_hours(df: DataFrame) -> list[BatchHour]:
    """Return the distinct batch hours in ``df``, oldest first."""
    return sorted(
        BatchHour(*values) for values in df.select(*BATCH_COLUMNS).distinct().collect()
    )


def is_in_batch_hours(hours: Iterable[BatchHour]) -> Column:
    """Return a predicate that matches rows whose batch hour is in ``hours``."""
    return F.concat_ws("T", *BATCH_COLUMNS).isin([str(hour) for hour in hours])


def filter_batch_hours(df: DataFrame, hours: Iterable[BatchHour]) -> DataFrame:
    """Return the rows of ``df`` whose batch hour is in ``hours``."""
    return df.filter(is_in_batch_hours(hours))


class Lake:
    """The tables under one root, which may be any URI that both Spark and Arrow can write to.

    With ``by_device``, silver and gold are partitioned by device within each event hour, which suits
    small fleets. Large fleets should disable it: each hour then holds a few large files sorted by
    device, whose statistics enable data skipping. A lake that already contains readings keeps its
    layout; a new one is partitioned by device by default.
    """

    def __init__(
        self, spark: SparkSession, root: str, by_device: bool | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        storage = Storage(spark, self.root)
        self.uri = storage.qualified(self.root)
        layouts = (
            _has_device_partitions(
                storage, f"{self.root}/{tier}", len(CALENDAR_COLUMNS)
            )
            for tier in ("silver", "archive")
        )
        stored_by_device = next(
            (layout for layout in layouts if layout is not None), None
        )
        if None not in (stored_by_device, by_device) and stored_by_device != by_device:
            raise ValueError(
                f"{self.root} was written with by_device={stored_by_device}, and layouts cannot be mixed"
            )
        self.by_device = next(
            choice
            for choice in (stored_by_device, by_device, True)
            if choice is not None
        )
        self.bronze = self.table(
            "bronze", BRONZE_COLUMNS, BATCH_COLUMNS, format="csv", options=CSV_OPTIONS
        )
        self.landed_batches = self.table(
            "bronze_batches",
            BATCH_COLUMNS | FILE_VERSION_COLUMNS,
            commits_with="bronze",
        )
        self.arrivals = self.table("bronze_arrivals", ARRIVAL_COLUMNS)
        self.seals = self.table("bronze_seals", BATCH_COLUMNS)
        self.quarantine = self.table(
            "quarantine", BRONZE_COLUMNS | {"reason": "string"}, BATCH_COLUMNS
        )

        self.silver = self.hourly_table("silver", SILVER_COLUMNS | LINEAGE_COLUMNS)
        self.archive = self.hourly_table(
            "archive", SILVER_COLUMNS | LINEAGE_COLUMNS, commits_with="silver"
        )
        self.tiers = (self.silver, self.archive)
        self.manifest = self.table(
            "silver_manifest", MANIFEST_COLUMNS, ["dt"], commits_with="silver"
        )
        self.holders = self.table(
            "silver_holders",
            SILVER_COLUMNS | LINEAGE_COLUMNS,
            CALENDAR_COLUMNS,
            commits_with="silver",
        )
        correction_columns = {
            name: SILVER_COLUMNS[name] for name in READING_KEY
        } | BATCH_COLUMNS
        self.corrections = self.table(
            "silver_corrections", correction_columns, ["dt"], commits_with="silver"
        )
        self.tombstones = self.table(
            "purged_devices", {"device_id": "string"}, commits_with="silver"
        )

        self.gold = self.hourly_table("gold", GOLD_COLUMNS)
        self.summary = self.table(
            "gold_summary", SUMMARY_COLUMNS, BATCH_COLUMNS, format="json", options={}
        )
        self.summary_document = self.table(
            "gold_summary_doc",
            {"value": "string"},
            format="text",
            options={},
            commits_with="gold_summary",
        )
        self.baselines = self.moments_table("baselines")

    def table(
        self,
        name: str,
        columns: Columns,
        partition_by: Iterable[str] = (),
        **kwargs: Any,
    ) -> Table:
        """Define a table under this lake's root."""
        return Table(
            self.spark, self.root, name, columns, tuple(partition_by), **kwargs
        )

    def hourly_table(self, name: str, columns: Columns, **kwargs: Any) -> Table:
        """Define a table of readings partitioned by event hour, like silver."""
        if self.by_device:
            return self.table(
                name,
                columns,
                CALENDAR_COLUMNS,
                split_by=("device_id",),
                sort_by=("event_time",),
                **kwargs,
            )
        return self.table(
            name,
            columns,
            CALENDAR_COLUMNS,
            sort_by=("device_id", "event_time"),
            **kwargs,
        )

    def moments_table(self, name: str) -> Table:
        """Define a table of mergeable baselines with one row per device."""
        return self.table(
            name,
            {"device_id": "string", "readings": "bigint"}
            | dict.fromkeys(METRIC_NAMES, MOMENTS_SCHEMA),
        )

    def readings(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the ten public columns of silver."""
        return self.silver.read(folders).select(*SILVER_COLUMNS)

    def both_tiers(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Return the union of silver and the archive, with a ``tier`` column naming each row's source."""
        recent, archived = (
            tier.read(folders).withColumn("tier", F.lit(tier.name))
            for tier in self.tiers
        )
        return recent.union(archived)

    def admitted(self, readings: DataFrame) -> DataFrame:
        """Filter out readings from purged devices, which must not be ingested."""
        self.tombstones.recover()
        if not self.tombstones.storage.exists(self.tombstones.path):
            return readings
        return lookup_join(
            readings, self.tombstones.read(), ["device_id"], "anti"
        ).select(*readings.columns)

    def sealed_before(self) -> BatchHour | None:
        """Return the batch hour before which bronze files can expire without their readings being deleted, if any."""
        self.seals.recover()
        if not self.seals.storage.exists(self.seals.path):
            return None
        return max(collect_batch_hours(self.seals.read()), default=None)

    def readings_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read silver from ``start`` (inclusive) to ``end`` (exclusive). Naive datetimes are treated as UTC.

        Only partitions in the range are listed, regardless of how much history the table holds.
        """
        start, end = as_utc(start), as_utc(end)
        in_range = (F.col("event_time") >= start) & (F.col("event_time") < end)
        return self.readings(self._covering_folders(start, end)).filter(in_range)

    def _covering_folders(self, start: datetime, end: datetime) -> list[str]:
        """Return the partition paths for a range: day-level for full days and hour-level at the boundaries."""
        folders = []
        current = start.replace(minute=0, second=0, microsecond=0)
        while current < end:
            if current.hour == 0 and current + timedelta(hours=23) < end:
                folders.append(
                    self.silver.folder(current.year, current.month, current.day)
                )
                current += timedelta(days=1)
            else:
                folders.append(
                    self.silver.folder(
                        current.year, current.month, current.day, current.hour
                    )
                )
                current += timedelta(hours=1)
        return folders


def _has_device_partitions(storage: Storage, folder: str, depth: int) -> bool | None:
    """Return whether the first non-empty event hour is partitioned by device, or None if there is no such hour."""
    names = storage.names(folder)
    if depth == 0:
        return names[0].startswith("device_id=") if names else None
    results = (
        _has_device_partitions(storage, f"{folder}/{name}", depth - 1)
        for name in names
        if "=" in name
    )
    return next((result for result in results if result is not None), None)


def as_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.replace(tzinfo=timezone.utc)
        if timestamp.tzinfo is None
        else timestamp.astimezone(timezone.utc)
    )
