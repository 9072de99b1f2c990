"""Track which bronze files have been loaded, in a manifest shared by all batch and streaming loaders.

The manifest is a Parquet table with one row per loaded file: its size, its timestamp, and the event-hour
partitions its rows were written to. Joining it with a bronze listing yields the files to load and to remove.
It is committed atomically with the readings, so an interrupted job cannot leave the two inconsistent.
A file missing from a sealed batch hour is treated as expired and keeps its entry and its readings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.operators.skew import lookup_join
from gaugelake.operators.uploads import BATCH_FOLDER
from gaugelake.plans.corrections import uncorrected
from gaugelake.plans.lineage import sources_of, stage_withdrawal
from gaugelake.runtime import MeasuredFrame, measure, balanced_scan_partitions
from gaugelake.schemas import (
    BATCH_COLUMNS,
    CALENDAR_COLUMNS,
    FILE_VERSION_COLUMNS,
    RAW_COLUMNS,
)
from gaugelake.sources.bronze import list_bronze_files
from gaugelake.sources.lake import (
    BatchHour,
    Lake,
    filter_batch_hours,
    is_in_batch_hours,
)
from gaugelake.sources.table import (
    ROOT_PARTITION,
    StagedChange,
    Table,
    TableWrite,
    commit,
)
from gaugelake.sources.turns import takes_turns

_FILE_KEYS = ["object_key", *BATCH_COLUMNS]


@dataclass(frozen=True)
class ManifestDiff:
    """The changes needed to sync the stored readings with bronze.

    ``due`` lists files to load, and ``gone`` lists files whose rows must be removed from the event-hour
    partitions in ``folders``. A replaced file appears in both. ``hours`` holds all affected batch hours.
    The diff can be committed only while silver is still at the ``version`` it was computed from.
    """

    lake: Lake
    due: MeasuredFrame
    gone: MeasuredFrame
    folders: list[str]
    hours: list[BatchHour]
    version: str

    @classmethod
    def of(cls, lake: Lake, hours: Sequence[BatchHour] | None = None) -> ManifestDiff:
        """Compare the manifest with the current bronze files for ``hours`` (all hours by default)."""
        lake.bronze.recover()
        return cls._towards(
            lake, list_bronze_files(lake, hours), hours, lake.sealed_before()
        )

    @classmethod
    def of_rows(cls, lake: Lake, raw_df: DataFrame) -> ManifestDiff:
        """Diff rows that bypass bronze, treating each batch hour as one file keyed by :func:`batch_object_key`."""
        batches = measure(
            compute_batch_fingerprints(raw_df).withColumn(
                "object_key", batch_object_key()
            ),
            hours=_collect_hours_where(F.lit(True)),
        )
        return cls._towards(lake, batches.frame, _sorted_hours(batches.facts["hours"]))

    @classmethod
    def _towards(
        cls,
        lake: Lake,
        listing_df: DataFrame,
        hours: Sequence[BatchHour] | None,
        seal_cutoff: BatchHour | None = None,
    ) -> ManifestDiff:
        base_version = lake.silver.version()
        manifest_df = (
            lake.manifest.read()
            if hours is None
            else filter_batch_hours(lake.manifest.read(_date_partitions(hours)), hours)
        )
        file_version = F.struct(*FILE_VERSION_COLUMNS)
        is_listed = F.col("listed").isNotNull()
        loaded_df = manifest_df.select(
            *_FILE_KEYS, file_version.alias("loaded"), "folders"
        )
        joined_df = listing_df.select(*_FILE_KEYS, file_version.alias("listed")).join(
            loaded_df, _FILE_KEYS, "full"
        )
        changed_files = measure(
            joined_df.filter("NOT listed <=> loaded").filter(
                is_listed | ~is_expirable(seal_cutoff)
            ),
            due=F.count("listed"),
            outdated=F.count("loaded"),
            hours=_collect_hours_where(is_listed),
        )
        changed_hours = _sorted_hours(changed_files.facts["hours"])
        partitions = []
        removed_count = 0

        # Rows that bypassed bronze are retained until new data arrives for their batch hour.
        is_retained = F.col("object_key").endswith("/") & ~is_in_batch_hours(
            changed_hours
        )
        removed_df = changed_files.frame.filter(
            F.col("loaded").isNotNull() & ~is_retained
        )
        if changed_files.facts["outdated"]:
            file_partitions_df = removed_df.select(
                *BATCH_COLUMNS, F.posexplode_outer("folders").alias("at", "folder")
            )
            aggregates = (
                _collect_hours_where(F.lit(True)),
                F.collect_set("folder"),
                F.count_if(F.coalesce("at", F.lit(0)) == 0),
            )
            hours_with_removals, partitions, removed_count = file_partitions_df.agg(
                *aggregates
            ).first()
            changed_hours = _sorted_hours([*changed_hours, *hours_with_removals])
        pending_df = changed_files.frame.filter(is_listed).select(
            *_FILE_KEYS, "listed.*"
        )
        return cls(
            lake,
            MeasuredFrame(
                pending_df, changed_files.facts["due"], changed_files.size, {}
            ),
            MeasuredFrame(
                removed_df.select("object_key"), removed_count, changed_files.size, {}
            ),
            sorted(partitions),
            changed_hours,
            base_version,
        )

    def admitted(self, cleaned_df: DataFrame) -> DataFrame:
        """Filter out cleaned rows that belong to purged devices or were superseded by a correction."""
        return uncorrected(
            self.lake, self.lake.admitted(cleaned_df), min(self.hours, default=None)
        )

    def commit(self, cleaned_df: DataFrame) -> bool:
        """Append cleaned rows, remove outdated ones and update the manifest. Return whether any rows were added."""
        lake = self.lake
        date_partitions = _date_partitions(self.hours)
        with balanced_scan_partitions(lake.spark):
            staged_deletes = (
                stage_withdrawal(lake, self.gone, self.folders) if self.folders else []
            )
            staged_append = lake.silver.stage(self.admitted(cleaned_df))
            manifest_df = lake.manifest.read(date_partitions)
            if self.gone.rows:
                manifest_df = lookup_join(
                    manifest_df, self.gone, ["object_key"], "anti"
                )
            staged_manifest = lake.manifest.stage(
                manifest_df.unionByName(self._new_entries(staged_append)),
                date_partitions,
            )
        has_new_rows = staged_append.has_files()
        commit(*staged_deletes, staged_append, staged_manifest, based_on=self.version)
        return has_new_rows

    def _new_entries(self, staged_append: StagedChange) -> DataFrame:
        """Build entries for all loaded files, even empty ones, from one staged Parquet column to avoid reparsing CSV."""
        hourly_counts_df = (
            staged_append.read().groupBy("object_key", *CALENDAR_COLUMNS).count()
        )
        aggregates = F.sum("count").alias("rows"), F.collect_list(
            self.lake.silver.row_folder()
        ).alias("folders")
        return self.due.frame.join(
            hourly_counts_df.groupBy("object_key").agg(*aggregates),
            "object_key",
            "left",
        ).fillna(0, ["rows"])


@dataclass(frozen=True)
class BatchChanges:
    """The input's batch ``hours``, those that are new or ``changed``, and the write that records their fingerprints."""

    hours: list[BatchHour]
    changed: list[BatchHour]
    record: TableWrite

    @classmethod
    def of(cls, raw_df: DataFrame, fingerprint_table: Table) -> BatchChanges:
        """Compare ``raw_df`` with the stored fingerprints of earlier batches (see :func:`compute_batch_fingerprints`)."""
        fingerprint_table.recover()
        fingerprint = F.struct(*FILE_VERSION_COLUMNS)
        previous_df = fingerprint_table.read().select(
            *BATCH_COLUMNS, fingerprint.alias("before")
        )
        joined_df = (
            compute_batch_fingerprints(raw_df)
            .select(*BATCH_COLUMNS, fingerprint.alias("now"))
            .join(previous_df, list(BATCH_COLUMNS), "full")
        )
        is_incoming = F.col("now").isNotNull()
        is_changed = F.expr("NOT now <=> before")
        comparison = measure(
            joined_df,
            hours=_collect_hours_where(is_incoming),
            changed=_collect_hours_where(is_incoming & is_changed),
        )
        latest_df = comparison.frame.select(
            *BATCH_COLUMNS, F.inline(F.array(F.coalesce("now", "before")))
        )
        fingerprint_write = fingerprint_table, latest_df, [ROOT_PARTITION]
        return cls(
            _sorted_hours(comparison.facts["hours"]),
            _sorted_hours(comparison.facts["changed"]),
            fingerprint_write,
        )


@takes_turns
def repair_manifest(lake: Lake) -> int:
    """Backfill missing manifest entries for files referenced by stored readings, and return the number added.

    Run this before the next load if the manifest was fully or partly lost; otherwise that load would ingest
    those files twice. The loaded file versions are unknown, so the next load replaces each file's rows with
    the current version, and removes the readings of any deleted file unless its batch hour is sealed.
    """
    version = lake.silver.version()
    aggregates = F.sum("copies").alias("rows"), F.collect_set(
        lake.silver.row_folder()
    ).alias("folders")
    source_files_df = (
        sources_of(lake)
        .filter(F.col("object_key").isNotNull())
        .groupBy("object_key")
        .agg(*aggregates)
    )
    missing_entries = measure(
        source_files_df.join(lake.manifest.read(), "object_key", "anti")
    )
    if missing_entries.rows:
        batch_columns = {
            name: F.regexp_extract("object_key", BATCH_FOLDER, group)
            for group, name in enumerate(BATCH_COLUMNS, 1)
        }
        commit(
            lake.manifest.stage(missing_entries.frame.withColumns(batch_columns)),
            based_on=version,
        )
    return missing_entries.rows


def is_expirable(seal_cutoff: BatchHour | None) -> Column:
    """Return whether ``object_key`` is a file in a batch hour before ``seal_cutoff``. Keys sort in batch-hour order."""
    key = F.col("object_key")
    return (
        (key < f"bronze/{seal_cutoff.folder}") & ~key.endswith("/")
        if seal_cutoff
        else F.lit(False)
    )


def compute_batch_fingerprints(raw_df: DataFrame) -> DataFrame:
    """Return each batch hour's row count as ``size`` and an order-independent checksum as ``stamp``."""
    # xxhash64 skips nulls, so hash the null flags too to capture their positions.
    checksum = F.sum(
        F.xxhash64(*RAW_COLUMNS, *map(F.isnull, RAW_COLUMNS)).cast("decimal(38, 0)")
    ) % (2**63 - 1)
    return raw_df.groupBy(*BATCH_COLUMNS).agg(
        F.count("*").alias("size"), checksum.cast("long").alias("stamp")
    )


def batch_object_key() -> Column:
    """Return the ``object_key`` for a raw row that bypasses bronze: the partition path of its batch hour."""
    return F.concat(F.lit("bronze/dt="), "dt", F.lit("/hour="), "hour", F.lit("/"))


def _collect_hours_where(condition: Column) -> Column:
    return F.collect_set(F.when(condition, F.struct(*BATCH_COLUMNS)))


def _sorted_hours(hours: Sequence[Sequence[str]]) -> list[BatchHour]:
    return sorted({BatchHour(*hour) for hour in hours})


def _date_partitions(hours: Sequence[BatchHour]) -> list[str]:
    return sorted({f"dt={hour.dt}" for hour in hours})
