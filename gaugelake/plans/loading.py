"""Ingestion jobs: land raw rows in bronze, clean them into silver, and quarantine rejected rows.

Silver mirrors the bronze files. All batch and streaming loaders share one manifest: late files are
appended, rows from replaced, emptied or deleted files are removed, and unchanged files are never reread.
Seal old batch hours before the object store's lifecycle rules expire their files.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gaugelake.functions.times import format_utc_timestamp
from gaugelake.operators.cleaning import (
    cast_metrics,
    drop_missing_keys,
    parse_event_time,
    rejected,
    with_calendar_columns,
)
from gaugelake.operators.quality import cleaning_count_aggregates
from gaugelake.operators.uploads import (
    parse_object_key,
    build_landing_key,
    summarize_upload_history,
)
from gaugelake.plans.lineage import copies_per_file
from gaugelake.plans.manifest import BatchChanges, ManifestDiff
from gaugelake.runtime import run_actions_concurrently
from gaugelake.schemas import RAW_COLUMNS, SILVER_COLUMNS
from gaugelake.sources.bronze import land_uploads, list_bronze_hours, read_bronze_rows
from gaugelake.sources.lake import (
    BatchHour,
    Lake,
    collect_batch_hours,
    filter_batch_hours,
)
from gaugelake.sources.table import commit, stage_all, unique_name
from gaugelake.sources.turns import takes_turns

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Result of a load: the changed batch hours, file counts, and raw, cleaned and partitioned row counts."""

    hours: Sequence[BatchHour]
    loaded_files: int
    withdrawn_files: int
    raw: int = 0
    cleaned: int = 0
    partitioned: int = 0


@takes_turns
def land(lake: Lake, raw: DataFrame) -> list[BatchHour]:
    """Write raw rows unmodified to bronze as CSV, partitioned by batch hour, and return those hours.

    A previously landed hour is overwritten unless its rows are identical. Hours not in ``raw`` are unaffected.
    Raises ``ValueError`` before writing if a sealed hour would change, since its old rows could not be removed.
    """
    changes = BatchChanges.of(raw, lake.landed_batches)
    seal_cutoff = lake.sealed_before()
    sealed_hours = {
        hour for hour in changes.hours if seal_cutoff and hour < seal_cutoff
    }
    if changed_sealed_hours := sealed_hours.intersection(changes.changed):
        raise ValueError(
            f"batch hour {min(changed_sealed_hours)} is sealed and takes only files, under their own names"
        )
    unchanged_partitions = set(
        lake.bronze.existing(
            hour.folder for hour in set(changes.hours) - set(changes.changed)
        )
    )
    unchanged_partitions.update(hour.folder for hour in sealed_hours)
    if pending_hours := [
        hour for hour in changes.hours if hour.folder not in unchanged_partitions
    ]:
        pending_df = (
            filter_batch_hours(raw, pending_hours) if unchanged_partitions else raw
        )
        commit(
            *stage_all(
                (lake.bronze, pending_df, [hour.folder for hour in pending_hours]),
                changes.record,
            )
        )
    return changes.hours


def import_history(lake: Lake, readings: DataFrame) -> None:
    """Append already typed readings to silver, partitioned by event time."""
    append_readings(lake, readings, f"import-{unique_name()}")


@takes_turns
def append_readings(lake: Lake, readings: DataFrame, receipt: str) -> None:
    """Append readings like :func:`import_history`, using ``receipt`` as an idempotency key."""
    version = lake.silver.version()
    if not lake.silver.has(receipt):
        commit(
            lake.silver.stage(with_calendar_columns(lake.admitted(readings))),
            receipts=[receipt],
            based_on=version,
        )


@takes_turns
def run_silver(lake: Lake, hours: Sequence[BatchHour] | None = None) -> LoadReport:
    """Sync the lake's cleaned readings with the current bronze files for ``hours`` (all hours by default).

    Rows are partitioned by event hour. Counts are observed during the write, so the files are parsed once.
    """
    diff = ManifestDiff.of(lake, hours)
    file_counts = diff.due.rows, diff.gone.rows
    log.info("silver: %d files to load, %d to withdraw", *file_counts)
    if not diff.due.rows:
        if diff.gone.rows:
            diff.commit(lake.silver.empty())
        return LoadReport(diff.hours, *file_counts)
    raw = read_bronze_rows(lake, diff.due.frame)
    log.info("silver: input schema %s", raw.select(*RAW_COLUMNS).schema.simpleString())
    typed = parse_event_time(raw)
    observation = Observation()
    cleaned_df = with_calendar_columns(
        cast_metrics(
            drop_missing_keys(typed.observe(observation, *cleaning_count_aggregates()))
        )
    )
    wrote_files, _ = run_actions_concurrently(
        partial(diff.commit, cleaned_df), partial(_log_sample_rows, typed)
    )
    # Spark discards observed metrics when a stage turns out empty, which is when the counts matter most.
    row_counts = (
        observation.get
        if wrote_files
        else typed.agg(*cleaning_count_aggregates()).first().asDict()
    )
    report = LoadReport(diff.hours, *file_counts, **row_counts)
    log.info(
        "silver: %d raw, %d cleaned, %d final rows",
        report.raw,
        report.cleaned,
        report.partitioned,
    )
    return report


def load_uploads(lake: Lake, uploads_df: DataFrame) -> LoadReport:
    """Land and load the latest upload per object key, replacing earlier versions. Older uploads are ignored."""
    return run_silver(lake, land_uploads(lake, uploads_df))


def seal_bronze(lake: Lake, cutoff: BatchHour) -> LoadReport:
    """Seal batch hours before ``cutoff`` so their files can expire or move to cold storage without losing readings.

    Pending files in those hours are loaded, so they are safe to delete once this returns. Late files are
    still appended, and a restored or re-sent file replaces the rows loaded under the same key. The cutoff
    never moves backward. It is written first so that files that have just expired also keep their readings.
    """
    current_cutoff = lake.sealed_before()
    if current_cutoff is None or current_cutoff < cutoff:
        lake.seals.append(
            lake.spark.range(1).select(
                F.lit(cutoff.dt).alias("dt"), F.lit(cutoff.hour).alias("hour")
            )
        )
    return run_silver(lake, [hour for hour in list_bronze_hours(lake) if hour < cutoff])


def describe_uploads(lake: Lake, uploads_df: DataFrame) -> DataFrame:
    """Return the latest upload ID, upload count and stored row count for each object key in ``uploads_df``."""
    history_df = (
        summarize_upload_history(uploads_df)
        .withColumns(parse_object_key())
        .withColumn("file", build_landing_key())
    )
    row_counts_df = copies_per_file(lake).withColumnsRenamed(
        {"object_key": "file", "copies": "silver_rows"}
    )
    joined_df = history_df.join(row_counts_df, "file", "left").fillna(
        0, ["silver_rows"]
    )
    return joined_df.select(
        "object_key", F.col("last_upload").alias("upload_id"), "uploads", "silver_rows"
    )


def count_added_columns(lake: Lake) -> dict[str, int]:
    """Return the number of values in silver for each uploaded field beyond the six standard columns."""
    field_names_df = lake.silver.read().select(F.explode("added.name").alias("name"))
    counts = dict(sorted(field_names_df.groupBy("name").count().collect()))
    log.info("silver: added columns %s", counts)
    return counts


def read_with_evolved_schema(lake: Lake) -> DataFrame:
    """Read silver with a string column for each added field, null where the source file lacked the field.

    Added fields are stored in one nested column, so schema evolution requires no rewrite. A name that
    collides with another column (case-insensitively) gets a numeric suffix.
    """
    used_names = set(SILVER_COLUMNS)
    added_columns = []
    for name in count_added_columns(lake):
        alias, suffix = name, 1
        while alias.lower() in used_names:
            alias = f"{name}_{(suffix := suffix + 1)}"
        used_names.add(alias.lower())
        added_columns.append(
            F.get("added", F.array_position("added.name", name).cast("int") - 1)[
                "value"
            ].alias(alias)
        )
    return lake.silver.read().select(*SILVER_COLUMNS, *added_columns)


def quarantine(lake: Lake, raw: DataFrame) -> dict[str, int]:
    """Quarantine rows rejected by cleaning, overwriting the same batch hours, and return counts by reason."""
    partitions = [hour.folder for hour in collect_batch_hours(raw)]
    lake.quarantine.replace(rejected(raw), partitions)
    reason_counts_df = (
        lake.quarantine.read(partitions).groupBy("reason").agg(F.count("*"))
    )
    counts = dict(reason_counts_df.collect())
    log.info("quarantine: rejected rows by reason %s", counts)
    return counts


def _log_sample_rows(typed: DataFrame) -> None:
    for device_id, event_time in (
        drop_missing_keys(typed)
        .select("device_id", format_utc_timestamp("event_time"))
        .take(5)
    ):
        log.info("silver: cleaned row from %s at %s", device_id, event_time)
