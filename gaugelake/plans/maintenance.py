"""Silver maintenance jobs: deduplication, small-file compaction, archiving and device purges."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.operators.skew import lookup_join
from gaugelake.plans.gold import gold_log, publish_summary
from gaugelake.plans.lineage import repeated_readings, stage_merge
from gaugelake.plans.watchlist import Watchlist
from gaugelake.runtime import checkpoint, measure
from gaugelake.schemas import CALENDAR_COLUMNS
from gaugelake.sources.lake import Lake, as_utc
from gaugelake.sources.table import ROOT_PARTITION, commit
from gaugelake.sources.turns import takes_turns

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 1024 * 1024


@takes_turns
def deduplicate(lake: Lake, folders: Sequence[str] = (ROOT_PARTITION,)) -> int:
    """Deduplicate identical readings, record their count in ``copies``, and return the number of rows removed.

    Silver and the archive are deduplicated together. The retained row remains while any source file contains
    the reading. Duplicates share an event hour, so any set of hourly partitions can be processed independently,
    and only those with duplicates are rewritten. Partial aggregation collapses duplicates per input split first.
    """
    version = lake.silver.version()
    duplicates = repeated_readings(lake, folders)
    if duplicates.rows:
        commit(*stage_merge(lake, duplicates), based_on=version)
    removed_count = duplicates.facts["surplus"] or 0
    log.info(
        "deduplicate: removed %d copies of %d readings", removed_count, duplicates.rows
    )
    return removed_count


def count_files_per_hour(lake: Lake) -> DataFrame:
    """Return the number of data ``files`` in each event hour of silver."""
    return (
        lake.silver.files().groupBy(*CALENDAR_COLUMNS).agg(F.count("*").alias("files"))
    )


@takes_turns
def compact(lake: Lake, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact event hours that have more files than their size requires, and return the number rewritten.

    The row count of the new files is validated against the old files before anything is replaced.
    """
    silver = lake.silver
    version = silver.version()
    target_file_count = F.least(F.ceil(F.sum("bytes") / target_bytes), F.count("*"))
    grouped_files = silver.files().groupBy(*silver.partitions)
    partition_stats = measure(
        grouped_files.agg(
            F.count("*").alias("files"),
            F.sum("rows").alias("rows"),
            target_file_count.alias("needed"),
        )
    )
    hourly_stats_df = partition_stats.frame.groupBy(*CALENDAR_COLUMNS).agg(
        F.sum("rows"), F.expr("bool_or(needed < files) AS due")
    )
    rows_by_partition = {
        silver.folder(*hour): row_count
        for *hour, row_count, _ in hourly_stats_df.filter("due").collect()
    }
    if rows_by_partition:
        readings_df = lookup_join(
            silver.read(rows_by_partition),
            partition_stats,
            silver.partitions,
            weight="rows",
        )
        file_number = F.pmod(
            F.xxhash64("device_id", "event_time", F.spark_partition_id()),
            F.col("needed"),
        )
        silver.replace(
            readings_df,
            rows_by_partition,
            expected_rows=sum(rows_by_partition.values()),
            file_number=file_number,
            based_on=version,
        )
    log.info("compact: rewrote %d event hours", len(rows_by_partition))
    return len(rows_by_partition)


@takes_turns
def archive_old_days(
    lake: Lake, keep_days: int, today: date | None = None
) -> list[date]:
    """Archive all but the last ``keep_days`` calendar days of silver, and return the archived dates.

    Retention counts back from ``today``, which defaults to the latest date in silver; pass it if device clocks
    can run far ahead. Partition directories are renamed, so no row is ever stored twice. Late-arriving rows
    for an already archived day are appended to it.
    """
    lake.silver.recover()
    days = {
        date(*map(int, lake.silver.folder_values(partition)[:3]))
        for partition in lake.silver.folders()
    }
    days_to_archive = sorted(
        day for day in days if (today or max(days)) - day >= timedelta(days=keep_days)
    )
    if days_to_archive:
        lake.silver.move_to(
            lake.archive,
            [
                lake.silver.folder(day.year, day.month, day.day)
                for day in days_to_archive
            ],
        )
        log.info("archive: moved %d days", len(days_to_archive))
    return days_to_archive


@takes_turns
def archive_before(lake: Lake, cutoff: datetime) -> int:
    """Archive event hours ending at or before ``cutoff`` and return their count. See :func:`archive_old_days`."""
    lake.silver.recover()
    first_retained_hour = list(as_utc(cutoff).timetuple()[: len(CALENDAR_COLUMNS)])
    hours_to_archive = [
        hour
        for hour in lake.silver.folders()
        if list(map(int, lake.silver.folder_values(hour))) < first_retained_hour
    ]
    if hours_to_archive:
        lake.silver.move_to(lake.archive, hours_to_archive)
        log.info("archive: moved %d hours", len(hours_to_archive))
    return len(hours_to_archive)


@takes_turns
def purge_devices(lake: Lake, devices: Sequence[str]) -> DataFrame:
    """Delete devices from silver, the archive and gold, update the summary, and return silver's hourly delete counts.

    Tombstones are written first to exclude the devices from all later loads. Baselines are per device,
    so gold needs no rescoring. Only partitions containing the devices are rewritten, with a row count check
    that all other rows are retained. Replaced files move to ``_journal/<layer>/replaced``; the data is
    permanently deleted only once those files and the bronze files expire.
    """
    new_tombstones_df = lake.admitted(
        lake.spark.range(1).select(
            F.explode(F.lit(sorted(set(devices)))).alias("device_id")
        )
    )
    if not new_tombstones_df.isEmpty():
        lake.tombstones.append(new_tombstones_df)

    is_purged = F.col("device_id").isin(list(devices))
    purged_counts = {}
    for table in (*lake.tiers, lake.holders, gold_log(lake)):
        version = table.version()
        purged_counts[table.name] = checkpoint(
            table.read()
            .filter(is_purged)
            .groupBy(*CALENDAR_COLUMNS)
            .agg(F.count("*").alias("rows"))
        )
        if partitions := table.folders_of(purged_counts[table.name]):
            retained_df = table.read(partitions).filter(~is_purged)
            table.replace(
                retained_df,
                partitions,
                expected_rows=retained_df.count(),
                based_on=version,
            )
            log.info("purge: rewrote %d event hours of %s", len(partitions), table.name)
        else:
            table.check_version(version)

    watchlist = Watchlist(lake)
    watchlist.devices.recover()
    if not watchlist.devices.read().filter(is_purged).isEmpty():
        watchlist.update()
    publish_summary(lake)
    return purged_counts[lake.silver.name]
