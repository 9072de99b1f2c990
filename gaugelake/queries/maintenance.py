"""Jobs that update or selectively read the stored silver layer and baselines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions.times import batch_timestamp, calendar_timestamp, utc_date
from gaugelake.operators.uploads import get_first_uploads
from gaugelake.plans import baselines, corrections, gold, hourly, loading, maintenance
from gaugelake.queries.extracts import (
    read_extract,
    history,
    create_lake_with_history,
    read_raw_readings,
    create_scratch_lake,
)
from gaugelake.runtime import checkpoint
from gaugelake.schemas import READING_COLUMNS
from gaugelake.sources.replay import arrivals

KEEP_DAYS = 3
PURGED_DEVICES = ("dev-000", "dev-029", "0007")
RANGE_START = datetime(2024, 2, 29, 21, 30)
RANGE_END = datetime(2024, 3, 1, 2, 30)


def silver_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """Load the history, remove duplicates left by retried appends, and return each reading with its copy count."""
    lake = create_lake_with_history(spark, folder)
    maintenance.deduplicate(lake)
    return lake.silver.read().select(
        *READING_COLUMNS, F.coalesce("copies", F.lit(1)).alias("copies")
    )


def silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the raw readings into the history by device and event time, and return silver with each row's origin."""
    lake = create_lake_with_history(spark, folder)
    corrections.upsert(lake, read_raw_readings(spark, folder))
    return lake.silver.read().select(
        *READING_COLUMNS, F.coalesce("origin", F.lit("history")).alias("origin")
    )


def silver_backfill_relanded(spark: SparkSession, folder: str) -> DataFrame:
    """Load each file's first upload, backfill its re-uploads, and return its silver row counts before and after."""
    lake = create_scratch_lake(spark)
    uploads_df = read_extract(spark, folder, "bronze_files")
    loading.load_uploads(lake, get_first_uploads(uploads_df))
    initial_counts_df = checkpoint(
        loading.describe_uploads(lake, uploads_df).selectExpr(
            "object_key", "silver_rows AS first_rows"
        )
    )
    loading.load_uploads(lake, uploads_df)
    summary_df = loading.describe_uploads(lake, uploads_df).join(
        initial_counts_df, "object_key"
    )
    return summary_df.select(
        "object_key", "upload_id", "uploads", "first_rows", "silver_rows"
    )


def silver_retention(
    spark: SparkSession, folder: str, keep_days: int = KEEP_DAYS
) -> DataFrame:
    """Archive all but the last ``keep_days`` days of history and count rows and devices per date and tier.

    Archiving runs twice to exercise idempotency.
    """
    lake = create_lake_with_history(spark, folder)
    maintenance.archive_old_days(lake, keep_days)
    maintenance.archive_old_days(lake, keep_days)
    silver_df, archive_df = (
        table.read().withColumn("tier", F.lit(table.name))
        for table in (lake.silver, lake.archive)
    )
    return (
        silver_df.unionByName(archive_df)
        .groupBy(utc_date("event_time").alias("event_date"), "tier")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("device_id").alias("device_count"),
        )
    )


def device_purge_job(
    spark: SparkSession, folder: str, devices: Sequence[str] = PURGED_DEVICES
) -> DataFrame:
    """Load and score the history, purge the given devices, and count removed and remaining rows per hour.

    The purge runs twice to exercise idempotency.
    """
    lake = create_lake_with_history(spark, folder)
    gold.run_gold(lake)
    removed_df = maintenance.purge_devices(lake, devices)
    maintenance.purge_devices(lake, devices)
    removed_by_hour_df = removed_df.select(
        calendar_timestamp().alias("hour_start"), F.col("rows").alias("removed_rows")
    )
    return removed_by_hour_df.join(
        hourly.count_rows_by_layer(lake), "hour_start", "full"
    ).fillna(0)


def silver_time_range_read(
    spark: SparkSession,
    folder: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Load the history and read a UTC time range, scanning only the hourly partitions that overlap it."""
    lake = create_scratch_lake(spark)
    lake.silver.append(history(spark, folder))
    return lake.readings_between(start, end)


def baseline_incremental_update(spark: SparkSession, folder: str) -> DataFrame:
    """Build baselines from the history, update them with two batches of raw readings, then retry the first batch."""
    lake = create_scratch_lake(spark)
    baselines.build_baselines(lake, history(spark, folder))
    first_batch_df, second_batch_df = arrivals(
        read_raw_readings(spark, folder), batch_timestamp()
    )
    for batch_df in (first_batch_df, second_batch_df, first_batch_df):
        baselines.update_baselines(lake, batch_df)
    return baselines.read_baselines(lake)
