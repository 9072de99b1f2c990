"""Queries that load raw readings and uploaded files into silver and report on data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.operators import cleaning, quality, uploads
from gaugelake.plans import loading
from gaugelake.queries.extracts import (
    read_extract,
    history,
    read_raw_readings,
    create_scratch_lake,
)
from gaugelake.sources.bronze import (
    land_uploads,
    read_bronze_bodies,
    list_bronze_files,
    list_bronze_hours,
)
from gaugelake.sources.lake import filter_batch_hours
from gaugelake.sources.replay import arrivals, stretches


def bronze_landing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land all raw readings as CSV, re-land the latest batch hour to simulate a retry, and return bronze."""
    lake = create_scratch_lake(spark)
    raw_df = read_raw_readings(spark, folder)
    loading.land(lake, raw_df)
    loading.land(lake, filter_batch_hours(raw_df, list_bronze_hours(lake)[-1:]))
    return lake.bronze.read()


def upload_landing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land the uploads unmodified in two batches and return the size and SHA-256 hash of each stored file."""
    lake = create_scratch_lake(spark)
    for batch_df in stretches(
        read_extract(spark, folder, "bronze_files"), F.col("upload_id"), 2
    ):
        land_uploads(lake, batch_df)
    files_df = read_bronze_bodies(lake, list_bronze_files(lake)).withColumnRenamed(
        "name", "file_name"
    )
    metadata_cols = F.length("body").cast("long").alias("size_bytes"), F.sha2(
        "body", 256
    ).alias("sha256")
    return files_df.select("object_key", "dt", "hour", "file_name", *metadata_cols)


def silver_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land the latest version of each upload in bronze, clean all batch hours into silver, and return silver."""
    lake = create_scratch_lake(spark)
    loading.run_silver(
        lake, land_uploads(lake, read_extract(spark, folder, "bronze_files"))
    )
    return lake.readings()


def silver_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest uploads in two batches and return each reading with its non-standard fields exploded."""
    lake = create_scratch_lake(spark)
    latest_df = uploads.get_latest_uploads(read_extract(spark, folder, "bronze_files"))
    for batch_df in arrivals(latest_df, "landed_at"):
        loading.load_uploads(lake, batch_df)
    loading.count_added_columns(lake)
    added_fields = F.inline_outer("added").alias("column_name", "value")
    return lake.silver.read().select(
        "event_time", "device_id", "location", added_fields
    )


def silver_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw readings with a valid event time and device ID in the silver schema, without writing them."""
    return cleaning.to_silver(read_raw_readings(spark, folder))


def preview_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event time and device ID of the five earliest cleaned readings, to help spot clock resets."""
    return cleaning.preview(cleaning.clean(read_raw_readings(spark, folder)))


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count at each stage of loading the raw readings on top of the history."""
    return quality.count_rows_by_stage(
        read_raw_readings(spark, folder), history(spark, folder)
    )


def batch_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each upload to a batch by arrival time and flag those outside the partition that batch reads."""
    return uploads.assign_upload_batches(read_extract(spark, folder, "bronze_files"))


def bronze_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each upload's header status and short and long line counts, to catch malformed files before cleaning."""
    return uploads.audit(read_extract(spark, folder, "bronze_files"))


def rejected_readings_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write rows rejected by cleaning to the quarantine table with a rejection reason, and return that table."""
    lake = create_scratch_lake(spark)
    loading.quarantine(lake, read_raw_readings(spark, folder))
    return lake.quarantine.read()


def batch_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid, missing and invalid raw values per batch hour and metric."""
    return quality.profile_data_quality(read_raw_readings(spark, folder))


def zoned_time_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Recover readings rejected only for having a time zone or fractional seconds, and return them as silver rows."""
    return cleaning.recover_zoned_readings(read_raw_readings(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize late and future-dated readings and count distinct event hours per batch hour."""
    return quality.summarize_arrival_delays(read_raw_readings(spark, folder))


def bronze_silver_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count the readings per batch hour that are new, already stored, or in conflict with the history."""
    return quality.reconcile_with_history(
        read_raw_readings(spark, folder), history(spark, folder)
    )


def device_clock_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return devices whose clocks run ahead or were reset, which puts readings in the wrong event-hour partitions."""
    return quality.detect_clock_faults(read_raw_readings(spark, folder))
