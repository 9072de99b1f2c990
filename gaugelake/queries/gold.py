"""Z-score anomaly queries and the gold-layer jobs built on them, including the end-to-end hourly pipeline."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions.times import format_utc_date, format_utc_hour
from gaugelake.operators import reports, scoring, summaries, uploads
from gaugelake.operators.cleaning import to_silver, with_calendar_columns
from gaugelake.plans import gold, hourly
from gaugelake.queries.extracts import (
    read_extract,
    history,
    create_lake_with_history,
    read_raw_readings,
    generate_scratch_database_name,
    create_scratch_lake,
)
from gaugelake.runtime import checkpoint
from gaugelake.schemas import (
    BASELINE_COLUMNS,
    CALENDAR_COLUMNS,
    GOLD_COLUMNS,
    READING_COLUMNS,
    SCORE_COLUMNS,
    SUMMARY_COLUMNS,
)
from gaugelake.sources import catalog

# First batch date loaded by the third scoring run, and the upload cutoff times of the first two catch-up runs.
THIRD_RUN_FROM = "2024-03-03"
CATCH_UP_TIMES = tuple(
    datetime(2024, 3, 4, hour, 5, tzinfo=timezone.utc) for hour in (4, 8)
)


def gold_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings over 3 standard deviations from their device mean, with baselines and z-scores (read-only)."""
    return scoring.anomalies(history(spark, folder)).select(*GOLD_COLUMNS)


def device_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each device's reading count and the mean and sample standard deviation of each metric."""
    return scoring.compute_device_baselines(history(spark, folder)).select(
        "device_id", "readings", *BASELINE_COLUMNS
    )


def device_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Return every reading with its three z-scores against the device's full history and an anomaly flag."""
    return scoring.flag_anomalies(history(spark, folder)).select(
        *READING_COLUMNS, *SCORE_COLUMNS, "is_anomaly"
    )


def gold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history to silver, build the gold and summary outputs, and return the gold table."""
    lake = create_scratch_lake(spark)
    lake.silver.append(history(spark, folder))
    gold.run_gold(lake)
    return lake.gold.read()


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build gold from the history, refresh it with the raw readings, and report retained, removed and added anomalies."""
    lake = create_lake_with_history(spark, folder)
    gold.write_gold(lake)
    return gold.refresh_gold(lake, read_raw_readings(spark, folder))


def gold_append_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the history, rescore after each of two raw batches is appended, and return the log of all three runs."""
    lake = create_lake_with_history(spark, folder)
    raw_df = read_raw_readings(spark, folder)
    gold.append_gold(lake, 1)
    for run_no, batch_filter in enumerate(
        (F.col("dt") < THIRD_RUN_FROM, F.col("dt") >= THIRD_RUN_FROM), 2
    ):
        lake.silver.append(to_silver(raw_df.filter(batch_filter)))
        gold.append_gold(lake, run_no)
    return gold.gold_log(lake).read().select("run_no", *READING_COLUMNS, *SCORE_COLUMNS)


def hourly_anomaly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the anomaly counts per event hour to a single JSON document and read it back."""
    lake = create_scratch_lake(spark)
    gold.write_summary_document(
        lake, reports.build_hourly_summary(scoring.anomalies(history(spark, folder)))
    )
    return summaries.explode_summary_hours(
        summaries.parse(gold.read_summary_document(lake))
    ).select(*CALENDAR_COLUMNS, "anomaly_count")


def catalog_setup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three layers, register them twice to check idempotency, and count each catalog table's rows per hour."""
    lake = create_lake_with_history(spark, folder)
    database = generate_scratch_database_name()
    gold.run_gold(lake)
    catalog.register_tables(lake, database)
    catalog.register_tables(lake, database)

    def read_table_hours(name: str) -> DataFrame:
        table_df = spark.table(catalog.table_name(database, name))
        if name == catalog.GOLD_SUMMARY:
            return table_df.select(
                F.lit(name).alias("table_name"), "dt", "hour", "anomaly_count"
            )
        date_hour_columns = (
            format_utc_date("event_time").alias("dt"),
            format_utc_hour("event_time").alias("hour"),
        )
        return table_df.select(
            F.lit(name).alias("table_name"),
            *date_hour_columns,
            F.lit(None).cast("int").alias("anomaly_count"),
        )

    combined_df = reduce(
        DataFrame.union,
        map(
            read_table_hours,
            (catalog.SILVER_EVENTS, catalog.GOLD_ANOMALIES, catalog.GOLD_SUMMARY),
        ),
    )
    return combined_df.groupBy("table_name", "dt", "hour").agg(
        F.count("*").alias("row_count"), F.max("anomaly_count").alias("anomaly_count")
    )


def summary_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write, register and validate the summary table, then query its latest five hours through the catalog."""
    lake = create_scratch_lake(spark)
    database = generate_scratch_database_name()
    gold.write_summary_table(
        lake,
        reports.build_hourly_summary(
            with_calendar_columns(scoring.anomalies(history(spark, folder)))
        ),
    )
    table_name = catalog.declare_table(
        lake.summary, database, catalog.GOLD_SUMMARY, SUMMARY_COLUMNS
    )
    hourly.validate_summary(spark, database)
    return reports.get_latest_summaries(spark.table(table_name))


def hourly_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hourly pipeline on all raw readings on top of the history; return the final summary and alert status."""
    lake = create_lake_with_history(spark, folder)
    result = hourly.run_hourly(
        lake, read_raw_readings(spark, folder), generate_scratch_database_name()
    )
    return lake.summary.read().select(
        "proc_date",
        "proc_hour",
        F.col("anomaly_count").cast("bigint"),
        F.lit(result.anomalies).cast("bigint").alias("anomalies"),
        F.lit(result.status).alias("status"),
    )


def upload_catch_up_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the CSV pipeline three times over the uploads landed so far; return each run's hourly counts and status."""
    lake = create_scratch_lake(spark)
    database = generate_scratch_database_name()
    uploads_df = read_extract(spark, folder, "bronze_files")
    run_dfs = []
    for run_no, landed_df in enumerate(
        [
            *(
                uploads_df.filter(F.col("landed_at") < cutoff)
                for cutoff in CATCH_UP_TIMES
            ),
            uploads_df,
        ],
        1,
    ):
        result = hourly.run_uploads(
            lake,
            uploads.uploads_to_files(uploads.get_latest_uploads(landed_df)),
            database,
        )
        count_columns = (
            "hour_start",
            "silver_rows",
            F.col("summary_count").alias("anomaly_count"),
        )
        status = F.lit(result.status).alias("status")
        run_dfs.append(
            checkpoint(
                hourly.count_rows_by_layer(lake).select(
                    F.lit(run_no).alias("run_no"), *count_columns, status
                )
            )
        )
    return reduce(DataFrame.union, run_dfs)
