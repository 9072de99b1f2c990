"""Queries for summary documents and the alerts derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugelake.operators import alerts, scoring, summaries
from gaugelake.plans import alerting
from gaugelake.queries.extracts import (
    read_extract,
    history,
    read_raw_readings,
    create_scratch_lake,
)
from gaugelake.schemas import CALENDAR_COLUMNS
from gaugelake.sources.replay import arrivals

FETCH_DATE = "2024-02-29"


def summary_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each storage notification as ALERT, OK or FAILED from its document, and return the stored results."""
    lake = create_scratch_lake(spark)
    alerting.process_notices(
        lake,
        read_extract(spark, folder, "storage_notices"),
        read_extract(spark, folder, "summary_files"),
    )
    return alerting.notice_verdicts(lake).read().drop("subject", "sent_date")


def summary_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per element of each summary document. Invalid documents are recorded and yield no rows."""
    parsed_df = summaries.parse(read_extract(spark, folder, "summary_files"))
    alerting.record_invalid_documents(
        create_scratch_lake(spark), parsed_df.filter("invalid").drop("elements")
    )
    return summaries.explode_summary_hours(parsed_df).select(
        "version_id", "element_no", *CALENDAR_COLUMNS, "anomaly_count"
    )


def broken_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a table of malformed summary versions, each with its error and the version that fixed it."""
    lake = create_scratch_lake(spark)
    alerting.write_broken_summaries(lake, read_extract(spark, folder, "summary_files"))
    return alerting.broken_summaries(lake).read()


def summary_fetch_hour(
    spark: SparkSession, folder: str, date: str = FETCH_DATE
) -> DataFrame:
    """Return each fleet's latest summary document for every hour of ``date``, flagging missing documents."""
    return summaries.get_hourly_documents(
        read_extract(spark, folder, "summary_files"), date
    )


def summary_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the documents into the fleet summary in two batches, newer half first, and return the table."""
    lake = create_scratch_lake(spark)
    for batch_df in reversed(
        arrivals(read_extract(spark, folder, "summary_files"), "written_at")
    ):
        alerting.upsert_summaries(lake, batch_df)
    return (
        alerting.fleet_summary(lake)
        .read()
        .select("bucket", "proc_date", "proc_hour", "anomaly_count", "version_id")
    )


def batch_scoped_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert status per batch hour from that batch's anomalies only, so old anomalies do not keep alerting."""
    return alerts.evaluate_batch_alerts(
        read_raw_readings(spark, folder), history(spark, folder)
    )


def anomaly_surge_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return a status per event hour, alerting only when the anomaly rate far exceeds that of the previous 24 hours."""
    return alerts.detect_surges(scoring.flag_anomalies(history(spark, folder)))
