"""Streaming jobs that replay an extract in two or three batches, restarting the stream between batches.

Jobs that accept out-of-order input receive the later batch first, so the entire earlier batch is late data.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions.times import batch_timestamp
from gaugelake.plans.baselines import build_baselines
from gaugelake.plans.loading import load_uploads
from gaugelake.plans.maintenance import compact, deduplicate
from gaugelake.queries.extracts import (
    read_extract,
    history,
    create_lake_with_history,
    read_raw_readings,
    create_scratch_lake,
)
from gaugelake.schemas import (
    BRONZE_COLUMNS,
    DOCUMENT_COLUMNS,
    NOTIFICATION_COLUMNS,
    READING_COLUMNS,
    SCORE_COLUMNS,
)
from gaugelake.sources.bronze import land_uploads
from gaugelake.sources.lake import Lake
from gaugelake.sources.replay import (
    StreamStarter,
    arrivals,
    replay_deliveries,
    read_table_stream,
    stretches,
)
from gaugelake.streaming import adaptive, alerts, detection, silver, status


def _replay_readings(
    lake: Lake, folder: str, start: StreamStarter, in_order: bool = False
) -> None:
    batches = arrivals(read_raw_readings(lake.spark, folder), batch_timestamp())
    replay_deliveries(
        lake.table("inbox", BRONZE_COLUMNS),
        batches if in_order else batches[::-1],
        start,
    )


def _replay_documents(
    lake: Lake, folder: str, start: StreamStarter, in_order: bool = False
) -> None:
    batches = arrivals(read_extract(lake.spark, folder, "summary_files"), "written_at")
    replay_deliveries(
        lake.table("inbox", DOCUMENT_COLUMNS),
        batches if in_order else batches[::-1],
        start,
    )


def incremental_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally clean landed CSV files into silver, processing each exactly once, and return silver."""
    lake = create_scratch_lake(spark)
    for batch_df in reversed(
        arrivals(read_raw_readings(spark, folder), batch_timestamp())
    ):
        lake.bronze.append(batch_df)
        silver.clean_new_files(lake).awaitTermination()
    return lake.readings()


def stream_upload_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-load the first third of the uploads, stream the remaining new and replaced files, and return silver."""
    lake = create_scratch_lake(spark)
    first_batch_df, *remaining_batches = stretches(
        read_extract(spark, folder, "bronze_files"), F.col("upload_id"), 3
    )
    load_uploads(lake, first_batch_df)
    for batch_df in remaining_batches:
        land_uploads(lake, batch_df)
        silver.clean_new_files(lake).awaitTermination()
    return lake.silver.read().select("object_key", *READING_COLUMNS)


def stream_with_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and compact silver while a stream loads uploads, and return each reading with its copy count."""
    lake = create_scratch_lake(spark)
    query = silver.follow_notices(lake, every="200 milliseconds")
    try:
        for batch_df in stretches(
            read_extract(spark, folder, "bronze_files"), F.col("upload_id"), 2
        ):
            land_uploads(lake, batch_df)
            compact(lake)
            deduplicate(lake)
        query.processAllAvailable()
        deduplicate(lake)
    finally:
        query.stop()
    return lake.silver.read().select(
        *READING_COLUMNS, F.coalesce("copies", F.lit(1)).alias("copies")
    )


def stream_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate streamed readings, append them to silver, and return silver."""
    lake = create_scratch_lake(spark)
    _replay_readings(lake, folder, partial(silver.append_distinct, lake))
    return lake.readings().select(*READING_COLUMNS)


def stream_hourly_location_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running counts and means per location and hour, and return the metrics table."""
    lake = create_scratch_lake(spark)
    _replay_readings(lake, folder, partial(status.track_locations, lake))
    return status.location_metrics_table(lake).read().drop("event_date")


def stream_device_status(spark: SparkSession, folder: str) -> DataFrame:
    """Track each device's latest reading and whether it has stopped reporting, and return the status table."""
    lake = create_scratch_lake(spark)
    _replay_readings(lake, folder, partial(status.track_devices, lake))
    return status.device_status(lake).read()


def stream_baseline_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score streamed readings against static baselines built from the history, and return the anomalies."""
    lake = create_scratch_lake(spark)
    build_baselines(lake, history(spark, folder))
    _replay_readings(lake, folder, partial(detection.flag_against_stored, lake))
    return detection.live_anomalies(lake).read().drop("event_date")


def stream_running_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Score streamed readings against each device's earlier batch hours, and return the anomalies."""
    lake = create_scratch_lake(spark)
    _replay_readings(
        lake, folder, partial(detection.flag_against_earlier, lake), in_order=True
    )
    return detection.running_anomalies(lake).read()


def stream_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh gold as readings arrive so that it matches scoring the full history, and return gold."""
    lake = create_scratch_lake(spark)
    _replay_readings(lake, folder, partial(detection.keep_gold_current, lake))
    return lake.gold.read().select(*READING_COLUMNS, *SCORE_COLUMNS)


def stream_adaptive_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Score streamed readings with a model trained on the history and retrained after each batch."""
    lake = create_lake_with_history(spark, folder)
    _replay_readings(
        lake, folder, partial(adaptive.score_and_retrain, lake), in_order=True
    )
    return adaptive.adaptive_scores(lake).read().drop("event_date")


def alert_on_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each incoming summary document as ALERT or OK exactly once, and return the verdicts."""
    lake = create_scratch_lake(spark)
    _replay_documents(lake, folder, partial(alerts.judge_documents, lake))
    verdicts_df = alerts.document_verdicts_table(lake).read()
    return verdicts_df.select(
        "version_id", "bucket", "object_key", "status", "anomalies", "message"
    )


def stream_alert_throttle(spark: SparkSession, folder: str) -> DataFrame:
    """Throttle alerts to at most one per fleet every six hours, and return whether each was sent or suppressed."""
    lake = create_scratch_lake(spark)
    _replay_documents(
        lake, folder, partial(alerts.throttle_alerts, lake), in_order=True
    )
    decisions_df = alerts.throttle_decisions(lake).read()
    return decisions_df.select(
        "version_id", "bucket", "written_at", "anomalies", "action", "sent_version_id"
    )


def stream_unannounced_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Join documents to notifications replayed in reverse order, and return documents with no timely notification."""
    lake = create_scratch_lake(spark)
    documents_table = lake.table("documents", DOCUMENT_COLUMNS)
    notifications_table = lake.table("notices", NOTIFICATION_COLUMNS)
    document_batches = arrivals(
        read_extract(spark, folder, "summary_files"), "written_at"
    )
    notification_batches = arrivals(
        read_extract(spark, folder, "storage_notices"), "sent_at"
    )
    for documents_df, notifications_df in zip(
        document_batches, reversed(notification_batches)
    ):
        documents_table.append(documents_df)
        notifications_table.append(notifications_df)
        alerts.match_notices(
            lake,
            read_table_stream(documents_table),
            read_table_stream(notifications_table),
        ).awaitTermination()
    return alerts.unnotified_documents_table(lake).read().drop("date")
