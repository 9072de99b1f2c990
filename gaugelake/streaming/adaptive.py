"""Streaming outlier detection that adapts to the fleet by retraining after each micro-batch."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugelake.functions.times import batch_timestamp, utc_date
from gaugelake.models import normal
from gaugelake.models.planes import SUMS_SCHEMA, pool_device_sums
from gaugelake.operators.cleaning import clean, with_calendar_columns
from gaugelake.runtime import checkpoint, measure
from gaugelake.schemas import READING_COLUMNS
from gaugelake.sources.lake import Lake
from gaugelake.sources.table import Table
from gaugelake.streaming.runner import start_stream

log = logging.getLogger(__name__)

SCORED_COLUMNS = READING_COLUMNS | {
    "model_version": "int",
    "outlier_score": "double",
    "is_outlier": "boolean",
    "event_date": "date",
}


def model_versions_table(lake: Lake) -> Table:
    """Return the table of model versions. All versions are retained so that scores are reproducible."""
    return lake.table(
        "models/adaptive", normal.MODEL_SCHEMA | {"version": "int"}, ["version"]
    )


def adaptive_scores(lake: Lake) -> Table:
    """Return the table of streamed readings with their scores and the model version used."""
    return lake.table("adaptive_scores", SCORED_COLUMNS, ["event_date"])


def training_stats_table(lake: Lake) -> Table:
    """Return the table of sufficient statistics per device and day, which lets training avoid rescanning readings."""
    return lake.table(
        "adaptive_sums", SUMS_SCHEMA | {"event_date": "date"}, ["event_date"]
    )


def score_and_retrain(
    lake: Lake,
    raw: DataFrame,
    memory: timedelta = timedelta(days=3),
    every: str | None = None,
) -> StreamingQuery:
    """Score each micro-batch with the latest model, append it to silver, and train the next version.

    Each version is trained on the UTC days in the ``memory`` lookback window. The window ends at the
    latest batch hour because device clocks are unreliable. Each batch has its own outliers removed and is
    merged into sums per device and day, so cost scales with batch and fleet size, not with the readings
    in the window. Devices with no readings in the window keep their previous parameters. No reading is
    scored by a model trained on it; the first version is trained on the data already in silver.
    """
    models_table = model_versions_table(lake)
    scores_table = adaptive_scores(lake)
    stats_table = training_stats_table(lake)

    def load_latest_model() -> tuple[int, DataFrame]:
        version = max(
            int(*models_table.folder_values(partition))
            for partition in models_table.folders()
        )
        return version, models_table.read([models_table.folder(version)]).drop(
            "version"
        )

    def process_batch(batch: DataFrame, idempotency_key: str) -> None:
        # The new version is committed last, so a replayed batch is scored by the same model.
        if models_table.has(idempotency_key):
            return
        readings = measure(
            lake.admitted(batch), until=F.max(F.unix_seconds("batch_time"))
        )
        if not readings.rows:
            return
        lake.silver.recover()
        if not stats_table.has("first"):
            stats_table.append(normal.compute_daily_sums(lake.readings()), ["first"])
        if not models_table.has("first"):
            models_table.append(
                normal.fit_from_sums(stats_table.read()).withColumn(
                    "version", F.lit(0)
                ),
                ["first"],
            )
        version, model_df = load_latest_model()

        if not scores_table.has(idempotency_key):
            metadata_columns = {
                "model_version": F.lit(version),
                "event_date": utc_date("event_time"),
            }
            scores_table.append(
                normal.score_outliers(readings.frame, model_df).withColumns(
                    metadata_columns
                ),
                [idempotency_key],
            )
        lake.silver.append_once(with_calendar_columns(readings.frame), idempotency_key)
        if not stats_table.has(idempotency_key):
            batch_stats_df = checkpoint(normal.compute_daily_sums(readings.frame))
            partitions = stats_table.folders_of(batch_stats_df)
            stats_table.replace(
                pool_device_sums(
                    stats_table.read(partitions).unionByName(batch_stats_df),
                    ["event_date"],
                ),
                partitions,
                [idempotency_key],
            )

        latest_hour = datetime.fromtimestamp(readings.facts["until"], timezone.utc)
        start_date = (latest_hour + timedelta(hours=1) - memory).date()
        training_dates = (
            start_date + timedelta(days=offset)
            for offset in range((latest_hour.date() - start_date).days + 1)
        )
        retrained_df = normal.merge_models(
            model_df,
            normal.fit_from_sums(
                stats_table.read(map(stats_table.folder, training_dates))
            ),
        )
        models_table.append(
            retrained_df.withColumn("version", F.lit(version + 1)), [idempotency_key]
        )
        log.info(
            "adaptive: scored %d readings with version %d and trained the next",
            readings.rows,
            version,
        )

    cleaned_df = clean(raw).select(
        *READING_COLUMNS, batch_timestamp().alias("batch_time")
    )
    return start_stream(lake, "score_and_retrain", cleaned_df, process_batch, every)
