"""Queries that train machine learning models and evaluate them on holdout or labelled data."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.models import forecast, imputation, normal, profiles
from gaugelake.models.faults import FaultClassifier
from gaugelake.models.quality import match_reviews, evaluate_scores
from gaugelake.operators.quantiles import compute_hourly_medians
from gaugelake.queries.extracts import read_extract, history
from gaugelake.runtime import checkpoint, new_output_path

log = logging.getLogger(__name__)

# Train/test cutoff: rows before this time are used for training; the rest form the holdout set.
HOLD_OUT_FROM = datetime(2024, 3, 1, tzinfo=timezone.utc)


def _split_by_time(rows: DataFrame, at: datetime) -> tuple[DataFrame, DataFrame]:
    return rows.filter(F.col("event_time") < at), rows.filter(F.col("event_time") >= at)


def fault_classifier(
    spark: SparkSession, folder: str, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Train and save a fault classifier on pre-cutoff reviews, score the holdout set and log evaluation metrics."""
    train_df, holdout_df = _split_by_time(
        read_extract(spark, folder, "reviewed_readings"), hold_out_from
    )
    classifier = FaultClassifier.train(train_df, history(spark, folder))
    model_path = new_output_path(spark, "fault-classifier")
    classifier.save(model_path)
    predictions_df = checkpoint(
        classifier.predict(holdout_df).select(
            "review_id", "is_fault", "fault_score", "predicted_fault"
        )
    )
    log.info(
        "fault classifier saved in %s; on later verdicts: %s",
        model_path,
        evaluate_scores(predictions_df, "fault_score"),
    )
    return predictions_df.drop("is_fault")


def unsupervised_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an unsupervised per-device outlier score for every reading and log how well it ranks labelled faults."""
    readings_df = history(spark, folder)
    reviews_df = read_extract(spark, folder, "reviewed_readings")
    model = normal.fit(readings_df)
    # Each review includes a copy of its reading, so evaluation does not require scoring the full history.
    scored_reviews_df = match_reviews(
        normal.score_outliers(reviews_df, model), reviews_df, "outlier_score"
    )
    log.info(
        "outlier scores against the verdicts: %s",
        evaluate_scores(scored_reviews_df, "outlier_score"),
    )
    return normal.score_outliers(readings_df, model).drop("is_outlier")


def device_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each device's median metric values and assign it to one of four clusters of similar devices."""
    return profiles.cluster_profiles(
        profiles.build_device_profiles(history(spark, folder))
    )


def temperature_forecast(
    spark: SparkSession, folder: str, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Forecast each device's temperature for the 24 holdout hours and join the actual hourly medians."""
    train_df, holdout_df = _split_by_time(history(spark, folder), hold_out_from)
    actuals_df = compute_hourly_medians(holdout_df, "temp_c").withColumnRenamed(
        "temp_c", "actual_temp_c"
    )
    return forecast.forecast_temperature(train_df, hold_out_from).join(
        actuals_df, ["device_id", "hour_start"], "left"
    )


def humidity_imputation(
    spark: SparkSession, folder: str, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Predict humidity for every holdout reading from its other fields and impute the missing values."""
    return imputation.impute_humidity(
        *_split_by_time(history(spark, folder), hold_out_from)
    )
