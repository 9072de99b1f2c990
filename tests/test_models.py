"""Tests for model accuracy on holdout data, data leakage and edge-case inputs."""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from gaugelake.models import imputation, normal, profiles
from gaugelake.models.faults import FaultClassifier
from gaugelake.models.quality import evaluate_scores
from gaugelake.queries import learning
from gaugelake.queries.extracts import read_extract, history
from gaugelake.schemas import METRIC_NAMES
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import frame, at_minute, readings, make_series

CUT = learning.HOLD_OUT_FROM


def table(folder: str, name: str) -> pd.DataFrame:
    return (
        pq.read_table(Path(folder, f"{name}.parquet"))
        .to_pandas()
        .replace([np.inf, -np.inf], np.nan)
    )


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def compute_training_medians(folder: str, metric: str) -> pd.Series:
    history_pdf = table(folder, "silver_history")
    return (
        history_pdf[history_pdf.event_time < CUT]
        .groupby("device_id")[metric]
        .median()
        .dropna()
    )


def test_classifier_detects_faults_in_holdout_reviews(spark, medium_folder):
    reviews_pdf = table(medium_folder, "reviewed_readings")
    predictions_pdf = (
        learning.fault_classifier(spark, medium_folder).toArrow().to_pandas()
    )
    assert sorted(predictions_pdf.review_id) == sorted(
        reviews_pdf[reviews_pdf.event_time >= CUT].review_id
    )
    labeled_pdf = predictions_pdf.merge(
        reviews_pdf.dropna(subset="is_fault"), on="review_id"
    )
    labels = labeled_pdf.is_fault.astype(bool)
    assert roc_area(labeled_pdf.fault_score, labels) >= 0.9
    assert (
        2
        * (labels & labeled_pdf.predicted_fault).sum()
        / (labels.sum() + labeled_pdf.predicted_fault.sum())
        >= 0.8
    )


def test_reloaded_classifier_reproduces_edge_case_scores_without_labels(
    spark, odd_folder, tmp_path
):
    reviews_df = read_extract(spark, odd_folder, "reviewed_readings")
    classifier = FaultClassifier.train(
        reviews_df.where("is_fault"), history(spark, odd_folder)
    )
    classifier.save(str(tmp_path / "model"))
    scores = collect_rows(
        classifier.predict(reviews_df).select(
            "review_id", "fault_score", "predicted_fault"
        )
    )
    assert len(scores) == reviews_df.count()
    assert all(
        0 <= score <= 1 and predicted_fault == (score >= 0.5)
        for _, score, predicted_fault in scores
    )
    reloaded_scores_df = FaultClassifier.load(spark, str(tmp_path / "model")).predict(
        reviews_df.drop("is_fault")
    )
    assert_same_rows(
        reloaded_scores_df.select("review_id", "fault_score", "predicted_fault"), scores
    )


def test_outlier_scores_rank_reviewed_faults(spark, medium_folder):
    scored_pdf = (
        learning.unsupervised_anomaly_scores(spark, medium_folder).toArrow().to_pandas()
    )
    assert (
        len(scored_pdf) == len(table(medium_folder, "silver_history"))
        and scored_pdf.outlier_score.between(0, 1).all()
    )
    join_keys = ["device_id", "event_time", *METRIC_NAMES]
    reviews_pdf = table(medium_folder, "reviewed_readings").dropna(subset="is_fault")
    labeled_pdf = reviews_pdf.merge(scored_pdf.drop_duplicates(join_keys), on=join_keys)
    assert roc_area(labeled_pdf.outlier_score, labeled_pdf.is_fault.astype(bool)) >= 0.9


def test_outlier_scoring_handles_edge_cases(spark, odd_folder):
    history_df = history(spark, odd_folder)
    unseen_df = readings(
        spark,
        [
            (at_minute(0), "new", 1e300),
            (at_minute(0), "new"),
            (at_minute(0), "frozen", 0.5),
        ],
    )
    scored_df = normal.score_outliers(
        history_df.union(unseen_df), normal.fit(history_df)
    )
    assert all(
        0 <= score <= 1 for (score,) in collect_rows(scored_df.select("outlier_score"))
    )
    outliers_df = scored_df.where("is_outlier").where(
        "device_id IN ('new', 'single') OR device_id = 'frozen' AND temp_c > 0.1"
    )
    assert_same_rows(
        outliers_df.select("device_id", "temp_c"), [("new", 1e300), ("frozen", 0.5)]
    )


def test_evaluation_metrics(spark):
    schema = {"score": "double", "is_fault": "boolean"}
    metrics = evaluate_scores(
        frame(
            spark,
            schema,
            [(0.9, True), (0.6, False), (0.4, True), (0.1, False), (0.7, None)],
        ),
        "score",
    )
    assert (metrics.verdicts, metrics.roc_area, metrics.f1) == (
        4,
        pytest.approx(0.75),
        0.5,
    )
    assert (
        evaluate_scores(frame(spark, schema, [(0.1, False)]), "score").roc_area is None
    )


def test_forecast_outperforms_device_median_baseline(spark, medium_folder):
    medians = compute_training_medians(medium_folder, "temp_c")
    forecast_pdf = (
        learning.temperature_forecast(spark, medium_folder).toArrow().to_pandas()
    )
    assert (
        len(forecast_pdf) == 24 * len(medians)
        and np.isfinite(forecast_pdf.forecast_temp_c).all()
    )

    holdout_pdf = table(medium_folder, "silver_history").query(
        "event_time >= @CUT and device_id in @medians.index"
    )
    actual_temps = (
        holdout_pdf.groupby(["device_id", holdout_pdf.event_time.dt.floor("h")])
        .temp_c.median()
        .dropna()
    )
    forecast_pdf = forecast_pdf.dropna()
    assert_same_rows(
        forecast_pdf[["device_id", "hour_start", "actual_temp_c"]].itertuples(
            index=False
        ),
        actual_temps.reset_index().itertuples(index=False),
    )
    median_abs_error = (
        (forecast_pdf.forecast_temp_c - forecast_pdf.actual_temp_c).abs().median()
    )
    assert (
        median_abs_error
        <= 0.8
        * (forecast_pdf.device_id.map(medians) - forecast_pdf.actual_temp_c)
        .abs()
        .median()
    )


def test_forecast_is_finite_for_edge_case_devices(spark, odd_folder):
    forecasts = collect_rows(
        learning.temperature_forecast(spark, odd_folder).select(
            "device_id", "forecast_temp_c"
        )
    )
    assert len(forecasts) == 24 * len(compute_training_medians(odd_folder, "temp_c"))
    assert all(math.isfinite(value) for _, value in forecasts)


def test_imputation_outperforms_device_median_baseline(spark, medium_folder):
    imputed_pdf = (
        learning.humidity_imputation(spark, medium_folder).toArrow().to_pandas()
    )
    assert (
        len(imputed_pdf)
        == (table(medium_folder, "silver_history").event_time >= CUT).sum()
    )
    assert np.isfinite(imputed_pdf.humidity_estimate).all()
    assert imputed_pdf.humidity_filled.equals(
        imputed_pdf.humidity_pc.fillna(imputed_pdf.humidity_estimate)
    )
    imputed_pdf["usual"] = imputed_pdf.device_id.map(
        compute_training_medians(medium_folder, "humidity_pc")
    )
    imputed_pdf = imputed_pdf.dropna(subset=["humidity_pc", "usual"])
    median_abs_error = (
        (imputed_pdf.humidity_estimate - imputed_pdf.humidity_pc).abs().median()
    )
    assert (
        median_abs_error
        <= 0.6 * (imputed_pdf.usual - imputed_pdf.humidity_pc).abs().median()
    )


def test_imputation_ignores_observed_humidity_and_needs_only_one_training_value(spark):
    holdout_df = readings(
        spark,
        [
            (at_minute(90), "a", 20.0, 10.0),
            (at_minute(90), "a", 20.0, 99.0),
            (at_minute(90), "new"),
        ],
    )
    single_reading_df = readings(spark, [(at_minute(0), "b", None, 55.0)])
    assert_same_rows(
        imputation.impute_humidity(single_reading_df, holdout_df).select(
            "humidity_estimate"
        ),
        [(55.0,)] * 3,
    )
    no_humidity_df = readings(spark, make_series("a", [20.0, 21.0]))
    assert_same_rows(
        imputation.impute_humidity(no_humidity_df, holdout_df).select(
            "humidity_estimate"
        ),
        [(None,)] * 3,
    )


def test_clusters_are_compact_and_converged(spark, medium_folder):
    clusters_pdf = (
        learning.device_profile_clusters(spark, medium_folder).toArrow().to_pandas()
    )
    medians = (
        table(medium_folder, "silver_history")
        .groupby("device_id")[list(METRIC_NAMES)]
        .median()
        .dropna()
    )
    assert_same_rows(
        clusters_pdf.drop(columns="cluster_id").itertuples(index=False),
        medians.itertuples(),
    )

    features = clusters_pdf[list(profiles.PROFILE_COLUMNS.values())]
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(clusters_pdf.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters_pdf.cluster_id).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(clusters_pdf)), clusters_pdf.cluster_id].sum()
        <= 0.5 * (features.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize(
    "levels", [[1.0], [1.0, 1.0, 2.0, 9.0], [1.0] * 30 + [2.0, 3.0, 4.0]]
)
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, levels):
    readings_df = readings(
        spark,
        [
            (at_minute(0), f"dev-{i}", level, 50.0, 1.0)
            for i, level in enumerate(levels)
        ],
    )
    assignments = set(
        collect_rows(
            profiles.cluster_profiles(
                profiles.build_device_profiles(readings_df)
            ).select("median_t", "cluster_id")
        )
    )
    assert sorted(cluster_id for _, cluster_id in assignments) == list(
        range(len(set(levels)))
    )
