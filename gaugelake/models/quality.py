"""Evaluate model scores against labels from technician reviews."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.operators.reshape import nullify_non_finite_metrics
from gaugelake.operators.skew import lookup_join
from gaugelake.runtime import measure
from gaugelake.schemas import METRIC_NAMES


@dataclass(frozen=True)
class ClassificationMetrics:
    """Label count, ROC AUC and F1 score for the fault class. A metric is None when it is undefined for the data."""

    verdicts: int
    roc_area: float | None
    f1: float | None


def evaluate_scores(labelled_df: DataFrame, score_col: str) -> ClassificationMetrics:
    """Evaluate ``score_col`` against the non-null ``is_fault`` labels. A score of 0.5 or more predicts a fault."""
    is_fault = F.col("is_fault")
    is_flagged = F.col(score_col) >= 0.5
    measured = measure(
        labelled_df.filter(is_fault.isNotNull()).select(score_col, is_fault),
        faults=F.count_if(is_fault),
        flagged=F.count_if(is_flagged),
        hits=F.count_if(is_fault & is_flagged),
    )
    positives, predicted_positives, true_positives = (
        measured.facts[name] for name in ("faults", "flagged", "hits")
    )
    roc_auc = None
    if 0 < positives < measured.rows:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=score_col, labelCol="label"
        )
        roc_auc = evaluator.evaluate(
            measured.frame.withColumn("label", is_fault.cast("double"))
        )
    return ClassificationMetrics(
        measured.rows,
        roc_auc,
        (
            2 * true_positives / (positives + predicted_positives)
            if positives + predicted_positives
            else None
        ),
    )


def match_reviews(
    scored_df: DataFrame, reviews: DataFrame, score_col: str
) -> DataFrame:
    """Join each review to the mean score of readings with the same device, time and metrics; drop unmatched reviews."""
    join_key = F.struct("device_id", "event_time", *METRIC_NAMES).alias("reading")
    labels_df = nullify_non_finite_metrics(reviews).select(join_key, "is_fault")
    reviewed_df = lookup_join(
        scored_df.select(join_key, score_col),
        labels_df.select("reading").distinct(),
        ["reading"],
        "semi",
    )
    return lookup_join(
        labels_df,
        reviewed_df.groupBy("reading").agg(F.avg(score_col).alias(score_col)),
        ["reading"],
        "inner",
    )
