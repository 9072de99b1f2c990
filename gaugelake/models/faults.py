"""A fault classifier for sensor readings, trained on technician-reviewed labels."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.models import normal
from gaugelake.runtime import checkpoint
from gaugelake.schemas import METRICS

INTERCEPT = "intercept"


def _build_features() -> dict[str, Column]:
    """Build features for each metric's deviation from baseline, as a z-score and a ratio, plus the maximum of each.

    Drops can stay within a wide normal range but stand out as a ratio. Every feature is clipped, because a fault
    is no more certain at a z-score of 100 than at 10, and extreme values would dominate a linear model.
    """
    features, abs_scores, ratio_features = {}, [], []
    for metric in METRICS:
        score = F.col(metric.score)
        ratio = F.try_divide(metric.name, f"expected_{metric.name}")
        abs_scores.append(F.abs(score))
        log_ratio = F.when(ratio.isNull(), 0.0).otherwise(
            F.log(F.greatest(ratio, F.lit(0.01)))
        )
        ratio_features.append(_ramp(F.abs(log_ratio), 0.3, 1.0))
        features[f"{metric.label}_above"] = _ramp(score, 2, 6)
        features[f"{metric.label}_below"] = _ramp(-score, 2, 6)
        features[f"{metric.label}_ratio"] = ratio_features[-1]
    return features | {
        "worst_distance": _ramp(F.greatest(*abs_scores), 2, 6),
        "worst_ratio": F.greatest(*ratio_features),
    }


def _ramp(value: Column, start: float, end: float) -> Column:
    return F.least(F.greatest((value - start) / (end - start), F.lit(0.0)), F.lit(1.0))


@dataclass(frozen=True)
class FaultClassifier:
    """Per-device baselines and the weights of a logistic regression on deviations from them."""

    context: DataFrame
    weights: Mapping[str, float]

    @classmethod
    def train(cls, reviews: DataFrame, history: DataFrame) -> FaultClassifier:
        """Train on the reviews with a non-null ``is_fault`` label. ``history`` is used only to fit the baselines."""
        baselines = normal.fit(history)
        features = _build_features()
        labelled = normal.with_residuals(
            reviews.filter(F.col("is_fault").isNotNull()), baselines
        )
        label = F.col("is_fault").cast("long").alias("label")
        examples = labelled.select(F.array(*features.values()).alias("features"), label)
        # Add one all-zero example per class so the fit is well-defined even if the reviews lack either class.
        pseudo_examples = reviews.sparkSession.range(0, 2, 1, 1).select(
            F.lit([0.0] * len(features)), "id"
        )
        training = checkpoint(examples.union(pseudo_examples)).withColumn(
            "features", array_to_vector("features")
        )
        model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(training)
        return cls(
            baselines,
            dict(zip(features, map(float, model.coefficients)))
            | {INTERCEPT: float(model.intercept)},
        )

    def predict(self, readings: DataFrame) -> DataFrame:
        """Add ``fault_score`` (0 to 1) and ``predicted_fault`` (true if the score is at least 0.5) to the readings."""
        log_odds = self.weights[INTERCEPT] + sum(
            self.weights[name] * value for name, value in _build_features().items()
        )
        probability = (1 / (1 + F.exp(-log_odds))).alias("fault_score")
        scored = normal.with_residuals(readings, self.context).select(
            *readings.columns, probability
        )
        return scored.withColumn("predicted_fault", F.col("fault_score") >= 0.5)

    def save(self, path: str) -> None:
        """Save the classifier as two Parquet tables in a new directory."""
        weights = F.struct(
            *(F.lit(weight).alias(name) for name, weight in self.weights.items())
        )
        self.context.write.parquet(f"{path}/context")
        self.context.sparkSession.range(0, 1, 1, 1).select(
            F.inline(F.array(weights))
        ).write.parquet(f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FaultClassifier:
        return cls(
            spark.read.parquet(f"{path}/context"),
            spark.read.parquet(f"{path}/weights").first().asDict(),
        )
