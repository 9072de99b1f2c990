"""Sensor telemetry on Spark: ingestion, cleaning, anomaly scoring, aggregation and alerting."""

from gaugelake.session import build_session
from gaugelake.sources.lake import Lake

__all__ = ["Lake", "build_session"]
