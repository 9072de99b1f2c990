"""Streaming anomaly detection jobs, each scoring readings against a different baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugelake.functions.times import utc_date
from gaugelake.operators.cleaning import clean, to_silver
from gaugelake.operators.detectors import score_by_batch
from gaugelake.operators.scoring import (
    DEFAULT_ZSCORE_THRESHOLD,
    anomalies,
    moments_to_baselines,
    is_anomalous,
)
from gaugelake.plans.baselines import merge_into_baselines
from gaugelake.plans.gold import update_gold
from gaugelake.plans.loading import append_readings
from gaugelake.runtime import checkpoint, measure
from gaugelake.schemas import BATCH_COLUMNS, READING_COLUMNS, SCORE_COLUMNS
from gaugelake.sources.lake import Lake
from gaugelake.sources.table import Table
from gaugelake.streaming.runner import start_stream


def live_anomalies(lake: Lake) -> Table:
    """Return the table of readings flagged on arrival against the stored baselines."""
    return lake.table(
        "live_anomalies",
        READING_COLUMNS | SCORE_COLUMNS | {"event_date": "date"},
        ["event_date"],
    )


def running_anomalies(lake: Lake) -> Table:
    """Return the table of readings flagged on arrival against their device's earlier batches."""
    return lake.table(
        "running_anomalies", READING_COLUMNS | BATCH_COLUMNS | SCORE_COLUMNS, ["dt"]
    )


def flag_against_stored(
    lake: Lake,
    raw: DataFrame,
    threshold: float = DEFAULT_ZSCORE_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Score readings against a snapshot of the baselines at startup and append anomalies to :func:`live_anomalies`."""
    table = live_anomalies(lake)
    baselines = measure(moments_to_baselines(lake.baselines.read()))

    def process_batch(batch: DataFrame, idempotency_key: str) -> None:
        if not table.has(idempotency_key):
            anomalies_df = anomalies(batch, baselines, threshold)
            table.append(
                anomalies_df.withColumn("event_date", utc_date("event_time")),
                [idempotency_key],
            )

    return start_stream(
        lake,
        "flag_against_stored",
        clean(raw).select(*READING_COLUMNS),
        process_batch,
        every,
    )


def flag_against_earlier(
    lake: Lake,
    raw: DataFrame,
    threshold: float = DEFAULT_ZSCORE_THRESHOLD,
    min_values: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Score readings against their device's earlier batch hours and append anomalies to :func:`running_anomalies`.

    Batch hours must arrive complete and in order. Baselines are stored as a table of moments with one row
    per device. Per-key streaming state would cause skew by routing all of a hot device's rows to one task.
    """
    table = running_anomalies(lake)
    baselines_table = lake.moments_table("running_baselines")

    def process_batch(batch: DataFrame, idempotency_key: str) -> None:
        # The baselines are committed last, so a replayed batch is scored against the same ones.
        if baselines_table.has(idempotency_key):
            return
        readings_df = checkpoint(batch)
        if not table.has(idempotency_key):
            scored_df = score_by_batch(
                readings_df,
                baselines_table.read(),
                own_batch=False,
                min_values=min_values,
            )
            table.append(scored_df.filter(is_anomalous(threshold)), [idempotency_key])
        merge_into_baselines(baselines_table, readings_df, [idempotency_key])

    return start_stream(lake, "flag_against_earlier", clean(raw), process_batch, every)


def keep_gold_current(
    lake: Lake,
    raw: DataFrame,
    threshold: float = DEFAULT_ZSCORE_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch to silver and update gold to match a full rescore of silver.

    See :func:`update_gold` for which data is rescanned.
    """

    def process_batch(batch: DataFrame, idempotency_key: str) -> None:
        append_readings(lake, batch, idempotency_key)
        update_gold(lake, threshold)

    return start_stream(lake, "keep_gold_current", to_silver(raw), process_batch, every)
