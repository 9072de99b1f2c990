"""The hourly pipeline: land, clean, score, summarise, fetch, validate and alert."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions.times import HOUR, batch_timestamp, slot_start
from gaugelake.operators.alerts import with_alert_status
from gaugelake.operators.reports import get_latest_summaries
from gaugelake.operators.scoring import DEFAULT_ZSCORE_THRESHOLD
from gaugelake.operators.summaries import compute_document_totals
from gaugelake.plans.gold import publish_summary, read_summary_document, update_gold
from gaugelake.plans.loading import land, run_silver
from gaugelake.schemas import VERDICT_COLUMNS
from gaugelake.sources.bronze import land_files
from gaugelake.sources.catalog import (
    DEFAULT_DATABASE,
    GOLD_SUMMARY,
    register_tables,
    table_name,
)
from gaugelake.sources.lake import BatchHour, Lake
from gaugelake.sources.storage import limit_listing_parallelism
from gaugelake.sources.table import Table

log = logging.getLogger(__name__)

T = TypeVar("T")


class RunProgress:
    """Track a run's completed stages with marker files in the lake, so that progress survives a restart."""

    def __init__(self, lake: Lake, run: str) -> None:
        self._storage = lake.silver.storage
        self._folder = f"{lake.root}/_runs/{run}"

    def is_finished(self, stage: str) -> bool:
        return self._storage.exists(f"{self._folder}/{stage}")

    def record(self, stage: str) -> None:
        self._storage.mark(f"{self._folder}/{stage}")


@dataclass(frozen=True)
class RunResult:
    """A run's verdict, the anomaly counts of its batch hours that have a summary, and the five latest summary rows."""

    run: str
    status: str
    anomalies: int
    fetched: dict[BatchHour, int]
    latest: list[Row]


def run_hourly(
    lake: Lake,
    raw: DataFrame,
    database: str = DEFAULT_DATABASE,
    threshold: float = DEFAULT_ZSCORE_THRESHOLD,
    progress_of: Callable[[Lake, str], RunProgress] = RunProgress,
) -> RunResult:
    """Run the pipeline for the batch hours in ``raw``, from raw text to a recorded verdict.

    A failed stage is retried once, and a second failure aborts the run. Calling this again resumes after
    the last completed stage, and changes nothing if all had completed. An hour redelivered with different
    rows replaces its previous rows. Every stage is idempotent, so it does not matter whether a failure
    occurred before or after the stage was marked complete.
    """
    hours = _with_retry("land", lambda: land(lake, raw))
    return _run_from_bronze(lake, hours, hours, database, threshold, progress_of)


def run_uploads(
    lake: Lake,
    files: DataFrame,
    database: str = DEFAULT_DATABASE,
    threshold: float = DEFAULT_ZSCORE_THRESHOLD,
) -> RunResult:
    """Run the same pipeline as :func:`run_hourly` on CSV files, given as ``dt``, ``hour``, ``name`` and ``body``.

    A file overwrites only an earlier file with the same name. Every bronze partition is then compared
    with silver, so late-arriving and modified files are picked up from any batch hour.
    """
    hours = _with_retry("land", lambda: land_files(lake, files))
    return _run_from_bronze(lake, hours, None, database, threshold, RunProgress)


def _run_from_bronze(
    lake: Lake,
    hours: Sequence[BatchHour],
    hours_to_compare: Sequence[BatchHour] | None,
    database: str,
    threshold: float,
    progress_of: Callable[[Lake, str], RunProgress],
) -> RunResult:
    """Run the stages after landing.

    Landing and loading track their own progress. The run name is derived from the silver version being scored.
    """
    _with_retry("silver", lambda: run_silver(lake, hours_to_compare))
    run = _build_run_name(hours, f"{lake.silver.version()} {threshold}")
    progress = progress_of(lake, run)
    progress.record("silver")
    stages = {
        "gold": lambda: update_gold(lake, threshold),
        "summary": lambda: publish_summary(lake),
    }
    for stage, action in stages.items():
        if progress.is_finished(stage):
            log.info("run %s: %s is already finished", run, stage)
            continue
        _with_retry(stage, action)
        progress.record(stage)

    # Always run these stages: they only read the data layers, and the session's catalog may be new.
    _with_retry("catalog", lambda: register_tables(lake, database, changes_only=True))
    hourly_counts = _with_retry("fetch", lambda: fetch_summaries(lake, hours))
    latest_rows = _with_retry(
        "validate", lambda: validate_summary(lake.spark, database)
    )
    verdict = _with_retry("alert", lambda: record_verdict(lake, run))
    return RunResult(run, verdict.status, verdict.anomalies, hourly_counts, latest_rows)


def fetch_summaries(lake: Lake, hours: Sequence[BatchHour]) -> dict[BatchHour, int]:
    """Return the anomaly count for each of ``hours`` that has a summary. A missing summary is logged, not an error."""
    rows = (
        lake.summary.read(hour.folder for hour in hours)
        .select("dt", "hour", "anomaly_count")
        .collect()
    )
    hourly_counts = {BatchHour(dt, hour): count for dt, hour, count in rows}
    if missing_hours := [str(hour) for hour in hours if hour not in hourly_counts]:
        log.info("no summary for %s", ", ".join(missing_hours))
    return hourly_counts


def validate_summary(
    spark: SparkSession, database: str = DEFAULT_DATABASE
) -> list[Row]:
    """Query the summary table by name for its five latest hours. A failing query raises; an empty table does not."""
    with limit_listing_parallelism(spark):
        latest_rows = get_latest_summaries(
            spark.table(table_name(database, GOLD_SUMMARY))
        ).collect()
    log.info("newest summaries: %s", [tuple(row) for row in latest_rows])
    return latest_rows


def run_verdicts(lake: Lake) -> Table:
    """Return the table holding each run's verdict."""
    return lake.table("run_verdicts", {"run": "string"} | VERDICT_COLUMNS)


def record_verdict(lake: Lake, run: str) -> Row:
    """Sum the anomalies in the summary document and store the verdict, once per run."""
    verdicts = run_verdicts(lake)
    if not verdicts.has(run):
        verdicts.append(
            with_alert_status(
                compute_document_totals(read_summary_document(lake))
            ).withColumn("run", F.lit(run)),
            [run],
        )
    verdict = verdicts.read().filter(F.col("run") == run).first()
    log.info("run %s: %s with %d anomalies", run, verdict.status, verdict.anomalies)
    return verdict


def count_rows_by_layer(lake: Lake) -> DataFrame:
    """Return the silver and gold row counts per event hour, along with the summary count, which should match gold."""
    hour = slot_start("event_time", HOUR)
    one = F.lit(1)
    zero = F.lit(0)
    combined_df = (
        lake.readings()
        .select(hour, one, zero, zero)
        .union(lake.gold.read().select(hour, zero, one, zero))
        .union(
            lake.summary.read().select(batch_timestamp(), zero, zero, "anomaly_count")
        )
    )
    count_cols = ("silver_rows", "gold_rows", "summary_count")
    return (
        combined_df.toDF("hour_start", *count_cols)
        .groupBy("hour_start")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def _build_run_name(hours: Sequence[BatchHour], state: str) -> str:
    digest = hashlib.sha256(" ".join([*map(str, hours), state]).encode()).hexdigest()[
        :12
    ]
    return f"{hours[-1] if hours else 'empty'}-{digest}"


def _with_retry(stage: str, action: Callable[[], T]) -> T:
    try:
        return action()
    except Exception:
        log.warning("stage %s failed and is tried once more", stage, exc_info=True)
        return action()
