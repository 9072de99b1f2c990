"""Data quality reports on raw readings and the effects of cleaning."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.parsing import is_blank, parse_number
from gaugelake.functions.times import (
    DAY,
    HOUR,
    batch_timestamp,
    calendar_fields,
    seconds_between,
    time_bucket,
)
from gaugelake.operators.cleaning import (
    cast_metrics,
    clean,
    has_required_keys,
    parse_event_time,
)
from gaugelake.operators.reshape import nullify_non_finite_metrics, melt
from gaugelake.operators.scoring import compute_device_baselines, is_anomalous, score
from gaugelake.operators.skew import sieve
from gaugelake.runtime import measure
from gaugelake.schemas import BATCH_COLUMNS, READING_KEY, METRIC_NAMES, READING_COLUMNS


def cleaning_count_aggregates(condition: Column | bool = True) -> list[Column]:
    """Build counts of the raw, cleaned and partitionable rows matching ``condition``. Requires a parsed ``event_time``."""
    condition = F.lit(condition)
    has_partition_values = reduce(
        and_, (field.isNotNull() for field in calendar_fields("event_time").values())
    )
    return [
        F.count_if(condition).alias("raw"),
        F.count_if(condition & has_required_keys()).alias("cleaned"),
        F.count_if(condition & has_required_keys() & has_partition_values).alias(
            "partitioned"
        ),
    ]


def count_rows_by_stage(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Count rows at each stage of loading ``raw`` on top of ``history``, to show where rows are dropped."""
    parsed = cast_metrics(parse_event_time(raw)).select(
        *READING_COLUMNS, F.lit(True).alias("is_raw")
    )
    combined = history.select(*READING_COLUMNS, F.lit(False).alias("is_raw")).union(
        parsed
    )
    in_silver = ~F.col("is_raw") | has_required_keys()
    scored = score(
        combined, compute_device_baselines(combined.filter(in_silver)), own_history=True
    )
    counts = scored.agg(
        *cleaning_count_aggregates(F.col("is_raw")),
        F.count_if(in_silver).alias("silver"),
        F.count_if(in_silver & is_anomalous()).alias("anomalies"),
    )
    return counts.unpivot([], counts.columns, "stage", "row_count")


def profile_data_quality(raw: DataFrame) -> DataFrame:
    """Count valid, missing and unparseable values, and report the min and max, per batch hour and metric."""

    def profile_metric(name: str) -> Column:
        parsed_value = F.col(f"{name}_number")
        is_missing = is_blank(F.col(name))
        return F.struct(
            F.count(parsed_value).alias("valid_count"),
            F.count_if(is_missing).alias("missing_count"),
            F.count_if(~is_missing & parsed_value.isNull()).alias("invalid_count"),
            F.min(parsed_value).alias("min_value"),
            F.max(parsed_value).alias("max_value"),
        ).alias(name)

    parsed = raw.withColumns(
        {f"{name}_number": parse_number(F.col(name)) for name in METRIC_NAMES}
    )
    wide_df = parsed.groupBy(*BATCH_COLUMNS).agg(*map(profile_metric, METRIC_NAMES))
    return melt(
        wide_df, BATCH_COLUMNS, lambda metric: {"profile": F.col(metric.name)}
    ).select(*BATCH_COLUMNS, "metric", "profile.*")


def summarize_arrival_delays(raw: DataFrame) -> DataFrame:
    """Count on-time, late and future-dated rows after cleaning, and their distinct event hours, per batch hour."""
    delay = F.col("delay")
    cleaned = clean(raw).select(
        *BATCH_COLUMNS,
        seconds_between("event_time", batch_timestamp()).alias("delay"),
        time_bucket("event_time", HOUR).alias("event_hour"),
    )
    return cleaned.groupBy(*BATCH_COLUMNS).agg(
        F.count_if(delay.between(0, HOUR)).alias("on_time_rows"),
        F.count_if(delay > HOUR).alias("late_rows"),
        F.count_if(delay < 0).alias("future_rows"),
        F.max(delay).alias("max_delay_s"),
        F.count_distinct("event_hour").alias("event_hours"),
    )


def detect_clock_faults(raw: DataFrame, max_delay_days: int = 30) -> DataFrame:
    """Find devices with event times after their batch hour, or too old to be plausible late-arriving data.

    Cleaning keeps these rows, so each faulty clock creates otherwise unused event-hour partitions in silver.
    """
    delay = F.col("delay")
    cleaned = clean(raw).select(
        "device_id", seconds_between("event_time", batch_timestamp()).alias("delay")
    )
    device_stats = cleaned.groupBy("device_id").agg(
        F.count("*").alias("reading_count"),
        F.count_if(delay < 0).alias("ahead_rows"),
        F.count_if(delay > max_delay_days * DAY).alias("reset_rows"),
        F.greatest(-F.min(delay), F.lit(0)).alias("max_ahead_s"),
    )
    return device_stats.filter("ahead_rows > 0 OR reset_rows > 0")


def reconcile_with_history(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Count cleaned rows per batch hour that are new, duplicate a stored reading, or conflict with stored readings.

    Both sides are deduplicated before joining, so each join key has at most one row per batch hour,
    regardless of how many rows share a device and timestamp.
    """
    key_cols = list(READING_KEY)
    values = F.struct(*METRIC_NAMES).alias("values")
    incoming = measure(clean(raw).groupBy(*key_cols, values, *BATCH_COLUMNS).count())

    # Most of the history predates the incoming data, so filter it out before the shuffle.
    event_hour = time_bucket("event_time", HOUR).alias("event_hour")
    incoming_hours = measure(incoming.frame.select(event_hour).distinct())
    existing = sieve(
        sieve(
            nullify_non_finite_metrics(history).select(*key_cols, values, event_hour),
            incoming_hours,
            ["event_hour"],
        ),
        incoming,
        key_cols,
    )

    existing_values = (
        existing.select(*key_cols, "values").distinct().withColumn("equal", F.lit(True))
    )
    existing_keys = (
        existing.select(*key_cols).distinct().withColumn("known", F.lit(True))
    )
    per_key = (
        incoming.frame.join(existing_values, [*key_cols, "values"], "left")
        .groupBy(*key_cols, *BATCH_COLUMNS)
        .agg(
            F.sum("count").alias("rows"),
            F.sum(F.when(F.col("equal"), F.col("count")).otherwise(0)).alias("resent"),
        )
        .join(existing_keys, key_cols, "left")
    )
    matched_rows = F.when(F.col("known"), F.col("rows")).otherwise(0)
    return per_key.groupBy(*BATCH_COLUMNS).agg(
        F.sum(F.col("rows") - matched_rows).alias("new_rows"),
        F.sum("resent").alias("resent_rows"),
        F.sum(matched_rows - F.col("resent")).alias("conflicting_rows"),
    )
