"""Summaries and dashboard datasets. ``flagged_df`` is always the output of :func:`scoring.flag_anomalies`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.moments import deviation, moments
from gaugelake.functions.times import (
    DAY,
    HOUR,
    calendar_timestamp,
    format_utc_date,
    format_utc_hour,
    slot_start,
    utc_date,
)
from gaugelake.operators.reshape import nullify_non_finite_metrics, melt, per_metric
from gaugelake.operators.scoring import exceeds_threshold
from gaugelake.runtime import checkpoint
from gaugelake.schemas import CALENDAR_COLUMNS, METRIC_NAMES, METRICS


def build_hourly_summary(anomalies_df: DataFrame) -> DataFrame:
    """Count anomalous readings per event hour, omitting hours with none."""
    return anomalies_df.groupBy(*CALENDAR_COLUMNS).agg(
        F.count("*").alias("anomaly_count")
    )


def format_summary_rows(summary_df: DataFrame) -> DataFrame:
    """Format the hourly summary for the summary table, with zero-padded date and hour strings and an ``event_hour`` struct."""
    date = format_utc_date(calendar_timestamp())
    hour = format_utc_hour(calendar_timestamp())
    string_columns = {"proc_date": date, "proc_hour": hour, "dt": date, "hour": hour}
    aliased_columns = (column.alias(name) for name, column in string_columns.items())
    return summary_df.select(
        "anomaly_count",
        *aliased_columns,
        F.struct(*CALENDAR_COLUMNS).alias("event_hour"),
    )


def summary_document(summary_df: DataFrame) -> DataFrame:
    """Serialize the hourly summary as one time-ordered JSON array with at most one element per hour, or ``[]`` if empty."""
    hours = F.sort_array(F.collect_list(F.struct(*CALENDAR_COLUMNS, "anomaly_count")))
    return summary_df.agg(F.to_json(hours).alias("value"))


def get_latest_summaries(summary_table: DataFrame, count: int = 5) -> DataFrame:
    """Return the latest ``count`` hours from the summary table."""
    sorted_df = summary_table.orderBy(F.desc("proc_date"), F.desc("proc_hour"))
    return sorted_df.select("proc_date", "proc_hour", "anomaly_count").limit(count)


def _count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("reading_count"),
        F.count_if("is_anomaly").alias("anomaly_count"),
    ]


def anomalies_over_time(flagged_df: DataFrame) -> DataFrame:
    """Count readings and anomalies per UTC hour and per UTC day. Daily counts are rolled up from the hourly counts."""
    return _add_daily_rollup(
        flagged_df.groupBy(slot_start("event_time", HOUR).alias("hour_start")).agg(
            *_count_aggregates()
        )
    )


def _add_daily_rollup(hourly_df: DataFrame) -> DataFrame:
    periods = F.array(
        F.struct(
            F.lit("hour").alias("grain"), F.col("hour_start").alias("period_start")
        ),
        F.struct(
            F.lit("day").alias("grain"),
            slot_start("hour_start", DAY).alias("period_start"),
        ),
    )
    return (
        hourly_df.select(F.inline(periods), "reading_count", "anomaly_count")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.sum("anomaly_count").alias("anomaly_count"),
        )
    )


def anomalies_by_device(anomalies_df: DataFrame) -> DataFrame:
    """Count anomalous readings per device, omitting devices with none."""
    return anomalies_df.groupBy("device_id").agg(F.count("*").alias("anomaly_count"))


def metric_means_by_location(readings: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return the reading count and the mean of each metric per location. Null locations form their own group."""
    means = (F.avg(name).alias(f"avg_{name}") for name in METRIC_NAMES)
    return (
        nullify_non_finite_metrics(readings)
        .groupBy("location", *extra_keys)
        .agg(F.count("*").alias("reading_count"), *means)
    )


def _summary_stats_struct(value: Column) -> Column:
    stats = moments(value)
    return F.struct(
        stats["n"].alias("value_count"),
        stats["mean"].alias("mean_value"),
        deviation(stats).alias("std_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def summary_statistics(readings: DataFrame) -> DataFrame:
    """Return the count, mean, sample standard deviation, min and max of each metric's finite values."""
    wide_df = nullify_non_finite_metrics(readings).agg(
        *per_metric(_summary_stats_struct)
    )
    return melt(wide_df, [], lambda metric: {"stats": F.col(metric.name)}).select(
        "metric", "stats.*"
    )


def build_dashboard_datasets(flagged_df: DataFrame) -> dict[str, DataFrame]:
    """Compute the four reports above in a single grouping sets aggregation, keyed by function name."""
    keys = ("hour_start", "device_id", "location")
    level = F.coalesce(
        *(F.when(F.grouping(key) == 0, key) for key in keys), F.lit("all")
    ).alias("level")
    readings = nullify_non_finite_metrics(flagged_df).withColumn(
        "hour_start", slot_start("event_time", HOUR)
    )
    aggregated_df = checkpoint(
        readings.groupingSets([*([key] for key in keys), []], *keys).agg(
            level, *_count_aggregates(), *per_metric(_summary_stats_struct)
        )
    )
    hourly_df, device_df, location_df, overall_df = (
        aggregated_df.filter(F.col("level") == name) for name in (*keys, "all")
    )
    means = (F.col(name)["mean_value"].alias(f"avg_{name}") for name in METRIC_NAMES)
    stats_df = melt(
        overall_df.agg(*per_metric(F.first)),
        [],
        lambda metric: {"stats": F.col(metric.name)},
    )
    return {
        "anomalies_over_time": _add_daily_rollup(hourly_df),
        "anomalies_by_device": device_df.filter(F.col("anomaly_count") > 0).select(
            "device_id", "anomaly_count"
        ),
        "metric_means_by_location": location_df.select(
            "location", "reading_count", *means
        ),
        "summary_statistics": stats_df.select("metric", "stats.*").fillna(
            0, ["value_count"]
        ),
    }


def build_device_hourly_rollup(readings: DataFrame) -> DataFrame:
    """Downsample readings to statistics per device, hour and metric, preserving spikes for long-range charts."""

    def build_rollup_stats(value: Column) -> Column:
        timestamped_value = F.when(
            value.isNotNull(), F.struct("event_time", value.alias("value"))
        )
        return (
            _summary_stats_struct(value)
            .withField("first_value", F.min(timestamped_value)["value"])
            .withField("last_value", F.max(timestamped_value)["value"])
        )

    keys = ["device_id", "hour_start"]
    hourly_df = nullify_non_finite_metrics(readings).withColumn(
        "hour_start", slot_start("event_time", HOUR)
    )
    wide_df = hourly_df.groupBy(*keys).agg(*per_metric(build_rollup_stats))
    long_df = melt(wide_df, keys, lambda metric: {"stats": F.col(metric.name)})
    return long_df.select(*keys, "metric", "stats.*").filter(F.col("value_count") > 0)


def rank_top_devices_per_day(flagged_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` devices per day by anomaly count, breaking ties by the smaller device ID.

    Spark applies the ``row_number`` limit before the shuffle, so the task for a day only receives
    the top rows of each input partition rather than every device.
    """
    daily_df = flagged_df.groupBy(
        utc_date("event_time").alias("event_date"), "device_id"
    ).agg(*_count_aggregates())
    rank_window = Window.partitionBy("event_date").orderBy(
        F.desc("anomaly_count"), "device_id"
    )
    ranked_df = daily_df.filter(F.col("anomaly_count") > 0).withColumn(
        "place", F.row_number().over(rank_window)
    )
    return ranked_df.filter(F.col("place") <= count).select(
        "event_date",
        "place",
        "device_id",
        "anomaly_count",
        "reading_count",
        _anomaly_rate(),
    )


def build_anomaly_breakdown(flagged_df: DataFrame) -> DataFrame:
    """Return anomaly rates and per-metric anomaly counts by location and day, by location, by day, and in total."""
    exceeded_count = sum(exceeds_threshold(metric).cast("int") for metric in METRICS)
    causes = {
        f"{metric.label}_count": exceeds_threshold(metric) for metric in METRICS
    } | {"multi_count": exceeded_count > 1}
    location_day_df = flagged_df.groupBy(
        "location", utc_date("event_time").alias("event_date")
    ).agg(
        *_count_aggregates(),
        *(F.count_if(cause).alias(name) for name, cause in causes.items()),
    )
    # Pre-aggregate before the cube, which would otherwise expand every reading into four rows.
    level = F.get(
        F.lit(["location_day", "location", "day", "total"]), F.grouping_id().cast("int")
    )
    totals = (
        F.sum(name).alias(name) for name in ("reading_count", "anomaly_count", *causes)
    )
    return (
        location_day_df.cube("location", "event_date")
        .agg(level.alias("level"), *totals)
        .select(
            "level",
            "location",
            "event_date",
            "reading_count",
            "anomaly_count",
            _anomaly_rate(),
            *causes,
        )
    )


def _anomaly_rate() -> Column:
    return (F.col("anomaly_count") / F.col("reading_count")).alias("anomaly_rate")
