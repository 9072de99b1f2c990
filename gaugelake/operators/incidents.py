"""Aggregate individual anomalous readings into actionable episodes and incidents."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.times import DAY, MINUTE, time_bucket, slot_start
from gaugelake.operators.components import connected_components
from gaugelake.operators.scoring import peak_score
from gaugelake.operators.series import (
    bucket_by_day_with_overlap,
    next_value,
    previous_value,
    sessionize,
)
from gaugelake.operators.skew import lookup_join
from gaugelake.runtime import checkpoint
from gaugelake.schemas import METRIC_NAMES


def _incident_aggregates() -> list[Column]:
    return [
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count("*").alias("anomaly_count"),
    ]


def group_anomaly_episodes(
    anomalies: DataFrame, gap_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Sessionize each device's anomalies into episodes, with at most ``gap_seconds`` between consecutive anomalies."""
    peak = F.max(peak_score()).alias("peak")
    buckets = anomalies.groupBy(
        "device_id", time_bucket("event_time", gap_seconds)
    ).agg(*_incident_aggregates(), peak)
    return (
        sessionize(buckets, ["device_id"], gap_seconds)
        .groupBy("device_id", F.col("session_start").alias("episode_start"))
        .agg(
            F.max("last_time").alias("episode_end"),
            F.sum("anomaly_count").alias("anomaly_count"),
            F.max("peak").alias("peak_score"),
        )
    )


def context(flagged: DataFrame, radius_seconds: int = 10 * MINUTE) -> DataFrame:
    """Return each anomalous timestamp with its device's nearest normal timestamps and mean normal values within ``radius_seconds``."""
    is_normal = ~F.col("is_anomaly")
    aggregates = {"normal_count": F.count_if(is_normal)}
    for name in METRIC_NAMES:
        aggregates[f"sum_{name}"] = F.sum(F.when(is_normal, F.col(name)))
        aggregates[f"count_{name}"] = F.count(F.when(is_normal, F.col(name)))
    per_timestamp = (
        flagged.groupBy("device_id", "event_time")
        .agg(
            F.bool_or("is_anomaly").alias("is_anomaly"),
            *(agg.alias(name) for name, agg in aggregates.items()),
        )
        .withColumn(
            "normal_time", F.when(F.col("normal_count") > 0, F.col("event_time"))
        )
    )

    # Spark recomputes a sliding frame for every row, and subtracting running sums risks catastrophic cancellation from a
    # large value outside the window. Split time into window-sized blocks and add one block's suffix to the next one's prefix.
    radius_micros = radius_seconds * 1_000_000

    def block_start(offset: int) -> Column:
        return F.expr(
            f"micros + {offset} - pmod(micros + {offset}, {2 * radius_micros + 1})"
        )

    def block_running_sums(order: Column) -> Column:
        block_window = Window.partitionBy("device_id", "day", "block").orderBy(order)
        return F.struct(
            "block",
            *(F.sum(name).over(block_window).alias(name) for name in aggregates),
        )

    def value_at_window_edge(name: str, order: Column) -> Column:
        range_window = (
            Window.partitionBy("device_id", "day")
            .orderBy(order)
            .rangeBetween(Window.unboundedPreceding, radius_micros)
        )
        return F.last(name).over(range_window)

    def window_sum(name: str) -> Column:
        suffix_sum = F.when(
            F.col("tail.block") == block_start(-radius_micros), F.col("tail")[name]
        )
        prefix_sum = F.when(
            F.col("head.block") > block_start(-radius_micros), F.col("head")[name]
        )
        return F.coalesce(suffix_sum, F.lit(0)) + F.coalesce(prefix_sum, F.lit(0))

    day_window = Window.partitionBy("device_id", "day").orderBy("micros")
    nearest_normal_cols = {
        "prev_normal_time": previous_value("normal_time", day_window),
        "next_normal_time": next_value("normal_time", day_window),
    }
    windowed = (
        bucket_by_day_with_overlap(
            per_timestamp, "event_time", radius_seconds, radius_seconds
        )
        .withColumn("micros", F.unix_micros("event_time"))
        .withColumn("block", block_start(0))
        .repartition("device_id", "day")
        .withColumns(
            {
                "head": block_running_sums(F.asc("micros")),
                "tail": block_running_sums(F.desc("micros")),
            }
        )
        .withColumns(
            {
                "head": value_at_window_edge("head", F.asc("micros")),
                "tail": value_at_window_edge("tail", F.desc("micros")),
            }
            | nearest_normal_cols
        )
        .withColumns({name: window_sum(name) for name in aggregates})
        .drop("head", "tail")
    )

    # Also keep each day's first and last normal timestamps as a fallback for days with no normal reading nearby.
    has_same_day_neighbors = reduce(
        and_,
        (
            time_bucket(name, DAY).eqNullSafe(F.col("day"))
            for name in nearest_normal_cols
        ),
    )
    filtered = checkpoint(
        windowed.filter(F.col("own") & (F.col("is_anomaly") | ~has_same_day_neighbors))
    )
    daily_bounds = filtered.groupBy("device_id", "day").agg(
        F.min("normal_time").alias("first"), F.max("normal_time").alias("last")
    )
    device_window = Window.partitionBy("device_id").orderBy("day")
    fallback_times = daily_bounds.select(
        "device_id",
        "day",
        previous_value("last", device_window).alias("earlier"),
        next_value("first", device_window).alias("later"),
    )
    return lookup_join(
        filtered.filter("is_anomaly"), fallback_times, ["device_id", "day"]
    ).select(
        "device_id",
        "event_time",
        F.coalesce("prev_normal_time", "earlier").alias("prev_normal_time"),
        F.coalesce("next_normal_time", "later").alias("next_normal_time"),
        "normal_count",
        *(
            F.try_divide(f"sum_{name}", f"count_{name}").alias(f"avg_{name}")
            for name in METRIC_NAMES
        ),
    )


def find_site_wide_incidents(
    flagged: DataFrame, bucket_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Find time buckets where at least two devices at a location, and more than half of those reporting, are anomalous."""
    device_counts = (
        flagged.filter(F.col("location").isNotNull())
        .groupBy(
            "location",
            slot_start("event_time", bucket_seconds).alias("slot_start"),
            "device_id",
        )
        .agg(F.count_if("is_anomaly").alias("anomalies"))
    )
    site_counts = device_counts.groupBy("location", "slot_start").agg(
        F.count("*").alias("reporting_devices"),
        F.count_if(F.col("anomalies") > 0).alias("anomalous_devices"),
        F.sum("anomalies").alias("anomaly_count"),
    )
    return site_counts.filter(
        "anomalous_devices >= 2 AND 2 * anomalous_devices > reporting_devices"
    )


def cluster_incidents(anomalies: DataFrame, gap_seconds: int = 5 * MINUTE) -> DataFrame:
    """Cluster anomalies into incidents, linking those that share a device or location within ``gap_seconds``.

    Edges between individual readings are never materialized. Anomalies are first sessionized by device
    and by location. Only device sessions that span multiple location sessions connect anything further,
    so connected components runs on a much smaller graph of location sessions.
    """
    bucket = time_bucket("event_time", gap_seconds).alias("slot")
    bucketed = checkpoint(
        anomalies.groupBy("device_id", "location", bucket).agg(*_incident_aggregates())
    )

    def sessionize_by(key: str, output_col: str) -> DataFrame:
        by_bucket = bucketed.dropna(subset=[key]).groupBy(key, "slot")
        time_ranges = by_bucket.agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
        return sessionize(time_ranges, [key], gap_seconds).select(
            key, "slot", F.struct("session_start", key).alias(output_col)
        )

    with_sessions = lookup_join(
        bucketed, sessionize_by("device_id", "episode"), ["device_id", "slot"]
    )
    with_sessions = checkpoint(
        lookup_join(
            with_sessions, sessionize_by("location", "site"), ["location", "slot"]
        )
    )
    episode_nodes = with_sessions.groupBy("episode").agg(
        F.min("site").alias("node"), F.count("*").alias("cells")
    )
    with_nodes = lookup_join(with_sessions, episode_nodes, ["episode"], weight="cells")
    with_components = lookup_join(
        with_nodes, connected_components(with_nodes, "site", "node"), ["node"]
    )

    component_id = F.coalesce("root", "node")
    first_anomaly = F.min(F.struct("first_time", "device_id"))
    incidents = with_components.groupBy(
        component_id.alias("incident"),
        F.when(component_id.isNull(), F.col("episode")).alias("unplaced"),
    ).agg(
        first_anomaly["first_time"].alias("incident_start"),
        first_anomaly["device_id"].alias("first_device"),
        F.max("last_time").alias("incident_end"),
        F.sum("anomaly_count").alias("anomaly_count"),
        F.count_distinct("device_id").alias("device_count"),
        F.count_distinct("location").alias("location_count"),
    )
    return incidents.drop("incident", "unplaced")
