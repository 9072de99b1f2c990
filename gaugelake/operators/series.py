"""Order-dependent time series operations that avoid loading a key's whole series into one task.

The input is first reduced to one point per timestamp or time bucket. Points are then sorted within a
UTC day, which has at most 86,400 whole-second timestamps regardless of input volume, and only a
few rows per day or bucket are sorted across the full history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugelake.functions.times import DAY, add_seconds, time_bucket


def cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    """Return an expanding window frame that ends at the current row (offset 0) or the previous row (-1)."""
    return window.rowsBetween(Window.unboundedPreceding, offset)


def previous_value(column: str, window: WindowSpec) -> Column:
    """Return the previous non-null value in the window."""
    return F.expr(f"lag({column}) IGNORE NULLS").over(window)


def next_value(column: str, window: WindowSpec) -> Column:
    """Return the next non-null value in the window."""
    return F.expr(f"lead({column}) IGNORE NULLS").over(window)


def bucket_by_day_with_overlap(
    points_df: DataFrame, time_col: str, before: int = 0, after: int = 0
) -> DataFrame:
    """Assign each point a ``day`` bucket and replicate it into neighbouring days whose windows overlap it.

    ``before`` and ``after`` are the lookback and lookahead in seconds. ``own`` is false for the
    replicated rows, which only provide context for window functions and should be dropped afterwards.
    """
    days = F.sequence(
        time_bucket(add_seconds(time_col, -after), DAY),
        time_bucket(add_seconds(time_col, before), DAY),
    )
    return points_df.withColumn("day", F.explode(days)).withColumn(
        "own", F.col("day") == time_bucket(time_col, DAY)
    )


def runs(points_df: DataFrame, keys: Sequence[str], min_length: int = 1) -> DataFrame:
    """Find maximal runs of consecutive points with the same non-null ``value`` per key (gaps and islands).

    ``points_df`` has one row per key and ``event_time``. The result has the keys, ``value``, ``run_start``,
    ``run_end``, the point count ``instants`` and ``next_start``, the time of the first point after the run.
    """
    # Only a day's first and last segments can continue across midnight; the rest stay partitioned by day.
    inner_day = F.when(
        ~F.col("opens_day") & F.col("next_time").isNotNull(), F.col("day")
    )
    segments_df = _daily_run_segments(points_df, keys, min_length).withColumn(
        "inner_day", inner_day
    )
    segments_df = segments_df.filter(
        F.col("inner_day").isNull() | (F.col("instants") >= min_length)
    )

    segment_window = Window.partitionBy(*keys, "inner_day").orderBy("run_start")
    boundary_columns = {
        "is_new": ~(
            F.col("opens_day") & _value_equals(F.lag("value").over(segment_window))
        ),
        "next_time": F.coalesce("next_time", F.lead("run_start").over(segment_window)),
    }
    return (
        segments_df.withColumns(boundary_columns)
        .withColumn("run", F.count_if("is_new").over(segment_window))
        .groupBy(*keys, "inner_day", "run", "value")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("event_time").alias("run_end"),
            F.sum("instants").alias("instants"),
            F.max_by("next_time", "event_time").alias("next_start"),
        )
        .filter(F.col("value").isNotNull() & (F.col("instants") >= min_length))
        .drop("inner_day", "run")
    )


def _value_equals(other: Column) -> Column:
    return F.coalesce(F.col("value") == other, F.lit(False))


def _daily_run_segments(
    points_df: DataFrame, keys: Sequence[str], min_length: int
) -> DataFrame:
    """Return the last point of each run within a day, with the run's start time, length and ``opens_day`` flag."""
    day_window = Window.partitionBy(*keys, "day").orderBy("event_time")
    annotated_df = points_df.withColumn(
        "day", time_bucket("event_time", DAY)
    ).withColumns(
        {
            "position": F.row_number().over(day_window),
            "next_time": F.lead("event_time").over(day_window),
            "starts": ~_value_equals(F.lag("value").over(day_window)),
            "ends": ~_value_equals(F.lead("value").over(day_window)),
        }
    )
    # Only run endpoints are needed. Keep a single-point run only if it meets min_length or is at a day boundary.
    is_run_start = F.col("starts")
    is_run_end = F.col("ends")
    is_day_boundary = (F.col("position") == 1) | F.col("next_time").isNull()
    endpoints_df = annotated_df.filter(
        (is_run_start != is_run_end)
        | (is_run_start & (is_day_boundary | F.lit(min_length <= 1)))
    )

    first_position = F.max(F.when(is_run_start, F.col("position"))).over(
        cumulative_window(day_window, 0)
    )
    run_columns = {
        "run_start": F.max(F.when(is_run_start, F.col("event_time"))).over(
            cumulative_window(day_window, 0)
        ),
        "instants": (F.col("position") - first_position + 1).cast("long"),
        "opens_day": first_position == 1,
    }
    return endpoints_df.withColumns(run_columns).filter(is_run_end)


def sessionize(
    buckets_df: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add ``session_start``, where a session is a sequence of events at most ``gap_seconds`` apart.

    ``buckets_df`` has one row per key and time bucket of ``gap_seconds``, with its ``first_time`` and
    ``last_time``. Events in the same bucket always share a session, so only the buckets need sorting.
    """
    window = Window.partitionBy(*keys).orderBy("first_time")
    continues_session = F.col("first_time") <= add_seconds(
        F.lag("last_time").over(window), gap_seconds
    )
    with_starts_df = buckets_df.withColumn(
        "session_start",
        F.when(~F.coalesce(continues_session, F.lit(False)), F.col("first_time")),
    )
    return with_starts_df.withColumn(
        "session_start", F.max("session_start").over(window)
    )
