"""Parse raw strings into typed readings. Every step is a projection or a filter, so there are no shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.parsing import (
    is_blank,
    parse_number,
    parse_time,
    parse_zoned_time,
)
from gaugelake.functions.times import calendar_fields
from gaugelake.operators.reshape import with_columns_evaluated_once
from gaugelake.schemas import METRIC_NAMES, SILVER_COLUMNS


def parse_event_time(raw: DataFrame) -> DataFrame:
    """Parse ``event_time`` as a timestamp. Values that are invalid or not in the exact format become null."""
    return with_columns_evaluated_once(raw, event_time=parse_time(F.col("event_time")))


def cast_metrics(raw: DataFrame) -> DataFrame:
    """Cast the metrics to numbers. Anything but a finite decimal becomes null; ranges are not validated."""
    return raw.withColumns({name: parse_number(F.col(name)) for name in METRIC_NAMES})


def has_required_keys() -> Column:
    """Return a predicate for rows with a non-null parsed ``event_time`` and a non-blank ``device_id``."""
    return F.col("event_time").isNotNull() & ~is_blank(F.col("device_id"))


def drop_missing_keys(typed: DataFrame) -> DataFrame:
    """Drop rows missing an event time or device ID. Rows with missing metrics are kept."""
    return typed.filter(has_required_keys())


def with_calendar_columns(readings: DataFrame) -> DataFrame:
    """Set ``year``, ``month``, ``day`` and ``hour`` from the event time, replacing any batch ``hour``."""
    return readings.withColumns(calendar_fields("event_time"))


def clean(raw: DataFrame) -> DataFrame:
    """Return the valid rows with parsed types. Other columns, such as the batch hour, pass through; duplicates are kept."""
    return (
        raw.transform(parse_event_time)
        .transform(drop_missing_keys)
        .transform(cast_metrics)
    )


def to_silver(raw: DataFrame) -> DataFrame:
    """Clean the raw rows and project them to the silver schema."""
    return with_calendar_columns(clean(raw)).select(*SILVER_COLUMNS)


def rejected(raw: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`clean` drops, with the first matching rejection ``reason``."""
    reason = (
        F.when(is_blank(F.col("event_time")), "missing_time")
        .when(parse_time(F.col("event_time")).isNull(), "bad_time")
        .when(is_blank(F.col("device_id")), "missing_device")
    )
    return with_columns_evaluated_once(raw, reason=reason).filter(
        F.col("reason").isNotNull()
    )


def recover_zoned_readings(raw: DataFrame) -> DataFrame:
    """Return silver rows, with ``raw_time``, for readings rejected only for having a time zone or fractional seconds."""
    raw_time = F.col("raw_time")
    unparsed_df = raw.withColumnRenamed("event_time", "raw_time").filter(
        parse_time(raw_time).isNull()
    )
    recovered_df = drop_missing_keys(
        with_columns_evaluated_once(unparsed_df, event_time=parse_zoned_time(raw_time))
    )
    return with_calendar_columns(cast_metrics(recovered_df)).select(
        "raw_time", *SILVER_COLUMNS
    )


def preview(readings: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the event time and device ID of the earliest ``num_rows`` readings, for logging."""
    return (
        readings.select("event_time", "device_id")
        .orderBy("event_time", "device_id")
        .limit(num_rows)
    )
