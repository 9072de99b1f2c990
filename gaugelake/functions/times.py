"""UTC date and time arithmetic on epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``seconds`` that contains ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def slot_start(timestamp: Column | str, seconds: int) -> Column:
    """Floor ``timestamp`` to a multiple of ``seconds``."""
    return F.timestamp_seconds(time_bucket(timestamp, seconds) * seconds)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add ``seconds`` to ``timestamp``, preserving its fractional seconds."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * 1_000_000
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(time_bucket(timestamp, HOUR), F.lit(24)).cast("int")


def format_utc_date(timestamp: Column | str) -> Column:
    """Format the UTC date as ``yyyy-MM-dd``."""
    return utc_date(timestamp).cast("string")


def format_utc_hour(timestamp: Column | str) -> Column:
    """Format the UTC hour as two digits, so the strings sort chronologically."""
    return F.lpad(utc_hour(timestamp).cast("string"), 2, "0")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format the timestamp in UTC as ``yyyy-MM-dd'T'HH:mm:ss``."""
    minute = F.pmod(time_bucket(timestamp, MINUTE), F.lit(60))
    second = F.pmod(F.unix_seconds(timestamp), F.lit(60))
    return F.format_string(
        "%sT%s:%02d:%02d",
        format_utc_date(timestamp),
        format_utc_hour(timestamp),
        minute,
        second,
    )


def calendar_fields(timestamp: Column | str) -> dict[str, Column]:
    """Return the UTC year, month, day and hour of ``timestamp``."""
    date = utc_date(timestamp)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": utc_hour(timestamp),
    }


def calendar_timestamp() -> Column:
    """Build a UTC timestamp from the ``year``, ``month``, ``day`` and ``hour`` columns, or null if they are invalid."""
    hour_start = F.try_make_timestamp(
        *map(F.col, ("year", "month", "day", "hour")), F.lit(0), F.lit(0), F.lit("UTC")
    )
    return F.when(F.col("year").between(1, 9999), hour_start)


def batch_timestamp() -> Column:
    """Build a UTC timestamp from the ``dt`` and ``hour`` string columns."""
    epoch_days = F.unix_date(F.col("dt").cast("date")).cast("long")
    return F.timestamp_seconds(epoch_days * DAY + F.col("hour").cast("int") * HOUR)
