"""Strict parsers for raw device text. Malformed values become null.

Spark's casts are lenient (they accept ``1.5d``, ``NaN`` or a date without a time), so a regex
validates the format first and the cast only checks calendar validity and converts the type.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for an ISO timestamp with second precision, its optional suffixes, and a decimal number.
TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
FRACTION_PATTERN = r"\.\d{1,6}"
ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
NUMBER_PATTERN = r" *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *"

# One CSV field and its trailing comma: either quoted (inner quotes doubled) or unquoted.
CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
# One record of well-formed CSV: anything up to a line break outside quotes.
CSV_RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+"?)++'


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_blank(text: Column) -> Column:
    """Return true for null or the empty string. Whitespace-only strings are not blank."""
    return text.isNull() | (text == "")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null, since a single one would corrupt all of a device's statistics."""
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, allowing a sign, an exponent and surrounding spaces."""
    number = F.when(_full_match(text, NUMBER_PATTERN), text).try_cast("double")
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def parse_time(text: Column) -> Column:
    """Parse a valid UTC timestamp in the exact format ``yyyy-MM-dd'T'HH:mm:ss``."""
    timestamp_ntz = F.when(_full_match(text, TIMESTAMP_PATTERN), text).try_cast(
        "timestamp_ntz"
    )
    return F.timestamp_seconds(
        (timestamp_ntz - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast("long")
    )


def parse_zoned_time(text: Column) -> Column:
    """Parse like :func:`parse_time`, with optional fractional seconds and zone offset. Defaults to UTC."""
    zoned_text = F.when(
        _full_match(text, f"{TIMESTAMP_PATTERN}(?:{FRACTION_PATTERN})?{ZONE_PATTERN}"),
        text,
    )
    return zoned_text.when(
        _full_match(text, f"{TIMESTAMP_PATTERN}(?:{FRACTION_PATTERN})?"),
        F.concat(text, F.lit("Z")),
    ).try_cast("timestamp")


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF and drop empty lines."""
    return F.array_remove(F.split(text, r"\r?\n|\r\z"), "")


def split_file_lines(body: Column) -> Column:
    """Strip any leading byte-order mark from a file's content and apply :func:`split_lines`."""
    return split_lines(
        F.when(body.startswith("\ufeff"), F.substr(body, F.lit(2))).otherwise(body)
    )


def split_csv_records(text: Column) -> Column:
    """Split well-formed CSV with LF line endings into records. Quoted fields may span lines."""
    return F.regexp_extract_all(text, F.lit(CSV_RECORD_PATTERN), 0)


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Most lines have no quotes and use a plain split."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def csv_value(field: Column) -> Column:
    """Unquote a CSV field, returning null if it is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.nullif(F.when(is_quoted, unquoted).otherwise(field), F.lit(""))
