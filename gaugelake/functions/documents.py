"""Parsing of summary documents: JSON arrays of hourly counts that are often malformed.

Spark's JSON parser accepts duplicate keys under any session config, but returns the same text for ``7``
and ``"7"``. To distinguish them, every string in a document, including field names, is first prefixed with
a marker. Values are then handled as text, with the first character identifying the JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugelake.functions.parsing import NUMBER_PATTERN, parse_number
from gaugelake.schemas import CALENDAR_COLUMNS

_STRING, _MARK = r'"((?:[^"\\]++|\\.)*+)"', "s"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_FIELDS_SCHEMA = ", ".join(
    f"{_MARK}{name} string" for name in (*CALENDAR_COLUMNS, "anomaly_count")
)
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
# Cannot collide with a document's own strings, which all start with the marker.
_END_SENTINEL = "end"


def is_blank_document(body: Column) -> Column:
    return body.rlike(rf"\A{_WHITESPACE_PATTERN}\z")


def parse_items(body: Column) -> Column:
    """Parse a JSON array into its items as text, treating any other JSON value as a single item.

    Returns null unless the body is exactly one JSON value. Spark's parser stops after the first value
    and would accept ``[1] junk``, so a sentinel item is appended to verify that the whole body was parsed.
    """
    is_array = body.rlike(rf"\A{_WHITESPACE_PATTERN}\[")
    marked_body = F.regexp_replace(body, _STRING, f'"{_MARK}$1"')
    with_sentinel = (
        F.when(
            body.rlike(
                rf"\A{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}\]{_WHITESPACE_PATTERN}\z"
            ),
            f'["{_END_SENTINEL}"]',
        )
        .when(
            is_array,
            F.regexp_replace(
                marked_body, rf"\]{_WHITESPACE_PATTERN}\z", f',"{_END_SENTINEL}"]'
            ),
        )
        .otherwise(F.concat(F.lit("["), marked_body, F.lit(f',"{_END_SENTINEL}"]')))
    )

    def strip_sentinel(items: Column) -> Column:
        is_complete = (F.try_element_at(items, F.lit(-1)) == _END_SENTINEL) & (
            is_array | (F.size(items) == 2)
        )
        return F.when(is_complete, F.slice(items, 1, F.size(items) - 1))

    # Bind the result to a lambda variable so Spark does not re-parse the JSON for each reference.
    return F.transform(
        F.array(F.from_json(with_sentinel, "array<string>", _STRICT_JSON_OPTIONS)),
        strip_sentinel,
    )[0]


def is_invalid(body: Column, items: Column) -> Column:
    """Return true if the body is not blank but failed to parse."""
    return items.isNull() & ~is_blank_document(body)


def elements(body: Column, items: Column) -> Column:
    """Return an array's items, a top-level object as a single item, or an empty array for anything else."""
    return F.coalesce(
        F.when(body.rlike(rf"\A{_WHITESPACE_PATTERN}[\[{{]"), items),
        F.array().cast("array<string>"),
    )


def is_object(element: Column) -> Column:
    return F.coalesce(element.startswith("{"), F.lit(False))


def fields_of(element: Column) -> Column:
    """Parse an object into the struct read by the accessors below. Duplicate keys use the last value; non-objects yield null."""
    return F.from_json(F.when(is_object(element), element), _FIELDS_SCHEMA)


def integer_field(fields: Column, name: str) -> Column:
    """Return the field if it is a JSON integer that fits in an int, else null. ``"7"`` and ``7.0`` are rejected."""
    text = fields[_MARK + name]
    return F.when(text.rlike(r"\A-?\d+\z"), text.try_cast("int"))


def anomaly_count(fields: Column) -> Column:
    """Return the anomaly count from a number or numeric string, truncated toward zero, or 0 for anything else."""
    value = fields[f"{_MARK}anomaly_count"]
    text = F.when(value.startswith(_MARK), F.substr(value, F.lit(2))).otherwise(value)
    integer_value = F.when(text.rlike(r"\A-?\d+\z"), text.try_cast("bigint"))
    return F.coalesce(integer_value, parse_number(text).try_cast("bigint"), F.lit(0))


def sum_anomaly_counts(items: Column) -> Column:
    """Sum the anomaly counts of all items, including negative counts."""
    parsed = F.transform(items, fields_of)
    return F.aggregate(
        parsed,
        F.lit(0).cast("bigint"),
        lambda acc, fields: F.try_add(acc, anomaly_count(fields)),
    )


def has_bad_count(element: Column) -> Column:
    """Return true if an object has a count that is neither a number nor a numeric string, including an explicit null."""
    field_name = f"{_MARK}anomaly_count"
    # The parser renders numbers outside the double range as Infinity.
    is_numeric = fields_of(element)[field_name].rlike(
        rf"\A(?:{_MARK}?{NUMBER_PATTERN}|-?Infinity)\z"
    )
    return F.when(is_numeric, False).otherwise(
        F.array_contains(F.json_object_keys(element), field_name)
    )
