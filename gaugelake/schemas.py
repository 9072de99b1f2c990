"""Schemas for every layer, as ordered mappings from column name to SQL type."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

Columns = Mapping[str, str]


class Metric(NamedTuple):
    """A sensor metric and the names of the columns derived from it."""

    name: str
    suffix: str
    label: str

    @property
    def mean(self) -> str:
        return f"avg_{self.suffix}"

    @property
    def std(self) -> str:
        return f"std_{self.suffix}"

    @property
    def score(self) -> str:
        return f"z_{self.label}"


TEMPERATURE = Metric("temp_c", "t", "temp")
HUMIDITY = Metric("humidity_pc", "h", "hum")
VIBRATION = Metric("vibration_g", "v", "vib")
METRICS = (TEMPERATURE, HUMIDITY, VIBRATION)
METRIC_NAMES = tuple(metric.name for metric in METRICS)

READING_COLUMNS = {
    "event_time": "timestamp",
    "device_id": "string",
    **dict.fromkeys(METRIC_NAMES, "double"),
    "location": "string",
}

# Key used to match corrections and duplicates. It is not guaranteed to be unique among stored readings.
READING_KEY = ("device_id", "event_time")

# Partition columns for a reading's ingestion hour and event hour, respectively.
BATCH_COLUMNS = {"dt": "string", "hour": "string"}
CALENDAR_COLUMNS = {"year": "int", "month": "int", "day": "int", "hour": "int"}

RAW_COLUMNS = dict.fromkeys(READING_COLUMNS, "string")
BRONZE_COLUMNS = RAW_COLUMNS | BATCH_COLUMNS
SILVER_COLUMNS = READING_COLUMNS | CALENDAR_COLUMNS

# Lineage of a silver row. Each column is null unless set by a job that needs to identify its rows later.
LINEAGE_COLUMNS = {
    "object_key": "string",
    "batch_time": "timestamp",
    "origin": "string",
    # For a deduplicated row: how many identical rows it represents, and how many source files contain them.
    "copies": "bigint",
    "source_files": "bigint",
    # Upload fields beyond the six standard columns, stored as strings.
    "added": "array<struct<name: string, value: string>>",
}

# Schemas for a file's version identifier, a landed file, and a loaded file with the event-hour partitions it wrote to.
FILE_VERSION_COLUMNS = {"size": "bigint", "stamp": "bigint"}
ARRIVAL_COLUMNS = {"object_key": "string", "upload_id": "bigint"} | FILE_VERSION_COLUMNS
MANIFEST_COLUMNS = (
    {"object_key": "string"}
    | FILE_VERSION_COLUMNS
    | {"rows": "bigint", "folders": "array<string>"}
    | BATCH_COLUMNS
)

BASELINE_COLUMNS = {
    name: "double" for metric in METRICS for name in (metric.mean, metric.std)
}
SCORE_COLUMNS = {metric.score: "double" for metric in METRICS}
GOLD_COLUMNS = SILVER_COLUMNS | BASELINE_COLUMNS | SCORE_COLUMNS

SUMMARY_COLUMNS = {
    "anomaly_count": "int",
    "proc_date": "string",
    "proc_hour": "string",
} | BATCH_COLUMNS
VERSION_COLUMNS = {
    "version_id": "bigint",
    "bucket": "string",
    "object_key": "string",
    "written_at": "timestamp",
}
DOCUMENT_COLUMNS = VERSION_COLUMNS | {"body": "string"}
NOTIFICATION_COLUMNS = {
    "notice_id": "bigint",
    "sent_at": "timestamp",
    "records": "array<struct<bucket: string, object_key: string>>",
}
VERDICT_COLUMNS = {
    "status": "string",
    "anomalies": "bigint",
    "subject": "string",
    "message": "string",
}


def to_ddl(columns: Columns) -> str:
    """Return the DDL schema string accepted by Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
