"""Streaming jobs that upsert one current row per key.

Spark's state store holds the running aggregates and emits the full value of each updated key, so
batch writes are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugelake.functions.times import HOUR, slot_start, utc_date
from gaugelake.operators.cleaning import clean
from gaugelake.operators.health import get_latest_readings, flag_silent_devices
from gaugelake.operators.reports import metric_means_by_location
from gaugelake.plans.dashboards import LOCATION_MEANS_SCHEMA
from gaugelake.runtime import checkpoint
from gaugelake.schemas import METRIC_NAMES
from gaugelake.sources.lake import Lake
from gaugelake.sources.table import Table
from gaugelake.streaming.runner import start_stream

LOCATION_HOUR_COLUMNS = (
    {"location": "string", "hour_start": "timestamp"}
    | LOCATION_MEANS_SCHEMA
    | {"event_date": "date"}
)
DEVICE_STATUS_COLUMNS = {
    "device_id": "string",
    "last_event_time": "timestamp",
    **dict.fromkeys(METRIC_NAMES, "double"),
    "reading_count": "bigint",
    "last_batch": "timestamp",
    "silent": "boolean",
}


def location_metrics_table(lake: Lake) -> Table:
    """Return the table of counts and metric means per location and event hour."""
    return lake.table("location_hourly", LOCATION_HOUR_COLUMNS, ["event_date"])


def device_status(lake: Lake) -> Table:
    """Return the table of each device's latest reading and whether it has stopped reporting."""
    return lake.table("device_status", DEVICE_STATUS_COLUMNS, sort_by=("device_id",))


def track_locations(
    lake: Lake, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert hourly metrics into :func:`location_metrics_table`, rewriting only the affected date partitions."""
    table = location_metrics_table(lake)

    def process_batch(batch: DataFrame, idempotency_key: str) -> None:
        updates_df = checkpoint(batch.withColumn("event_date", utc_date("hour_start")))
        if not table.has(idempotency_key):
            partitions = table.folders_of(updates_df)
            table.replace(
                _upsert(table.read(partitions), updates_df, ["location", "hour_start"]),
                partitions,
                [idempotency_key],
            )

    hourly_df = metric_means_by_location(
        clean(raw), slot_start("event_time", HOUR).alias("hour_start")
    )
    return start_stream(
        lake, "track_locations", hourly_df, process_batch, every, "update"
    )


def track_devices(
    lake: Lake, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert into :func:`device_status`, recomputing ``silent`` for all devices since any batch can change it."""
    table = device_status(lake)

    def process_batch(batch: DataFrame, idempotency_key: str) -> None:
        updates_df = checkpoint(batch)
        if not table.has(idempotency_key):
            table.overwrite(
                flag_silent_devices(
                    _upsert(table.read().drop("silent"), updates_df, ["device_id"])
                ),
                [idempotency_key],
            )

    return start_stream(
        lake,
        "track_devices",
        get_latest_readings(clean(raw)),
        process_batch,
        every,
        "update",
    )


def _upsert(
    existing_df: DataFrame, updates_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``existing_df`` on ``key_columns``, using null-safe key matching."""
    join_key = F.struct(*key_columns).alias("key")
    unchanged_df = (
        existing_df.select("*", join_key)
        .join(updates_df.select(join_key), "key", "anti")
        .drop("key")
    )
    return unchanged_df.unionByName(updates_df)
