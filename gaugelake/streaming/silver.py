"""Streaming ingestion into the silver table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugelake.operators.cleaning import clean, with_calendar_columns
from gaugelake.operators.skew import sieve
from gaugelake.plans.loading import run_silver
from gaugelake.runtime import measure
from gaugelake.schemas import READING_KEY, READING_COLUMNS, SILVER_COLUMNS
from gaugelake.sources.bronze import get_notified_hours, stream_file_arrivals
from gaugelake.sources.lake import Lake, collect_batch_hours
from gaugelake.sources.replay import read_table_stream
from gaugelake.sources.storage import limit_listing_parallelism
from gaugelake.sources.table import commit
from gaugelake.sources.turns import takes_turns
from gaugelake.streaming.runner import start_stream


def clean_new_files(
    lake: Lake, every: str | None = None, max_bytes: int | None = None
) -> StreamingQuery:
    """Load each new bronze file once, parsed by its own header, replacing any earlier file with the same name.

    The stream contains only file arrival events. Each micro-batch runs a batch load of the affected hours,
    so the manifest is checked before any parsing and a replayed batch is a no-op.
    ``max_bytes`` splits a backlog of new files into micro-batches of about that size, in whole batch hours.
    Spark's file source lists all of bronze for each micro-batch and keeps every file name on the driver,
    so prefer :func:`follow_notices` for lakes with millions of files.
    """

    def process_batch(batch: DataFrame, _: str) -> None:
        run_silver(lake, collect_batch_hours(batch))

    with limit_listing_parallelism(lake.spark):
        return start_stream(
            lake,
            "clean_new_files",
            stream_file_arrivals(lake, max_bytes),
            process_batch,
            every,
        )


def follow_notices(
    lake: Lake, notices: DataFrame | None = None, every: str | None = None
) -> StreamingQuery:
    """Load files like :func:`clean_new_files`, driven by ``object_key`` notifications instead of listing bronze.

    The default source is the library's own file arrival log. Pass the object store's event notifications
    to track files that other programs create, overwrite or delete. A notification is only a hint: executors
    list its batch hour and the manifest determines what to load. Duplicate and out-of-order notifications
    are therefore safe, and a lost one is covered by any other for the same hour. The driver does not keep
    bronze file names.
    """

    def process_batch(batch: DataFrame, _: str) -> None:
        if hours := collect_batch_hours(batch):
            run_silver(lake, hours)

    name, source_df = (
        ("follow_landings", read_table_stream(lake.arrivals))
        if notices is None
        else ("follow_notices", notices)
    )
    return start_stream(
        lake, name, get_notified_hours(lake, source_df), process_batch, every
    )


def append_distinct(
    lake: Lake, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated readings to silver, regardless of how late the duplicates arrive.

    Duplicates share an event hour, so each batch is deduplicated against only the matching partitions
    of silver and the archive. This avoids a state store, which would have to hold every reading.
    """
    return start_stream(
        lake,
        "append_distinct",
        clean(raw).select(*READING_COLUMNS),
        partial(_append_unseen, lake),
        every,
    )


@takes_turns
def _append_unseen(lake: Lake, batch: DataFrame, receipt: str) -> None:
    read_version = lake.silver.version()
    if lake.silver.has(receipt):
        return
    incoming = measure(with_calendar_columns(lake.admitted(batch)))
    existing_df = sieve(
        lake.both_tiers(lake.silver.folders_of(incoming.frame)).select(*SILVER_COLUMNS),
        incoming,
        READING_KEY,
    )
    combined_df = incoming.frame.withColumn("stored", F.lit(False)).unionByName(
        existing_df.withColumn("stored", F.lit(True))
    )
    new_readings_df = (
        combined_df.groupBy(*READING_COLUMNS)
        .agg(F.bool_or("stored").alias("stored"))
        .filter("NOT stored")
    )
    commit(
        lake.silver.stage(with_calendar_columns(new_readings_df)),
        receipts=[receipt],
        based_on=read_version,
    )
