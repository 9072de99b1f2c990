"""Parse, validate and aggregate stored summary documents, and resolve their latest versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.documents import (
    anomaly_count,
    sum_anomaly_counts,
    elements,
    fields_of,
    has_bad_count,
    integer_field,
    is_blank_document,
    is_invalid,
    is_object,
    parse_items,
)
from gaugelake.functions.times import (
    calendar_timestamp,
    format_utc_date,
    format_utc_hour,
)
from gaugelake.operators.reshape import with_columns_evaluated_once
from gaugelake.operators.skew import add_running_max
from gaugelake.schemas import CALENDAR_COLUMNS, VERSION_COLUMNS


def parse(documents: DataFrame) -> DataFrame:
    """Replace each ``body`` with its parsed ``elements`` and an ``invalid`` flag. Invalid JSON has no elements."""
    body, items = F.col("body"), F.col("items")
    parsed_df = with_columns_evaluated_once(documents, items=parse_items(body))
    return parsed_df.withColumns(
        {"elements": elements(body, items), "invalid": is_invalid(body, items)}
    ).drop("body", "items")


def find_invalid_versions(documents: DataFrame) -> DataFrame:
    """Return each invalid version with its first ``problem``, and the next valid version of its key as ``mended_by``.

    Versions are ordered newest first so that a running maximum backfills each valid version onto the
    invalid ones before it. The running maximum also handles skew from frequently rewritten keys.
    """
    body, items = F.col("body"), F.col("items")
    problem = (
        F.when(is_blank_document(body), "blank")
        .when(items.isNull(), "invalid_json")
        .when(~F.forall(items, is_object), "bad_shape")
        .when(F.exists(items, has_bad_count), "bad_count")
    )
    validated_df = with_columns_evaluated_once(
        with_columns_evaluated_once(documents, items=parse_items(body)), problem=problem
    )
    reverse_order = {
        "age": F.bitwise_not(F.unix_micros("written_at")),
        "number": F.bitwise_not("version_id"),
    }
    valid_version = F.when(F.col("problem").isNull(), F.struct(*reverse_order))
    versions_df = (
        validated_df.select(*VERSION_COLUMNS, "problem")
        .withColumns(reverse_order)
        .withColumn("sound", valid_version)
    )
    invalid_df = add_running_max(
        versions_df, ["bucket", "object_key"], list(reverse_order), "sound"
    ).dropna(subset=["problem"])
    return invalid_df.select(
        *VERSION_COLUMNS,
        "problem",
        F.bitwise_not("sound_so_far.number").alias("mended_by"),
    )


def compute_document_totals(documents: DataFrame) -> DataFrame:
    """Replace each ``body`` with its total number of ``anomalies`` and an ``invalid`` flag."""
    return with_columns_evaluated_once(
        parse(documents), anomalies=sum_anomaly_counts(F.col("elements"))
    ).drop("elements")


def explode_summary_hours(parsed_df: DataFrame) -> DataFrame:
    """Return one typed row per element of each parsed document, numbered from 1. Hours are not validated here."""
    element = F.col("element")
    exploded_cols = F.posexplode(F.transform("elements", fields_of)).alias(
        "position", "element"
    )
    elements_df = parsed_df.select("*", exploded_cols).drop("elements", "invalid")
    fields = {name: integer_field(element, name) for name in CALENDAR_COLUMNS} | {
        "anomaly_count": anomaly_count(element)
    }
    return with_columns_evaluated_once(
        elements_df, element_no=F.col("position") + 1, **fields
    ).drop("position", "element")


def extract_hourly_counts(documents: DataFrame) -> DataFrame:
    """Return each document's anomaly count per valid calendar hour, summing duplicate hours."""
    hours_df = (
        explode_summary_hours(parse(documents))
        .withColumn("start", calendar_timestamp())
        .filter(F.col("start").isNotNull())
    )
    counts_df = hours_df.groupBy("bucket", "start", "written_at", "version_id").agg(
        F.try_sum("anomaly_count").alias("anomaly_count")
    )
    return counts_df.withColumns(
        {"proc_date": format_utc_date("start"), "proc_hour": format_utc_hour("start")}
    ).drop("start")


def get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return the count from the latest document for each fleet and hour. Duplicate input rows have no effect."""
    latest = F.max(F.struct("written_at", "version_id", "anomaly_count")).alias(
        "newest"
    )
    keys = ["bucket", "proc_date", "proc_hour"]
    return counts.groupBy(*keys).agg(latest).select(*keys, "newest.*")


def get_hourly_documents(documents: DataFrame, date: str) -> DataFrame:
    """Return each fleet's latest document for every hour of ``date``, with ``found`` false where there is none."""
    keys_by_hour = {
        f"{hour:02d}": f"gold_summary/dt={date}/hour={hour:02d}/summary.json"
        for hour in range(24)
    }
    key_map = F.create_map(
        *(F.lit(text) for pair in keys_by_hour.items() for text in pair)
    )
    expected_df = (
        documents.select("bucket")
        .distinct()
        .select("bucket", F.explode(key_map).alias("proc_hour", "object_key"))
    )
    latest_df = (
        documents.filter(F.col("object_key").isin(list(keys_by_hour.values())))
        .groupBy("bucket", "object_key")
        .agg(F.max(F.struct("written_at", "version_id", "body")).alias("current"))
    )
    return expected_df.join(latest_df, ["bucket", "object_key"], "left").select(
        "bucket",
        "proc_hour",
        F.col("current").isNotNull().alias("found"),
        "current.version_id",
        "current.body",
    )
