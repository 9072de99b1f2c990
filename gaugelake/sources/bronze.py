"""Land, list and read CSV files in the bronze layer, and stream their arrivals.

A year of uploads is millions of files, so files are always represented as DataFrame rows and only
accessed on executors. The driver only handles batch hours.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions.parsing import split_csv_records, split_lines
from gaugelake.operators.reshape import with_columns_evaluated_once
from gaugelake.operators.skew import lookup_join
from gaugelake.operators.uploads import (
    BATCH_FOLDER,
    uploads_to_files,
    map_fields_to_columns,
    parse_header_layout,
    parse_object_key,
    build_landing_key,
)
from gaugelake.runtime import measure, balanced_scan_partitions
from gaugelake.schemas import BATCH_COLUMNS
from gaugelake.sources.files import (
    list_files,
    read_bodies,
    read_csv_splits,
    write_bodies,
)
from gaugelake.sources.lake import BatchHour, Lake
from gaugelake.sources.replay import UNLIMITED_FILE_AGE, read_table_stream
from gaugelake.sources.storage import Storage
from gaugelake.sources.table import unique_name
from gaugelake.sources.turns import takes_turns

# Artifacts left by other tools: hidden directories, hidden non-CSV files and incomplete copies.
_IGNORED_PATH_PATTERN = r"(^|/)[._][^/]*/|(^|/)[._][^/]*(?<!\.csv)\z|\._COPYING_\z"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def list_bronze_hours(lake: Lake) -> list[BatchHour]:
    """Return the batch hours that have a bronze partition, oldest first."""
    return [
        BatchHour(*lake.bronze.folder_values(folder))
        for folder in lake.bronze.folders()
    ]


def list_bronze_files(
    lake: Lake, hours: Sequence[BatchHour] | None = None
) -> DataFrame:
    """List the current bronze files for ``hours`` (default: all), including empty files, without opening them.

    Each row has the file's ``object_key``, ``dt``, ``hour`` and ``name``. Different versions of the
    same key differ in ``size`` or in modification time (``stamp``).
    """
    lake.bronze.check_finished()
    folders = [
        f"{lake.bronze.name}/{hour.folder}"
        for hour in (list_bronze_hours(lake) if hours is None else set(hours))
    ]
    listing = list_files(lake.spark, lake.uri, sorted(folders)).filter(
        ~F.col("path").rlike(_IGNORED_PATH_PATTERN)
    )
    return listing.withColumnRenamed("path", "object_key").withColumns(
        parse_object_key()
    )


def read_bronze_bodies(lake: Lake, files: DataFrame) -> DataFrame:
    """Read the raw bytes of ``files``, a subset of :func:`list_bronze_files`, into a ``body`` column."""
    bodies = read_bodies(files.withColumnRenamed("object_key", "path"), lake.uri)
    return bodies.withColumnRenamed("path", "object_key").withColumns(
        parse_object_key()
    )


def read_bronze_rows(lake: Lake, files: DataFrame) -> DataFrame:
    """Parse ``files``, a subset of :func:`list_bronze_files`, into one row per CSV record.

    Each row has the ``object_key``, six string columns and the ``added`` fields. Fields are mapped by
    name using each file's own header, and large files are split across tasks. Every line break ends
    a record, so a line truncated inside quotes cannot corrupt other records. Multiline quoted fields
    are only allowed in files written by Spark, which are well formed.
    """
    is_spark_output = (
        F.col("object_key")
        .rlike(r"/part-\d+-[0-9a-f-]{36}[.-]c\d+\.csv\z")
        .alias("multiline")
    )
    splits = read_csv_splits(
        files.select(F.col("object_key").alias("path"), "size", is_spark_output),
        lake.uri,
    )
    lines = F.when(F.col("multiline"), split_csv_records(F.col("records"))).otherwise(
        split_lines(F.col("records"))
    )
    with_header = with_columns_evaluated_once(
        splits.withColumnRenamed("path", "object_key"),
        **parse_header_layout(F.col("header")),
    )
    return map_fields_to_columns(
        with_header.withColumn("line", F.explode(lines)), ["object_key"]
    )


def stream_file_arrivals(lake: Lake, max_bytes: int | None = None) -> DataFrame:
    """Stream the ``dt`` and ``hour`` of every arriving file, however late, without opening it.

    New paths are detected regardless of the writer. Spark ignores paths it has already seen, so
    overwritten and truncated files come from the arrival log written by :func:`land_files`.
    """
    options = {
        "recursiveFileLookup": "true",
        "maxFileAge": UNLIMITED_FILE_AGE,
        "ignoreMissingFiles": "true",
    }
    if max_bytes:
        options["maxBytesPerTrigger"] = str(max_bytes)
    lake.bronze.storage.make_folder(lake.bronze.path)
    new_files = lake.spark.readStream.load(
        lake.bronze.path, "binaryFile", _BINARY_FILE_SCHEMA, **options
    )
    key = F.regexp_extract(
        "path", f"(?s).*/({lake.bronze.name}/{BATCH_FOLDER}/.*)", 1
    ).alias("object_key")
    keys = (
        new_files.select(key)
        .filter("object_key != ''")
        .union(read_table_stream(lake.arrivals).select("object_key"))
    )
    return keys.withColumns(parse_object_key()).select(*BATCH_COLUMNS)


def get_notified_hours(lake: Lake, notifications: DataFrame) -> DataFrame:
    """Return the ``dt`` and ``hour`` of each notification whose ``object_key`` is in a bronze partition.

    Other notifications are dropped. A key may be relative to the lake or its bucket, or be a full URI,
    and object stores may percent-encode it.
    """
    key = F.regexp_replace(
        F.regexp_replace("object_key", "(?i)%3D", "="), "(?i)%2F", "/"
    )
    folder = F.regexp_extract(
        key, f"(?:^|/)({lake.bronze.name}/{BATCH_FOLDER})/", 1
    ).alias("folder")
    batch_cols = (
        F.regexp_extract("folder", BATCH_FOLDER, group).alias(name)
        for group, name in enumerate(BATCH_COLUMNS, 1)
    )
    return notifications.select(folder).filter("folder != ''").select(*batch_cols)


def load_csv_files(
    spark: SparkSession, paths: Sequence[str], hour: BatchHour
) -> DataFrame:
    """Load CSV files or directories from any location as input to :func:`land_files` for one batch hour."""

    def read_path(path: str) -> DataFrame:
        parent, name = posixpath.split(Storage(spark, path).qualified(path))
        listing = list_files(spark, f"{parent}/", [name])
        return read_bodies(
            listing.filter(
                ~F.substr("path", F.lit(len(name) + 1)).rlike(_IGNORED_PATH_PATTERN)
            ),
            f"{parent}/",
        )

    batch_cols = F.lit(hour.dt).alias("dt"), F.lit(hour.hour).alias("hour")
    files = reduce(DataFrame.union, map(read_path, paths))
    return files.select(
        *batch_cols, F.substring_index("path", "/", -1).alias("name"), "body"
    )


@takes_turns
def land_files(lake: Lake, files: DataFrame) -> list[BatchHour]:
    """Write each ``body`` verbatim to the file ``name`` under its ``dt`` and ``hour``, and return those hours.

    Strings are stored as UTF-8 and null as an empty file. A file only overwrites an existing file of
    the same name, and is skipped if the contents are identical. If two input files have the same path
    but different contents, nothing is written.
    """
    lake.bronze.recover()
    upload_id = F.col("upload_id") if "upload_id" in files.columns else F.lit(None)
    incoming = files.select(
        build_landing_key().alias("path"),
        *BATCH_COLUMNS,
        upload_id.cast("long").alias("upload_id"),
        F.coalesce(F.col("body").cast("binary"), F.lit(b"")).alias("body"),
    )
    digest = F.xxhash64("body")
    path_stats = incoming.groupBy("path", *BATCH_COLUMNS).agg(
        F.count("*").alias("copies"), F.min(digest) != F.max(digest)
    )
    hours, max_copies, conflicting_path = path_stats.agg(
        F.collect_set(F.struct(*BATCH_COLUMNS)),
        F.max("copies"),
        F.max(F.when(path_stats[-1], F.col("path"))),
    ).first()
    hours = [BatchHour(*hour) for hour in hours]
    if conflicting_path:
        raise ValueError(f"two different files are named {conflicting_path}")
    if malformed := [
        hour for hour in hours if not re.fullmatch(BATCH_FOLDER, hour.folder, re.ASCII)
    ]:
        raise ValueError(f"{malformed[0]} is no batch hour")

    if hours:
        journal_dir = f"_journal/{lake.bronze.name}"
        write_id = unique_name()
        deduplicated = incoming.dropDuplicates(["path"]) if max_copies > 1 else incoming
        written = write_bodies(
            deduplicated,
            lake.uri,
            f"{journal_dir}/staged/{write_id}",
            f"{journal_dir}/replaced/{write_id}",
        )
        # The idempotency key hashes the stored state: a retry logs a failed attempt's writes, and a rerun logs nothing.
        with balanced_scan_partitions(files.sparkSession):
            landed = measure(
                written, receipt=F.hex(F.bit_xor(F.xxhash64(*written.columns)))
            )
        lake.arrivals.append_once(
            landed.frame.withColumnRenamed("path", "object_key"),
            landed.facts["receipt"],
        )
    return sorted(hours)


@takes_turns
def land_uploads(lake: Lake, uploads: DataFrame) -> list[BatchHour]:
    """Land the highest ``upload_id`` per ``object_key``, unless a higher one already landed. Avoids sorting bodies."""
    lake.arrivals.recover()
    files = uploads_to_files(uploads).withColumn("object_key", build_landing_key())
    join_keys = ["object_key", "upload_id"]
    versions = files.select(*join_keys, F.lit(True).alias("offered")).union(
        lake.arrivals.read().select(*join_keys, F.lit(False))
    )
    latest = versions.groupBy("object_key").agg(
        F.max("upload_id").alias("upload_id"), F.max("offered").alias("offered")
    )
    return land_files(
        lake, lookup_join(files, latest.filter("offered"), join_keys, "semi")
    )
