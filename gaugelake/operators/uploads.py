"""Parse uploaded CSV files, whose headers may be reordered, extended, renamed or missing.

Spark's CSV reader applies one column order to every file, so these operators split files into
lines and map each line's fields to columns using its own file's header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.parsing import split_csv_fields, csv_value, split_file_lines
from gaugelake.functions.times import HOUR, format_utc_date, format_utc_hour, slot_start
from gaugelake.operators.reshape import with_columns_evaluated_once
from gaugelake.operators.skew import lookup_join
from gaugelake.schemas import RAW_COLUMNS

LINES_PER_PIECE = 5_000

BATCH_FOLDER = r"dt=(\d{4}-\d\d-\d\d)/hour=(\d\d)"
# Default batch date and hour for uploads whose object key contains no batch partition.
UNFILED = ("1970-01-01", "00")


def parse_header_names(header: Column) -> Column:
    return F.transform(split_csv_fields(header), csv_value)


def parse_header_layout(header: Column) -> dict[str, Column]:
    """Return the ``positions`` of the six raw columns in a header line (-1 if absent) and its ``other`` named fields."""
    names = parse_header_names(header)
    indexed_names = F.transform(
        names, lambda name, index: F.struct(name.alias("name"), index.alias("at"))
    )
    return {
        "positions": F.array(
            *((F.array_position(names, name) - 1).cast("int") for name in RAW_COLUMNS)
        ),
        "other": F.filter(
            indexed_names, lambda field: ~field["name"].isin(list(RAW_COLUMNS))
        ),
    }


def map_fields_to_columns(lines: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Parse ``line`` into the six raw columns using its file's :func:`parse_header_layout`, with extra fields in ``added``.

    Missing and empty fields are null, and are omitted from ``added``.
    """
    fields_df = with_columns_evaluated_once(
        lines.select(*keep_cols, "line", "positions", "other"),
        fields=split_csv_fields(F.col("line")),
    )
    raw_values = {
        name: csv_value(F.get("fields", F.col("positions")[index]))
        for index, name in enumerate(RAW_COLUMNS)
    }

    def to_name_value(field: Column) -> Column:
        return F.struct(
            field["name"].alias("name"),
            csv_value(F.get("fields", field["at"])).alias("value"),
        )

    extra_fields = F.filter(
        F.transform("other", to_name_value), lambda field: field["value"].isNotNull()
    )
    return with_columns_evaluated_once(fields_df, **raw_values).select(
        *keep_cols,
        *RAW_COLUMNS,
        F.when(F.size("other") > 0, extra_fields).alias("added"),
    )


def split_uploads_into_chunks(
    uploads: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Split each upload's data ``lines`` into chunks, each with the ``header`` and ``keep_cols``, which must identify the upload.

    Splitting a body into lines is cheap but parsing them is not, so the chunks are repartitioned
    first. This keeps one very large upload from skewing a task. An empty upload yields one chunk.
    """
    chunk_starts = F.sequence(
        F.lit(2), F.greatest(F.size("lines"), F.lit(2)), F.lit(LINES_PER_PIECE)
    )
    chunks_df = with_columns_evaluated_once(
        uploads, lines=split_file_lines(F.col("body"))
    ).withColumn("start", F.explode(chunk_starts))
    chunk_lines = F.slice("lines", F.col("start"), LINES_PER_PIECE).alias("lines")
    repartitioned_df = chunks_df.select(
        *keep_cols, "start", F.get("lines", 0).alias("header"), chunk_lines
    ).repartition(*keep_cols, "start")
    return repartitioned_df.drop("start")


def parse_upload_rows(
    uploads: DataFrame, keep_cols: Sequence[str] = ("upload_id",)
) -> DataFrame:
    """Return one raw row per data line of each upload's ``body``, along with the upload's ``keep_cols``."""
    chunks_df = with_columns_evaluated_once(
        split_uploads_into_chunks(uploads, keep_cols),
        **parse_header_layout(F.col("header")),
    )
    return map_fields_to_columns(
        chunks_df.withColumn("line", F.explode("lines")), keep_cols
    )


def summarize_upload_history(uploads: DataFrame) -> DataFrame:
    """Return the number of ``uploads`` and the ``first_upload`` and ``last_upload`` ids for each object key."""
    return uploads.groupBy("object_key").agg(
        F.count("*").alias("uploads"),
        F.min("upload_id").alias("first_upload"),
        F.max("upload_id").alias("last_upload"),
    )


def with_upload_history(uploads: DataFrame) -> DataFrame:
    """Join each upload to its object key's history. Only ids are aggregated, so the aggregation shuffles no file bodies."""
    return lookup_join(
        uploads, summarize_upload_history(uploads), ["object_key"], weight="uploads"
    )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each object key."""
    return (
        with_upload_history(uploads)
        .filter(F.col("upload_id") == F.col("last_upload"))
        .select(*uploads.columns)
    )


def get_first_uploads(uploads: DataFrame) -> DataFrame:
    """Return the first upload for each object key."""
    return (
        with_upload_history(uploads)
        .filter(F.col("upload_id") == F.col("first_upload"))
        .select(*uploads.columns)
    )


def parse_object_key() -> dict[str, Column]:
    """Extract ``dt``, ``hour`` and file ``name`` from ``object_key``, falling back to ``UNFILED`` and the whole key."""
    pattern = rf"(?s)\Abronze/{BATCH_FOLDER}/(.+)"
    fallbacks = (*map(F.lit, UNFILED), F.col("object_key"))
    extracted = (
        F.nullif(F.regexp_extract("object_key", pattern, group), F.lit(""))
        for group in (1, 2, 3)
    )
    return dict(zip(("dt", "hour", "name"), map(F.coalesce, extracted, fallbacks)))


def build_landing_key() -> Column:
    """Build a file's lake path from its ``dt``, ``hour`` and ``name``, escaping only what is illegal in a file name."""
    escaped_name = F.replace(
        F.replace("name", F.lit("/"), F.lit("%2F")), F.lit("\0"), F.lit("%00")
    )
    return F.format_string(
        "bronze/dt=%s/hour=%s/%s",
        "dt",
        "hour",
        F.regexp_replace(escaped_name, r"\A\.{0,2}\z", "%$0"),
    )


def uploads_to_files(uploads: DataFrame) -> DataFrame:
    """Return each upload's ``body`` and ``upload_id``, with the batch hour and file ``name`` parsed from its key."""
    return uploads.withColumns(parse_object_key()).select(
        "dt", "hour", "name", "body", "upload_id"
    )


def audit(uploads: DataFrame) -> DataFrame:
    """Report each upload's header status and how many lines have fewer or more fields than the header."""
    upload_cols = ["upload_id", "object_key", "last_upload"]
    chunks_df = with_columns_evaluated_once(
        split_uploads_into_chunks(with_upload_history(uploads), upload_cols),
        names=parse_header_names(F.col("header")),
        widths=F.transform("lines", lambda line: F.size(split_csv_fields(line))),
    )
    header_names = F.col("names")
    header_width = F.size("names")

    def has_columns(*required: str) -> Column:
        return F.size(F.array_except(F.lit(list(required)), header_names)) == 0

    status = (
        F.when(header_names.isNull(), "empty")
        .when(header_names == F.lit(list(RAW_COLUMNS)), "exact")
        .when(has_columns(*RAW_COLUMNS), "compatible")
        .when(has_columns("event_time", "device_id"), "partial")
        .otherwise("unusable")
    )
    counts_df = chunks_df.groupBy(*upload_cols, status.alias("header_status")).agg(
        F.sum(F.size("widths")).alias("data_lines"),
        F.sum(F.size(F.filter("widths", lambda width: width < header_width))).alias(
            "short_lines"
        ),
        F.sum(F.size(F.filter("widths", lambda width: width > header_width))).alias(
            "long_lines"
        ),
    )
    return counts_df.withColumn(
        "superseded", F.col("upload_id") < F.col("last_upload")
    ).drop("last_upload")


def assign_upload_batches(uploads: DataFrame) -> DataFrame:
    """Assign each upload to the hourly batch it arrived in, flagging it ``missed`` if it is outside that batch's folder."""
    date = format_utc_date("landed_at")
    hour = format_utc_hour("landed_at")
    folder = F.format_string("bronze/dt=%s/hour=%s/", date, hour)
    return uploads.select(
        "upload_id",
        slot_start("landed_at", HOUR).alias("batch_time"),
        date.alias("proc_date"),
        hour.alias("proc_hour"),
        F.format_string("%sT%s0000Z", F.translate(date, "-", ""), hour).alias("stamp"),
        folder.alias("folder"),
        (~F.col("object_key").startswith(folder)).alias("missed"),
    )
