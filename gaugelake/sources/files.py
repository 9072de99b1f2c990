"""List, read and write files on the executors, using DataFrames with one row per file.

Spark's built-in sources index every file on the driver, skip empty files and certain file names, and cannot
write raw bytes to a given path. Here, tasks access storage through Arrow, which reads credentials from
the executor environment. Every ``path`` is relative to ``base_uri``, which must be fully qualified.
"""

from __future__ import annotations

import codecs
import io
import posixpath
import re
import sys
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum size of a text split (one row), and the approximate size limit of an Arrow batch.
SPLIT_BYTES = 8 * 1024 * 1024
# Estimated cost of opening a file, expressed in bytes read.
_HEAD_BYTES = 64 * 1024
# Delay before retrying for a new modification time. Object store timestamps have one-second resolution.
_CLOCK_TICK_SECONDS = 0.25
# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}

Record = dict[str, Any]


def list_files(spark: SparkSession, base_uri: str, folders: Sequence[str]) -> DataFrame:
    """List the ``path``, ``size`` and mtime (``stamp``) of each file at or under ``folders``, ignoring missing paths."""

    def list_folder(filesystem: fs.FileSystem, row: Record) -> Iterator[Record]:
        infos = [filesystem.get_file_info(folders[row["id"]])]
        if infos[0].type == fs.FileType.Directory:
            infos = filesystem.get_file_info(
                fs.FileSelector(
                    folders[row["id"]], allow_not_found=True, recursive=True
                )
            )
        return (
            {"path": info.path, "size": info.size, "stamp": info.mtime_ns}
            for info in infos
            if info.is_file
        )

    num_tasks = max(min(len(folders), spark.sparkContext.defaultParallelism), 1)
    return _flat_map_rows(
        spark.range(0, len(folders), 1, num_tasks),
        base_uri,
        list_folder,
        "path string, size bigint, stamp bigint",
    )


def read_bodies(files: DataFrame, base_uri: str) -> DataFrame:
    """Return each ``path`` with the file's raw bytes as ``body``."""

    def read_file(filesystem: fs.FileSystem, file: Record) -> Iterator[Record]:
        with filesystem.open_input_file(file["path"]) as stream:
            yield file | {"body": stream.read()}

    return _flat_map_rows(
        files.select("path").repartition("path"),
        base_uri,
        read_file,
        "path string, body binary",
    )


def write_bodies(
    files: DataFrame, base_uri: str, staging_dir: str, backup_dir: str
) -> DataFrame:
    """Write each ``body`` to its ``path``, and return the other columns plus the stored ``size`` and ``stamp``.

    Files are published atomically by a rename from ``staging_dir``. An existing file with identical contents
    is skipped, so task retries are safe; one with different contents is first moved to ``backup_dir``.
    A replacement never has the mtime of the file it replaces, however coarse the timestamp resolution.
    """
    # Each task gets its own copy of this cache, so it creates a directory at most once.
    created_dirs: set[str] = set()

    def has_same_content(
        filesystem: fs.FileSystem, info: fs.FileInfo, body: bytes
    ) -> bool:
        if info.size != len(body):
            return False
        with filesystem.open_input_file(info.path) as stream:
            return stream.read() == body

    def ensure_parent_dir(filesystem: fs.FileSystem, path: str) -> str:
        if (parent := posixpath.dirname(path)) not in created_dirs:
            filesystem.create_dir(parent)
            created_dirs.add(parent)
        return path

    def write_file(filesystem: fs.FileSystem, file: Record) -> Iterator[Record]:
        path, body = file["path"], file.pop("body")
        if not has_same_content(
            filesystem, info := filesystem.get_file_info(path), body
        ):
            temp_path = ensure_parent_dir(
                filesystem, f"{staging_dir}/{uuid.uuid4().hex}"
            )
            _write_with_new_timestamp(filesystem, temp_path, body, info.mtime_ns)
            if info.is_file:
                filesystem.move(
                    path, ensure_parent_dir(filesystem, f"{backup_dir}/{path}")
                )
            filesystem.move(temp_path, ensure_parent_dir(filesystem, path))
            info = filesystem.get_file_info(path)
        yield file | {"size": info.size, "stamp": info.mtime_ns}

    passthrough_ddl = ", ".join(
        f"`{name}` {dtype}" for name, dtype in files.dtypes if name != "body"
    )
    return _flat_map_rows(
        files, base_uri, write_file, f"{passthrough_ddl}, size bigint, stamp bigint"
    )


def read_csv_splits(files: DataFrame, base_uri: str) -> DataFrame:
    """Read CSV files as splits of complete ``records``, each with its file's ``path``, ``multiline`` and ``header``.

    Files are split across tasks by byte range. Each task reads the header from the start of the file,
    then the records that begin in its range and after the header. Only the first non-empty line is
    therefore skipped, regardless of split boundaries or whether that line is repeated later.
    In a ``multiline`` file, a line break after an odd number of quotes is part of a field.
    """
    spark = files.sparkSession
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    length = min(max_partition_bytes, SPLIT_BYTES)
    needs_quote_count = F.col("multiline") & (F.col("size") > length)
    read_cost = F.col("size") + min(_HEAD_BYTES, length)
    total_cost, any_needs_quote_count = files.agg(
        F.sum(read_cost), F.bool_or(needs_quote_count)
    ).first()
    num_tasks = max(
        (total_cost or 0) // max_partition_bytes + 1,
        spark.sparkContext.defaultParallelism,
    )

    def count_quotes(filesystem: fs.FileSystem, split: Record) -> Iterator[Record]:
        with filesystem.open_input_file(split["path"]) as stream:
            yield split | {"quotes": stream.read_at(length, split["start"]).count(b'"')}

    def read_split(filesystem: fs.FileSystem, split: Record) -> Iterator[Record]:
        with io.BufferedReader(
            filesystem.open_input_file(split["path"]), _HEAD_BYTES
        ) as stream:
            header = _read_header(stream)
            records = _read_records(
                stream, split["start"], length, split["multiline"], split["quotes"]
            )
        yield split | {"header": header, "records": records}

    offsets = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(length))).alias(
        "start"
    )
    ranges = files.where("size > 0").select(
        "path", "size", "multiline", offsets, F.lit(0).cast("long").alias("quotes")
    )
    if any_needs_quote_count:
        quote_counts = _flat_map_rows(
            ranges.where(needs_quote_count).repartition(num_tasks),
            base_uri,
            count_quotes,
            ranges.schema.toDDL(),
        )
        preceding_quotes = F.sum("quotes").over(
            Window.partitionBy("path").orderBy("start")
        ) - F.col("quotes")
        ranges = ranges.where(~needs_quote_count).union(
            quote_counts.withColumn("quotes", preceding_quotes)
        )
    schema_ddl = "path string, multiline boolean, header binary, records binary"
    splits = _flat_map_rows(
        ranges.repartition(num_tasks), base_uri, read_split, schema_ddl
    )
    return splits.withColumns(
        {name: F.col(name).cast("string") for name in ("header", "records")}
    )


def open_file(uri: str) -> io.BufferedReader:
    """Open a file as a buffered, seekable stream, for tasks that read it in chunks."""
    parent, name = posixpath.split(uri)
    return io.BufferedReader(
        _open_filesystem(f"{parent}/").open_input_file(name), SPLIT_BYTES
    )


def _write_with_new_timestamp(
    filesystem: fs.FileSystem, path: str, body: bytes, previous_mtime_ns: int | None
) -> None:
    """Write a file, retrying until its modification time differs from ``previous_mtime_ns``."""
    while True:
        with filesystem.open_output_stream(path) as stream:
            stream.write(body)
        if (
            not previous_mtime_ns
            or filesystem.get_file_info(path).mtime_ns != previous_mtime_ns
        ):
            return
        time.sleep(_CLOCK_TICK_SECONDS)


def _read_header(stream: BinaryIO) -> bytes:
    """Return the first non-empty line without any byte-order mark, leaving the stream just after that line."""
    if stream.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        stream.seek(0)
    return next(
        filter(None, (line.removesuffix(b"\n").removesuffix(b"\r") for line in stream)),
        b"",
    )


def _read_records(
    stream: BinaryIO, start: int, length: int, multiline: bool, preceding_quotes: int
) -> bytes:
    """Read the records that begin within ``length`` bytes after ``start``, and not before the current position."""

    def read_to_record_end(quote_count: int) -> bytes:
        lines = []
        for line in stream:
            lines.append(line)
            quote_count += line.count(b'"')
            if not (multiline and quote_count % 2):
                break
        return b"".join(lines)

    min_offset = stream.tell()
    stream.seek(start)
    first_offset = stream.seek(
        max(start + len(read_to_record_end(preceding_quotes)), min_offset)
    )
    if first_offset > start + length:
        return b""
    records = stream.read(start + length - first_offset)
    return records + read_to_record_end(records.count(b'"'))


def _flat_map_rows(
    df: DataFrame,
    base_uri: str,
    func: Callable[[fs.FileSystem, Record], Iterable[Record]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each row and emit the records it yields in Arrow batches of bounded size."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem = _open_filesystem(base_uri)
        buffer = []
        buffer_size = 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            for result in func(filesystem, row):
                buffer.append(result)
                buffer_size += sum(
                    len(value)
                    for value in result.values()
                    if isinstance(value, (bytes, str))
                )
                if buffer_size >= SPLIT_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _open_filesystem(base_uri: str) -> fs.FileSystem:
    scheme, authority, path = re.fullmatch(
        r"([^:/]+):(//[^/]*|)(.*)", base_uri, re.DOTALL
    ).groups()
    if scheme == "file":
        return fs.SubTreeFileSystem(path, fs.LocalFileSystem())
    filesystem, path = fs.FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}:{authority}{quote(path)}"
    )
    return fs.SubTreeFileSystem(path, filesystem)
