"""A content-addressed archive of WARC 1.1 records (ISO 28500).

``payloads`` stores each distinct payload once, compressed and keyed by its SHA-256. ``records`` stores every
record's WARC and HTTP headers byte for byte, with the content address of its payload. Reads join the two
tables to reconstruct the records and verify each payload against its address. Payloads are compressed
and deduplicated map-side, before any shuffle.

A record is a row of ``warc_header``, ``http_header`` and ``payload``, which concatenate in that order to its raw bytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.llm.frames import expose_package_to_workers
from gaugelake.operators.skew import lookup_join, salted_join
from gaugelake.runtime import stored
from gaugelake.sources.files import open_file

_CRLF = "\r\n"
_RECORD_PARTS = ("warc_header", "http_header", "payload")
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_CONTENT_LENGTH_RE = re.compile(
    rb"^content-length:\s*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_RE = re.compile(
    rb"^content-type:\s*application/http", re.IGNORECASE | re.MULTILINE
)
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class Archive:
    """A write-once archive in a directory. Records are written last, so they never reference a missing payload."""

    spark: SparkSession
    path: str

    def store_pages(
        self,
        pages: DataFrame,
        fetched_at: Column | None = None,
        min_revisit_bytes: int = 0,
        id_col: str = "page_id",
        url_col: str = "url",
        html_col: str = "html",
    ) -> None:
        """Write one record per page, with the UTF-8 encoded HTML as its payload.

        Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
        id becomes a response record and the rest become revisit records. Null HTML becomes an empty payload,
        a null URL becomes ``about:blank``, and whitespace in URLs is percent-encoded. If ``fetched_at`` is
        omitted or null, the date defaults to the write time. Duplicate rows produce duplicate records, and a
        page with a null id is always a response. Payloads are never truncated.
        """
        expose_package_to_workers(self.spark)
        now = F.lit(datetime.now(timezone.utc))
        normalized = pages.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(url_col).cast("string").alias("url"),
            (now if fetched_at is None else F.coalesce(fetched_at, now)).alias("date"),
            F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"),
        )
        self._store_payloads(normalized)
        captures = stored(
            normalized.select(
                "id",
                "url",
                "date",
                _content_address(),
                F.length("payload").alias("bytes"),
                payload_digest(F.col("payload")).alias("sha1"),
            )
        )
        duplicate_payloads = (
            captures.filter(F.col("bytes") >= min_revisit_bytes)
            .groupBy("address")
            .agg(
                F.min(
                    F.when(F.col("id").isNotNull(), F.struct("id", "url", "date"))
                ).alias("first"),
                F.count("*").alias("count"),
            )
            .filter(F.col("count") > 1)
        )
        self._store_records(
            _build_headers(
                lookup_join(captures, duplicate_payloads, ["address"], weight="count")
            )
        )

    def store_records(self, records: DataFrame) -> None:
        """Write existing records unchanged, such as the output of ``read_warc``. Null parts are stored as empty."""
        expose_package_to_workers(self.spark)
        normalized = records.select(
            *(
                F.coalesce(F.col(part).cast("binary"), F.lit(b"")).alias(part)
                for part in _RECORD_PARTS
            )
        )
        self._store_payloads(normalized)
        self._store_records(
            normalized.select(
                "warc_header",
                "http_header",
                _content_address(),
                F.lit(True).alias("carries_payload"),
            )
        )

    def records(self) -> DataFrame:
        """Return all records as stored, with an additional ``content`` column.

        ``content`` is the record's payload or, for a revisit created by ``store_pages``, the payload it refers to.
        The join is salted to spread records that share a hot payload across tasks. The read fails if a payload
        is missing or no longer matches its content address.
        """
        expose_package_to_workers(self.spark)
        header_reader = self.spark.read.schema(
            "warc_header binary, http_header binary, address binary, carries_payload boolean"
        )
        payloads = self.spark.read.schema("address binary, blob binary").parquet(
            f"{self.path}/payloads"
        )
        content = F.arrow_udf(_decompress_and_verify, "binary").asNondeterministic()(
            "address", "blob"
        )
        joined = salted_join(
            header_reader.parquet(f"{self.path}/records"), payloads, ["address"]
        )
        decompressed = joined.withColumn("content", content)
        payload = F.when(F.col("carries_payload"), F.col("content")).otherwise(
            F.lit(b"")
        )
        return decompressed.select(
            "warc_header", "http_header", payload.alias("payload"), "content"
        )

    def _store_payloads(self, df: DataFrame) -> None:
        blobs = (
            df.select("payload")
            .mapInArrow(_compress_payloads, "address binary, blob binary")
            .dropDuplicates(["address"])
        )
        blobs.write.option("compression", "none").parquet(f"{self.path}/payloads")

    def _store_records(self, headers: DataFrame) -> None:
        headers.write.option("compression", "zstd").parquet(f"{self.path}/records")


def header_field(header: Column, name: str) -> Column:
    """Extract a field value from a WARC or HTTP header, or null if the field is missing or empty."""
    return F.nullif(
        F.regexp_extract(
            header.cast("string"), rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1
        ),
        F.lit(""),
    )


def payload_digest(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 used in WARC headers. Every five hex digits map to four Base32 digits."""

    # Passing the hash through a higher-order function ensures it is evaluated only once.
    def to_base32(sha1: Column) -> Column:
        return F.concat(
            *(
                F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
                for start in range(1, 41, 10)
            )
        )

    digits = F.transform(F.array(F.sha1(payload)), to_base32)[0]
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_warc(records: DataFrame, path: str, records_per_file: int = 10_000) -> None:
    """Write records to a new directory as gzipped WARC files."""
    serialized = records.select(F.concat(*_RECORD_PARTS).cast("string"))
    serialized.write.options(
        lineSep=_CRLF * 2, compression="gzip", maxRecordsPerFile=records_per_file
    ).text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all WARC files under ``path``, gzipped or not. A malformed file fails the read.

    Tasks stream their files through Arrow's file systems, so files can be of any size and only individual
    records need to fit in memory.
    """
    expose_package_to_workers(spark)
    files = spark.read.format("binaryFile").load(path).select("path")
    return files.mapInArrow(
        _parse_files, ", ".join(f"{part} binary" for part in _RECORD_PARTS)
    )


def _content_address() -> Column:
    return F.unhex(F.sha2("payload", 256)).alias("address")


def _build_headers(captures: DataFrame) -> DataFrame:
    def format_header(start_line: str, fields: dict[str, Column]) -> Column:
        field_lines = (
            F.concat(F.lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        )
        return F.concat(
            F.concat_ws(_CRLF, F.lit(start_line), *field_lines), F.lit(_CRLF * 2)
        ).cast("binary")

    def build_identity_fields(capture: Column) -> tuple[Column, Column, Column]:
        id_hash = F.md5(
            F.concat_ws("/", capture["id"], capture["url"], F.hex("address"))
        )
        uuid = F.regexp_replace(
            id_hash,
            "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        )
        url = F.coalesce(F.nullif(capture["url"], F.lit("")), F.lit("about:blank"))
        for character in " \t\r\n":
            url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
        utc = F.convert_timezone(None, F.lit("UTC"), capture["date"])
        return uuid, url, F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'")

    is_revisit = F.coalesce(F.col("id") > F.col("first.id"), F.lit(False))
    identity_fields = dict(
        zip(
            ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"),
            build_identity_fields(F.struct("id", "url", "date")),
        )
    )
    revisit_fields = dict(
        zip(
            ("WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date"),
            build_identity_fields(F.col("first")),
        )
    )
    revisit_fields |= {
        "WARC-Profile": F.lit(_IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To-Page-ID": F.col("first.id"),
    }
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("bytes"),
        },
    )
    warc_fields = (
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            **identity_fields,
            "WARC-Page-ID": F.col("id"),
        }
        | {name: F.when(is_revisit, value) for name, value in revisit_fields.items()}
        | {
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.length(http_header)
            + F.when(is_revisit, 0).otherwise(F.col("bytes")),
        }
    )
    return captures.select(
        format_header("WARC/1.1", warc_fields).alias("warc_header"),
        http_header.alias("http_header"),
        "address",
        (~is_revisit).alias("carries_payload"),
    )


def _compress_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate and compress each batch's payloads, comparing bytes to detect hash collisions within the batch."""
    compressor = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        payloads_by_address: dict[bytes, bytes] = {}
        for payload in batch["payload"].to_pylist():
            if (
                payloads_by_address.setdefault(
                    hashlib.sha256(payload).digest(), payload
                )
                != payload
            ):
                raise ValueError("two payloads have the same SHA-256")
        blobs = [
            compressor.compress(payload) for payload in payloads_by_address.values()
        ]
        yield pa.record_batch(
            {
                "address": pa.array(payloads_by_address, pa.binary()),
                "blob": pa.array(blobs, pa.binary()),
            }
        )


def _decompress_and_verify(addresses: pa.Array, blobs: pa.Array) -> pa.Array:
    decompressor = zstandard.ZstdDecompressor()
    payloads = []
    for address, blob in zip(addresses.to_pylist(), blobs.to_pylist()):
        if (
            blob is None
            or hashlib.sha256(payload := decompressor.decompress(blob)).digest()
            != address
        ):
            raise ValueError(
                f"the payload sha256:{base64.b32encode(address).decode()} is missing or damaged"
            )
        payloads.append(payload)
    return pa.array(payloads, pa.binary())


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(records: list[tuple[bytes, ...]]) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(column, pa.binary()) for column in zip(*records)],
            names=_RECORD_PARTS,
        )

    records, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for record in _parse_file(path):
            records.append(record)
            if (
                buffered_bytes := buffered_bytes + sum(map(len, record))
            ) >= _BATCH_BYTES:
                yield to_record_batch(records)
                records, buffered_bytes = [], 0
    if records:
        yield to_record_batch(records)


def _parse_file(path: str) -> Iterator[tuple[bytes, bytes, bytes]]:
    with open_file(path) as stream:
        yield from _parse_stream(
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(b"\x1f\x8b")
            else stream
        )


def _parse_stream(stream: BinaryIO) -> Iterator[tuple[bytes, bytes, bytes]]:
    while header := stream.readline():
        while not header.endswith(b"\r\n\r\n") and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH_RE.search(header)
        if not header.startswith(b"WARC/") or length_match is None:
            raise ValueError(f"not a WARC header: {header[:60]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(
                f"a WARC record is cut off or longer than it says: {header[:200]!r}"
            )
        http_header, separator, _ = (
            block.partition(b"\r\n\r\n")
            if _HTTP_CONTENT_TYPE_RE.search(header)
            else (b"", b"", b"")
        )
        yield header, http_header + separator, block[len(http_header + separator) :]
