"""Tests that the WARC archive round-trips records losslessly and deduplicates payloads."""

from __future__ import annotations

import base64
import gzip
import hashlib
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.sql import functions as F

from gaugelake.llm.warc import Archive, header_field, read_warc, write_warc
from gaugelake.runtime import setting
from tests.comparing import assert_same_rows
from tests.llm.corpus import table, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages, including a body that mimics a record boundary and a URL that mimics a header field.
ROWS = [
    (7, "http://b.example/", "<p>café</p>"),
    (3, "http://a.example/", "<p>café</p>"),
    (
        9,
        "http://c.example/ x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (4, None, None),
    (5, "", ""),
    (None, "http://d.example/", "<p>café</p>"),
    (8, "http://long.example/", "<p>é</p>" * 400_000),
]


def stored(spark, tmp_path, rows, **options) -> Archive:
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.store_pages(
        with_conflicting_columns(
            table(spark, PAGES_SCHEMA, rows), "payload", "address"
        ),
        **options,
    )
    return archive


def fields(records_df, *field_names):
    return records_df.select(
        *(header_field(F.col("warc_header"), name) for name in field_names)
    )


def test_deduplicates_payloads_and_revisits_refer_to_smallest_id(spark, tmp_path):
    records_df = stored(spark, tmp_path, [*ROWS, ROWS[0]]).records()
    responses = [(id, "response", None) for id in ("3", "9", "4", "8", None)]
    revisits = [("7", "revisit", "3"), ("7", "revisit", "3"), ("5", "revisit", "4")]
    assert_same_rows(
        fields(records_df, "WARC-Page-ID", "warc-type", "WARC-Refers-To-Page-ID"),
        responses + revisits,
    )
    assert pq.read_table(tmp_path / "archive" / "payloads").num_rows == 4
    references = fields(records_df, "WARC-Record-ID", "WARC-Refers-To").collect()
    assert {refers_to for _, refers_to in references if refers_to} <= {
        record_id for record_id, refers_to in references if not refers_to
    }

    for row in records_df.collect():
        header = dict(
            line.split(": ", 1) for line in row.warc_header.decode().split("\r\n")[1:-2]
        )
        html = next(
            html
            for id, _, html in ROWS
            if str(id) == header.get("WARC-Page-ID", "None")
        )
        assert row.content == (html or "").encode()
        assert row.payload == (
            row.content if header["WARC-Type"] == "response" else b""
        )
        assert int(header["Content-Length"]) == len(row.http_header) + len(row.payload)
        assert (
            header["WARC-Payload-Digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(row.content).digest()).decode()
        )


def test_payloads_below_min_revisit_bytes_are_responses_and_dates_are_utc(
    spark, tmp_path, crowded
):
    fetched_at = F.lit(datetime(2024, 3, 1, 1, 2, 3, tzinfo=timezone.utc))
    rows = [(id, None, html) for id, html in enumerate(["ab"] * 2 + ["abc"] * 30)]
    records_df = stored(
        spark, tmp_path, rows, min_revisit_bytes=3, fetched_at=fetched_at
    ).records()
    expected = [
        (record_type, "2024-03-01T01:02:03Z", "about:blank")
        for record_type in ["response"] * 3 + ["revisit"] * 29
    ]
    assert_same_rows(
        fields(records_df, "WARC-Type", "WARC-Date", "WARC-Target-URI"), expected
    )


def test_warc_files_round_trip_byte_for_byte(spark, tmp_path):
    # Synthetic records in the style of a third-party crawler, with one gzip member per record.
    blocks = [
        (b"text/plain", b"a\r\n\r\nb"),
        *[(b"application/http", b"HTTP/1.0 200 OK\r\nx:  Y\r\n\r\n\xff\x00")] * 2,
    ]
    originals = [
        b"WARC/1.0\r\ncontent-type:%s\r\nCONTENT-LENGTH:  %d\r\n\r\n%s\r\n\r\n"
        % (content_type, len(block), block)
        for content_type, block in blocks
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, originals)))
    archive = Archive(spark, str(tmp_path / "imported"))
    archive.store_records(read_warc(spark, str(tmp_path / "crawl.warc.gz")))
    assert pq.read_table(tmp_path / "imported" / "payloads").num_rows == 2
    write_warc(archive.records(), str(tmp_path / "out"), records_per_file=1)
    assert sorted(
        filter(
            None,
            (
                gzip.decompress(file.read_bytes())
                for file in (tmp_path / "out").glob("part-*")
            ),
        )
    ) == sorted(originals)

    records_df = stored(spark, tmp_path, ROWS).records().drop("content")
    write_warc(records_df, str(tmp_path / "pages"))
    assert sorted(read_warc(spark, str(tmp_path / "pages")).collect()) == sorted(
        records_df.collect()
    )


def test_streams_files_exceeding_binary_file_max_length(spark, tmp_path):
    # Synthetic records whose total size spans several read buffers.
    payloads = [b"%04d" % i * 50_000 for i in range(100)]
    records = (
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(payload), payload)
        for payload in payloads
    )
    (tmp_path / "crawl 100%.warc").write_bytes(b"".join(records))
    with setting(spark, "spark.sql.sources.binaryFile.maxLength", "1000000"):
        result_df = read_warc(spark, str(tmp_path)).select(F.md5("payload"))
        assert_same_rows(
            result_df, [(hashlib.md5(payload).hexdigest(),) for payload in payloads]
        )


def test_raises_on_corrupt_payload_or_truncated_file(spark, tmp_path):
    archive = stored(spark, tmp_path, ROWS[:1])
    payloads = pq.read_table(tmp_path / "archive" / "payloads")
    # Simulate corruption with an archive copy whose payload is replaced, then with a truncated file.
    (tmp_path / "forged" / "payloads").mkdir(parents=True)
    (tmp_path / "forged" / "records").symlink_to(f"{archive.path}/records")
    pq.write_table(
        payloads.set_column(1, "blob", pa.array([zstandard.compress(b"other")])),
        tmp_path / "forged/payloads/0.parquet",
    )
    with pytest.raises(Exception, match="missing or damaged"):
        Archive(spark, str(tmp_path / "forged")).records().collect()
    (tmp_path / "short.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 10\r\n\r\nabc")
    with pytest.raises(Exception, match="cut off"):
        read_warc(spark, str(tmp_path / "short.warc")).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert stored(spark, tmp_path, []).records().count() == 0


def test_records_with_skewed_payload_are_read_across_multiple_partitions(
    spark, tmp_path, crowded
):
    rows = [
        (id, "http://a.example/", "same" if id % 10 else f"page {id}")
        for id in range(300)
    ]
    archive = Archive(spark, str(tmp_path / "archive"))
    select_exprs = (
        "cast(page_id AS string) AS warc_header",
        "url AS http_header",
        "html AS payload",
    )
    archive.store_records(
        table(spark, "page_id bigint, url string, html string", rows, 12).selectExpr(
            *select_exprs
        )
    )
    actual = (
        archive.records()
        .selectExpr("cast(content AS string) AS html", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row.html for row in actual) == sorted(html for *_, html in rows)
    assert len({row.task for row in actual if row.html == "same"}) > 1
