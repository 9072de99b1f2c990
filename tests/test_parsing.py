"""Tests for parsing text into typed values. All inputs are synthetic, and most are deliberately malformed."""

from __future__ import annotations

import csv
import json
import random

from pyspark.sql import functions as F

from gaugelake.functions.parsing import (
    split_csv_fields,
    csv_value,
    parse_number,
    parse_time,
    parse_zoned_time,
)
from gaugelake.operators import alerts, cleaning, summaries, uploads
from gaugelake.queries.extracts import EXTRACT_SCHEMAS
from gaugelake.schemas import RAW_COLUMNS
from tests.comparing import assert_same_rows
from tests.samples import (
    INVALID_TIMESTAMPS,
    INVALID_NUMBERS,
    EDGE_CASE_BODIES,
    at,
    make_csv_text,
    frame,
    raw,
)


def apply_parser(spark, parser, texts):
    return frame(spark, {"text": "string"}, [(text,) for text in texts]).select(
        "text", parser(F.col("text"))
    )


def test_parse_time_accepts_only_the_exact_format(spark):
    cases = dict.fromkeys(
        [
            *INVALID_TIMESTAMPS,
            "2024-03-01T08:00:00Z",
            "2024-03-01T08:00:00\n",
            "0000-01-01T00:00:00",
            "２024-03-01T08:00:00",
        ]
    )
    # The second timestamp falls in a daylight saving gap in the session time zone.
    cases |= {
        text: at(text)
        for text in (
            "2024-02-29T23:59:59",
            "2024-03-10T02:30:00",
            "1500-03-01T00:00:00",
        )
    }
    assert_same_rows(apply_parser(spark, parse_time, cases), cases.items())


def test_parse_zoned_time_handles_offsets_and_fractional_seconds(spark):
    cases = dict.fromkeys(INVALID_TIMESTAMPS) | {
        "2024-03-01T08:00:00": at("2024-03-01 08:00"),
        "2024-03-01T08:00:00Z": at("2024-03-01 08:00"),
        "2024-03-01T08:00:00.25": at("2024-03-01 08:00:00.250"),
        "2024-03-01T01:00:00+02:00": at("2024-02-29 23:00"),
        "2024-03-01T08:00:00.000001-18:00": at("2024-03-02 02:00:00.000001"),
    }
    assert_same_rows(apply_parser(spark, parse_zoned_time, cases), cases.items())


def test_parse_number_accepts_only_finite_decimals(spark):
    cases = dict.fromkeys([*INVALID_NUMBERS, "1e999", "\t1", "1\n", ".", "٣"])
    cases |= {
        " 1.5 ": 1.5,
        "+2": 2.0,
        "1e2": 100.0,
        "-.5E-1": -0.05,
        "7.": 7.0,
        "-127": -127.0,
    }
    assert_same_rows(apply_parser(spark, parse_number, cases), cases.items())


def test_csv_splitting_matches_stdlib(spark):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices('a,"\\ é', k=rng.randint(0, 5))) for _ in range(3)]
        for _ in range(300)
    ]
    records.append(['"' * 5000, "x," * 5000, ""])
    lines = [
        make_csv_text(record, [], "", quoting)
        for record in records
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    ]
    parsed_df = apply_parser(
        spark, lambda line: F.transform(split_csv_fields(line), csv_value), lines
    )
    assert_same_rows(
        parsed_df,
        [
            (line, [field or None for field in next(csv.reader([line]))])
            for line in lines
        ],
    )


def test_large_upload_is_parsed_in_chunks_without_losing_rows(spark, monkeypatch):
    monkeypatch.setattr(uploads, "LINES_PER_PIECE", 4)
    rows_by_size = {
        size: [(f"time-{i}", "dev-001", "1", "2", "3", "a,b") for i in range(size)]
        for size in (0, 4, 5, 23)
    }
    upload_rows = [
        (size, "key", None, make_csv_text(list(RAW_COLUMNS)[::-1], rows))
        for size, rows in rows_by_size.items()
    ]
    files_df = frame(spark, EXTRACT_SCHEMAS["bronze_files"], upload_rows)
    assert (
        uploads.split_uploads_into_chunks(files_df, ["upload_id"]).count()
        == 1 + 1 + 2 + 6
    )
    assert_same_rows(
        uploads.parse_upload_rows(files_df).drop("added"),
        [(size, *row) for size, rows in rows_by_size.items() for row in rows],
    )
    assert_same_rows(
        uploads.audit(files_df),
        [(size, "key", "compatible", size, 0, 0, size < 23) for size in rows_by_size],
    )


def test_cleaning_keeps_duplicates_whitespace_ids_and_rows_without_metrics(spark):
    event_time = "2024-02-29T23:20:00"
    raw_df = raw(
        spark,
        "2024-03-01T00",
        [
            (event_time, " ", "x"),
            (event_time, " ", "x"),
            (event_time, ""),
            (event_time, None),
            ("junk", "dev-1"),
            (None, ""),
        ],
    )
    assert_same_rows(
        cleaning.to_silver(raw_df),
        [(at(event_time), " ", None, None, None, None, 2024, 2, 29, 23)] * 2,
    )
    reasons = ["missing_device", "missing_device", "bad_time", "missing_time"]
    assert_same_rows(
        cleaning.rejected(raw_df).select("reason"), [(reason,) for reason in reasons]
    )


def test_json_validation_matches_stdlib(spark):
    def is_invalid(body):
        try:
            json.loads(body)
        except json.JSONDecodeError:
            return bool(body.strip())
        return False

    valid_body = json.dumps([{"hour": 1, "anomaly_count": 12}, {"note": "a ], b"}])
    truncated_bodies = [valid_body[:end] for end in range(len(valid_body) + 1)]
    bodies = (
        EDGE_CASE_BODIES
        + truncated_bodies
        + [valid_body + suffix for suffix in ("]", ",", " 1", "\n")]
    )
    documents_df = frame(
        spark, {"text": "string", "body": "string"}, [(body, body) for body in bodies]
    )
    assert_same_rows(
        summaries.parse(documents_df).select("text", "invalid"),
        [(body, is_invalid(body)) for body in bodies],
    )


def test_anomaly_totals_and_alert_status(spark):
    cases = {
        "[]": 0,
        "": 0,
        "{oops": 0,
        '[{"anomaly_count":2},{"anomaly_count":3}]': 5,
        '[{"hour":1},{"anomaly_count":4}]': 4,
        '[{"anomaly_count":"3"},{"anomaly_count":2.9},{"anomaly_count":"1e1"}]': 15,
        '[{"anomaly_count":2},{"anomaly_count":-2.9}]': 0,
        '[{"anomaly_count":-1}]': -1,
        '[{"anomaly_count":null},{"anomaly_count":true},{"anomaly_count":"many"},{"anomaly_count":1e30}]': 0,
        '[{"anomaly_count":9007199254740993}]': 9007199254740993,
        ' {"anomaly_count":7}': 7,
        '[{"anomaly_count":1,"anomaly_count":8}]': 8,
    }
    documents_df = frame(
        spark,
        dict.fromkeys(("bucket", "object_key", "body"), "string"),
        [("b", body, body) for body in cases],
    )
    columns = ("object_key", "anomalies", "status", "subject", "message")
    status_df = alerts.with_alert_status(
        summaries.compute_document_totals(documents_df)
    ).select(*columns)
    assert_same_rows(
        status_df,
        [
            (
                (
                    body,
                    total,
                    "ALERT",
                    alerts.ALERT_SUBJECT,
                    f"{total} anomalies detected in b/{body}",
                )
                if total > 0
                else (body, total, "OK", None, None)
            )
            for body, total in cases.items()
        ],
    )
