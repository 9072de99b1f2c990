"""Small inputs for the tests. Every reading, file and document here is made up, and many are broken on purpose."""

from __future__ import annotations

import csv
import io
import json
import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gaugelake.operators.cleaning import with_calendar_columns
from gaugelake.queries.extracts import EXTRACT_SCHEMAS
from gaugelake.schemas import (
    BRONZE_COLUMNS,
    NOTIFICATION_COLUMNS,
    RAW_COLUMNS,
    READING_COLUMNS,
    Columns,
)

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    NOTIFICATION_COLUMNS["records"]: pa.list_(
        pa.struct([("bucket", pa.string()), ("object_key", pa.string())])
    ),
}

EDGE_CASE_DEVICES = ["007", "7", "dev-001", "DEV-001", "dev-001 ", " ", "gw1/dev:2=3%a"]
EDGE_CASE_LOCATIONS = [
    "Mill",
    " mill ",
    "Yard, North",
    'The "Old" Hall\\B',
    "Ombrül 第二",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "junk",
    "2024-02-30T08:00:00",
    "2024-03-01T24:00:00",
    "2024-03-01T08:00:60",
    "2024-03-01 08:00:00",
    "2024-3-01T08:00:00",
    " 2024-03-01T08:00:00",
    "2024-03-01T08:00",
    "2024-03-01T08:00:00+18:01",
    "2024-03-01T08:00:00.1234567",
    "2024-03-01T08:00:00z",
    "2024-03-01T08:00:00+0200",
    "2024-02-30T08:00:00Z",
]
ZONED_TIMESTAMPS = [
    "2024-03-01T08:00:00Z",
    "2024-03-01T08:00:00.25",
    "2024-03-01T01:00:00+02:00",
    "2024-02-29T23:59:59.000001-18:00",
]
EXTREME_TIMESTAMPS = [
    "0001-01-01T00:00:00",
    "1969-12-31T23:59:59",
    "9999-12-31T23:59:59",
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "n/a",
    "null",
    "NaN",
    "Infinity",
    "-Infinity",
    "1,5",
    "21 °C",
    "1.5d",
    "1_0",
    "0x10",
]
EDGE_CASE_NUMBERS = [
    *INVALID_NUMBERS,
    "1e999",
    "\t21",
    " 21.5 ",
    "+21.50",
    "2.15e1",
    "21.",
    ".5",
    "-127",
]
EDGE_CASE_BODIES = [
    "",
    " \n",
    "[]\n",
    "[",
    "upload interrupted",
    "7",
    '"text"',
    "null",
    '[{"anomaly_count": 2}] junk',
    "[{'anomaly_count': 2}]",
    '[{"anomaly_count": 2},]',
    '[{"anomaly_count": 2}], [{"anomaly_count": 3}]',
    '[3, null, "x", [{"anomaly_count": 2}]]',
    '{"year": 2024, "month": 2, "day": 29, "hour": 1, "anomaly_count": 7}',
    '[{"anomaly_count": 2}, {"anomaly_count": -2}]',
    '[{"year": "2024", "month": 2.0, "day": 29, "hour": 3000000000, "Anomaly_Count": 4}]',
    '[{"year": 2024, "month": 2, "day": 30, "hour": 1, "anomaly_count": 1}]',
    '[{"year": 2024, "month": 2, "day": 29, "hour": 24}]',
]
EDGE_CASE_COUNTS = [None, "3", "2.9", "many", 2.9, -2.9, -4, True, [1], 1e2]


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


START = at("2024-02-29 23:00")


def at_minute(minutes: float) -> datetime:
    """Return ``START`` plus the given number of minutes."""
    return START + timedelta(minutes=minutes)


def make_arrow_table(columns: Columns, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def frame(spark: SparkSession, columns: Columns, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows``, padding short rows with nulls."""
    return spark.createDataFrame(make_arrow_table(columns, rows))


def readings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a silver DataFrame from ``(time, device, temp, humidity, vibration, location)`` rows.

    Omitted trailing fields default to null.
    """
    return with_calendar_columns(frame(spark, READING_COLUMNS, rows))


def make_series(
    device: str, values: Iterable[float | None], first_minute: int = 0
) -> list[tuple]:
    """Build temperature readings for a device at one-minute intervals."""
    return [
        (at_minute(first_minute + offset), device, value)
        for offset, value in enumerate(values)
    ]


def raw(spark: SparkSession, batch_hour: str, rows: Iterable[Sequence]) -> DataFrame:
    """The text form of typed rows, filed under a batch hour such as ``2024-03-01T01``."""
    return frame(
        spark, BRONZE_COLUMNS, [(*as_text(row), *batch_hour.split("T")) for row in rows]
    )


def as_text(row: Sequence) -> list[str | None]:
    fields = [
        value.strftime("%Y-%m-%dT%H:%M:%S") if isinstance(value, datetime) else value
        for value in row
    ]
    return [None if value is None else str(value) for value in fields] + [None] * (
        len(RAW_COLUMNS) - len(fields)
    )


def make_edge_case_history(seed: int = 1) -> list[tuple]:
    """Generate minute-aligned readings around several midnights, so they fall exactly on every time boundary."""
    rng, rows = random.Random(seed), []

    def generate_metrics(base_temp: float) -> list[float | None]:
        temp = base_temp + rng.gauss(0, 0.5)
        metrics = [
            round(temp, 2),
            round(110 - 2.5 * temp + rng.gauss(0, 1), 2),
            round(rng.uniform(1, 1.4), 3),
        ]
        with_spikes = [
            round(value * rng.choice([0.2, 3.5]), 2) if rng.random() < 0.03 else value
            for value in metrics
        ]
        return [
            (
                rng.choice([None, math.nan, math.inf, -math.inf])
                if rng.random() < 0.04
                else value
            )
            for value in with_spikes
        ]

    minute_ranges = [
        range(-48 * 60 - 10, -48 * 60 + 10),
        range(-23 * 60 - 20, -23 * 60 + 20),
        range(20, 100),
        range(159, 185),
    ]
    minute_offsets = [
        offset for minute_range in minute_ranges for offset in minute_range
    ]
    for i, device in enumerate(EDGE_CASE_DEVICES):
        location = EDGE_CASE_LOCATIONS[0]
        for offset in minute_offsets:
            location = (
                rng.choice(EDGE_CASE_LOCATIONS) if rng.random() < 0.03 else location
            )
            metrics = generate_metrics(20 + i + (2 if offset > 60 else 0))
            metrics[0] = 70.0 + i if offset in (58, 63) else metrics[0]
            if rng.random() < 0.9:
                rows.append((at_minute(offset), device, *metrics, location))
    rows += [
        (
            at_minute(rng.choice(minute_offsets)),
            "dev-000",
            *generate_metrics(24),
            rng.choice(EDGE_CASE_LOCATIONS),
        )
        for _ in range(600)
    ]
    rows += [
        (at_minute(offset), "frozen", 0.1, None, 1.5 if offset != 55 else 1.6, "Mill")
        for offset in minute_offsets
    ]
    rows += [
        (at_minute(80), "frozen", 0.1, None, 1.7, "Mill"),
        (at_minute(0), "single", 5.0, 5.0, 5.0, None),
    ]
    rows += [
        (
            at_minute(day * 24 * 60),
            "sparse",
            80.0 if day == -1 else 20.0,
            50.0,
            1.0,
            "Mill",
        )
        for day in (-4, -1, 0)
    ]
    rows += [
        (at_minute(55 + offset), "young", 20.0 + 60 * offset, 50.0, None, "Mill")
        for offset in range(2)
    ]
    rows += [
        (
            at_minute(50 + offset),
            "patchy",
            20.0,
            50.0 if offset in (3, 16) else None,
            1.0,
            None,
        )
        for offset in range(26)
    ]
    rows += [(at_minute(0), "sparse", 20.0, 50.0, 1.0, "Mill")] * 12
    rows += [
        (
            at_minute(offset),
            "collinear",
            20.0 + offset,
            50.0 - offset,
            1.0 + offset % 2,
            None,
        )
        for offset in range(12)
    ]
    rows += [
        (
            at_minute(offset),
            "lopsided",
            1e9 if offset == 7 else 20.0 + offset % 2 / 100,
            None,
            None,
            None,
        )
        for offset in range(30)
    ]
    return rows + rng.sample(rows, 60)


def make_edge_case_raw_rows(history: list[tuple], seed: int = 2) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for hour in range(1, 7):
        batch_time = at("2024-03-02 00:00") + timedelta(hours=hour * hour)
        new_rows = [
            (
                batch_time - timedelta(minutes=minutes_ago),
                device,
                round(rng.gauss(24, 1), 2),
                round(rng.gauss(50, 3), 1),
                1.25,
                "Mill",
            )
            for device in [
                "dev-000",
                "dev-000",
                "new",
                "frozen",
                *EDGE_CASE_DEVICES[hour:],
            ]
            for minutes_ago in (61, 60, *range(-1, 12))
        ]
        resent_rows = rng.sample(history, 12) + history[:3]
        for row in map(as_text, new_rows + resent_rows + new_rows[:4]):
            for position, choices in enumerate(
                [
                    INVALID_TIMESTAMPS + ZONED_TIMESTAMPS,
                    [None, ""],
                    *[EDGE_CASE_NUMBERS] * 3,
                    EDGE_CASE_LOCATIONS,
                ]
            ):
                row[position] = (
                    rng.choice(choices) if rng.random() < 0.06 else row[position]
                )
            rows.append(
                (*row, batch_time.strftime("%Y-%m-%d"), batch_time.strftime("%H"))
            )
    rows += [
        (timestamp, "dev-001", "1", "2", "3", None, "2024-03-02", "01")
        for timestamp in INVALID_TIMESTAMPS + ZONED_TIMESTAMPS
    ]
    rows += [
        ("2000-01-01T00:00:00", "reset", text, "2", "3", None, "2024-03-02", "01")
        for text in EDGE_CASE_NUMBERS
    ]
    rows += [
        (timestamp, "reset", "1", "2", "3", None, "2024-03-02", "04")
        for timestamp in EXTREME_TIMESTAMPS
    ]
    return rows + [("junk", None, None, None, None, None, "2024-03-04", "00")]


def make_csv_text(
    header: Sequence[str],
    rows: Iterable[Sequence],
    line_ending: str = "\n",
    quoting: int = csv.QUOTE_MINIMAL,
) -> str:
    """Return CSV text with the given header. Input rows must be in ``RAW_COLUMNS`` order."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
    writer.writerow(header)
    writer.writerows(
        [dict(zip(RAW_COLUMNS, row)).get(name, "extra") for name in header]
        for row in rows
    )
    return buffer.getvalue()


def make_edge_case_uploads(rows: list[tuple], seed: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    column_names = list(RAW_COLUMNS)
    headers = [
        column_names,
        column_names[::-1],
        [*column_names[:5], "battery_v", "location"],
        column_names[:5],
        ["ts", "device", *column_names[2:]],
        [name.upper() for name in column_names],
    ]
    bodies = [
        make_csv_text(header, rng.sample(rows[:130], 15), line_ending, quoting)
        for header in headers
        for line_ending, quoting in (("\n", csv.QUOTE_MINIMAL), ("\r\n", csv.QUOTE_ALL))
    ]
    standard_csv = bodies[0]
    short_row = "2024-03-02T00:50:00,dev-001,2"
    long_row = '2024-03-02T00:51:00,dev-001,1,2,3,"a,b",c,d'
    bodies += [
        "",
        "\r\n\n",
        make_csv_text(column_names, []),
        standard_csv.partition("\n")[2],
        "\n\r\n" + standard_csv + standard_csv,
        f"{standard_csv}\n,\n{long_row}\n{short_row}",
    ]
    uploads = [
        (
            100 - i,
            f"bronze/dt=2024-03-02/hour=0{i % 2}/file-{i}.csv",
            at("2024-03-02 00:55") + timedelta(minutes=i),
            body,
        )
        for i, body in enumerate(bodies)
    ]
    late_csv = make_csv_text(
        column_names, [("2024-02-01T00:00:00", "dev-001", "1", "2", "3", "Mill")]
    )
    reuploads = [
        (uploads[0][1], late_csv),
        (uploads[0][1], bodies[2]),
        (uploads[1][1], ""),
        (uploads[12][1], standard_csv),
        (uploads[3][1], late_csv),
    ]
    return uploads + [
        (200 + i, key, at("2024-03-02 05:00"), body)
        for i, (key, body) in enumerate(reuploads)
    ]


def make_edge_case_documents(seed: int = 4) -> list[tuple]:
    rng = random.Random(seed)
    bodies = list(EDGE_CASE_BODIES)
    for _ in range(100):
        counts = [
            rng.choice(EDGE_CASE_COUNTS) if rng.random() < 0.2 else rng.randint(0, 5)
            for _ in range(rng.randint(1, 4))
        ]
        hourly_summaries = [
            {
                "year": 2024,
                "month": 2,
                "day": 29,
                "hour": rng.randint(0, 5),
                "anomaly_count": count,
            }
            for count in counts
        ]
        bodies.append(json.dumps(hourly_summaries, indent=rng.choice([None, 2])))
    hourly_keys = [
        f"gold_summary/dt=2024-02-29/hour={hour}/summary.json"
        for hour in ("00", "23", "7")
    ]
    keys = ["gold_summary/summary.json"] * 3 + hourly_keys
    buckets = ["central"] * 3 + ["Central", "east"]
    version_ids = rng.sample(range(1000), len(bodies))
    write_times = [
        at_minute(rng.randint(-8, 8) * 120 + rng.choice([55, 60, 60 + 1e-7]))
        for _ in bodies
    ]
    return [
        (version_id, rng.choice(buckets), rng.choice(keys), written_at, body)
        for version_id, written_at, body in zip(version_ids, write_times, bodies)
    ]


def make_edge_case_notifications(documents: list[tuple], seed: int = 5) -> list[tuple]:
    rng, notifications = random.Random(seed), []
    for notification_id, (_, bucket, key, written_at, _) in enumerate(
        rng.sample(documents, 70)
    ):
        record = {"bucket": bucket, "object_key": key}
        null_bucket_record = {"bucket": None, "object_key": key}
        url_encoded_record = {"bucket": bucket, "object_key": key.replace("/", "%2F")}
        records = rng.choice(
            [[record]] * 8
            + [
                None,
                [],
                [None],
                [null_bucket_record, record],
                [record, null_bucket_record],
                [url_encoded_record],
            ]
        )
        notifications.append(
            (
                notification_id,
                written_at
                + timedelta(seconds=rng.choice([-1, 0, 5, 600, 600.000001, 7200])),
                records,
            )
        )
    return notifications + notifications[:9]


def write_edge_case_extracts(output_dir: Path) -> None:
    """Write all six extracts as small Parquet files that cover edge cases."""
    history = make_edge_case_history()
    documents = make_edge_case_documents()
    rng = random.Random(6)
    raw_rows = make_edge_case_raw_rows(history)
    reviews = [
        *rng.sample(history, 120),
        (at_minute(90), "unknown", 500.0, None, math.nan, None),
    ]
    tables = {
        "silver_history": [
            (*row, row[0].year, row[0].month, row[0].day, row[0].hour)
            for row in history
        ],
        "bronze_readings": raw_rows,
        "bronze_files": make_edge_case_uploads(raw_rows),
        "summary_files": documents,
        "storage_notices": make_edge_case_notifications(documents),
        "reviewed_readings": [
            (review_id, *row, rng.choice([True, False, False, None]))
            for review_id, row in enumerate(reviews)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(EXTRACT_SCHEMAS[name], rows),
            output_dir / f"{name}.parquet",
        )


def write_empty_extracts(output_dir: Path) -> None:
    for name, columns in EXTRACT_SCHEMAS.items():
        pq.write_table(make_arrow_table(columns, []), output_dir / f"{name}.parquet")
