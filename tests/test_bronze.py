"""Bronze stores files byte for byte and returns the same records for any split size."""

from __future__ import annotations

import csv
import io
import os
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.clientserver import ClientServerConnection
from pyarrow import fs

from gaugelake.plans import loading
from gaugelake.runtime import setting
from gaugelake.schemas import BRONZE_COLUMNS, RAW_COLUMNS
from gaugelake.sources import bronze
from gaugelake.sources.files import (
    _read_header,
    _read_records,
    _write_with_new_timestamp,
)
from gaugelake.streaming.silver import clean_new_files
from tests.comparing import assert_same_rows
from tests.samples import frame, make_series
from tests.test_deliveries import FILE_COLUMNS, HOUR, body, files
from tests.test_jobs import ROWS_WITH_SPIKE, select_temperatures

EDGE_CASE_FILE_NAMES = [
    "my file.csv",
    "My File.csv",
    "Zähler 第二.csv",
    "_b =1+%41.csv",
    ".a*[1].csv",
    "08:15.csv",
    "plain",
]


def stored(lake) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in Path(lake.bronze.path, HOUR.folder).iterdir()
    }


def read_splits(
    content: bytes, length: int, multiline: bool
) -> tuple[set[bytes], list[bytes]]:
    headers, splits = set(), []
    for start in range(0, len(content), length):
        headers.add(_read_header(stream := io.BytesIO(content)))
        splits.append(
            _read_records(stream, start, length, multiline, content[:start].count(b'"'))
        )
    return headers, splits


def test_land_files_preserves_names_and_bytes(lake, tmp_path):
    # Synthetic files that are empty, truncated or not UTF-8.
    contents = [
        b"",
        b"a,b",
        b"\xef\xbb\xbfa\r\n",
        b"\n\n",
        b'"open',
        b"\xff\xfe\x00",
        b"a,b",
    ]
    source_files = dict(zip(EDGE_CASE_FILE_NAMES, contents))
    (source_dir := tmp_path / "_sent").mkdir()
    for name, content in (source_files | {"_SUCCESS": b""}).items():
        (source_dir / name).write_bytes(content)
    assert bronze.land_files(
        lake, bronze.load_csv_files(lake.spark, [str(source_dir)], HOUR)
    ) == [HOUR]
    assert stored(lake) == source_files

    bronze.land_files(
        lake, frame(lake.spark, FILE_COLUMNS, [(*HOUR, "plain", None)] * 2)
    )
    assert stored(lake) == source_files | {"plain": b""}
    assert [
        path.read_bytes()
        for path in Path(lake.bronze.journal, "replaced").rglob("plain")
    ] == [b"a,b"]
    bodies_df = bronze.read_bronze_bodies(lake, bronze.list_bronze_files(lake))
    assert_same_rows(bodies_df.select("name", "body"), stored(lake).items())


def test_land_files_prevents_path_traversal_and_name_collisions(lake):
    bronze.land_files(lake, files(lake.spark, {"../../x.csv": "1", "..": "2", "": "3"}))
    expected = {"..%2F..%2Fx.csv": b"1", "%..": b"2", "%": b"3"}
    assert stored(lake) == expected
    with pytest.raises(ValueError, match="no batch hour"):
        bronze.land_files(
            lake, frame(lake.spark, FILE_COLUMNS, [("../..", "00", "a.csv", "")])
        )
    with pytest.raises(ValueError, match="two different files"):
        bronze.land_files(
            lake,
            frame(
                lake.spark, FILE_COLUMNS, [(*HOUR, "a.csv", "1"), (*HOUR, "a.csv", "2")]
            ),
        )
    assert stored(lake) == expected


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from(["\n", "\r\n", "h", "é,", '"', "﻿"]), min_size=1),
    st.integers(1, 9),
)
def test_each_data_line_is_read_exactly_once_for_any_split_size(tokens, length):
    text = "".join(tokens)
    lines = [line.encode() for line in text.removeprefix("﻿").splitlines() if line]
    headers, splits = read_splits(text.encode(), length, multiline=False)
    assert headers == set(lines[:1] or [b""])
    assert [line for split in splits for line in split.splitlines() if line] == lines[
        1:
    ]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(*[st.text('a,"\n', max_size=4)] * 2)), st.integers(1, 9))
def test_records_are_not_split_at_quoted_newlines(rows, length):
    csv.writer(buffer := io.StringIO(), lineterminator="\n").writerows(
        [("x", "y"), *rows]
    )
    _, splits = read_splits(buffer.getvalue().encode(), length, multiline=True)
    assert [
        tuple(row)
        for split in splits
        for row in csv.reader(io.StringIO(split.decode()))
    ] == rows


def test_multiline_rows_round_trip_across_multiple_partitions(lake):
    rng = random.Random(0)
    # Synthetic text, sampled from the characters that CSV treats specially.
    tokens = [",", '"', "\\", " ", "\t", "\n", "\r", "\r\n", "#", "null", "é", "第"]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randint(0, 4))) or None for _ in RAW_COLUMNS]
        for _ in range(400)
    ]
    rows += [[None] * 6, list(RAW_COLUMNS)]
    loading.land(
        lake, frame(lake.spark, BRONZE_COLUMNS, [[*row, *HOUR] for row in rows])
    )
    with setting(lake.spark, "spark.sql.files.maxPartitionBytes", "4000"):
        bronze_df = bronze.read_bronze_rows(
            lake, bronze.list_bronze_files(lake)
        ).select(*RAW_COLUMNS)
        assert bronze_df.selectExpr("spark_partition_id()").distinct().count() > 1
        assert_same_rows(bronze_df, rows)


def test_stream_handles_varying_headers_and_replaced_or_emptied_files(lake):
    rows_by_file = {
        name: make_series(name, [1.0, 2.0]) for name in EDGE_CASE_FILE_NAMES
    }
    headers = [
        list(RAW_COLUMNS)[::-1],
        ["device_id", "battery", "temp_c", "event_time"],
        list(RAW_COLUMNS),
    ]
    bodies = {
        name: body(rows, headers[i % 3])
        for i, (name, rows) in enumerate(rows_by_file.items())
    }
    bronze.land_files(
        lake,
        files(
            lake.spark,
            bodies | {"headless.csv": body(ROWS_WITH_SPIKE).partition("\n")[2]},
        ),
    )
    clean_new_files(lake).awaitTermination()
    assert_same_rows(
        select_temperatures(lake.readings()),
        [row for rows in rows_by_file.values() for row in rows],
    )

    rows_by_file |= {"plain": [], "my file.csv": ROWS_WITH_SPIKE}
    bronze.land_files(
        lake, files(lake.spark, {"plain": "", "my file.csv": body(ROWS_WITH_SPIKE)})
    )
    clean_new_files(lake).awaitTermination()
    assert_same_rows(
        select_temperatures(lake.readings()),
        [row for rows in rows_by_file.values() for row in rows],
    )


def test_unchanged_file_is_not_reread_when_late_file_arrives(lake):
    loading.run_silver(
        lake,
        bronze.land_files(lake, files(lake.spark, {"a.csv": body(ROWS_WITH_SPIKE)})),
    )
    first_path = Path(lake.bronze.path, HOUR.folder, "a.csv")
    original_mtime_ns = first_path.stat().st_mtime_ns
    # Change the content but keep the size and mtime, so the file appears unchanged.
    first_path.write_text(body(ROWS_WITH_SPIKE).replace("007", "008"))
    os.utime(first_path, ns=(original_mtime_ns, original_mtime_ns))
    report = loading.run_silver(
        lake,
        bronze.land_files(
            lake, files(lake.spark, {"b.csv": body(ROWS_WITH_SPIKE[:1])})
        ),
    )
    assert (report.loaded_files, report.raw) == (1, 1)
    assert_same_rows(
        select_temperatures(lake.readings()), ROWS_WITH_SPIKE + ROWS_WITH_SPIKE[:1]
    )


def test_driver_py4j_calls_do_not_scale_with_file_count(
    spark, tmp_path, monkeypatch, lake
):
    original_send = ClientServerConnection.send_command
    commands = []

    def count_py4j_calls(file_count: int) -> int:
        isolated_lake = type(lake)(
            spark, str(tmp_path / f"{file_count}-files"), by_device=False
        )
        batches = [
            files(
                spark,
                {f"{i}.csv": body(ROWS_WITH_SPIKE[:size]) for i in range(file_count)},
            )
            for size in (1, 2)
        ]
        commands.clear()
        for batch_df in batches:
            loading.run_silver(
                isolated_lake, bronze.land_files(isolated_lake, batch_df)
            )
        assert isolated_lake.readings().count() == 2 * file_count
        return sum(command.startswith("c") for command in commands)

    monkeypatch.setattr(
        ClientServerConnection,
        "send_command",
        lambda conn, cmd: commands.append(cmd) or original_send(conn, cmd),
    )
    assert count_py4j_calls(1) + 100 > count_py4j_calls(400)


def test_replacement_gets_newer_mtime_on_filesystem_with_one_second_resolution(
    tmp_path,
):
    def get_coarse_file_info(path: str) -> SimpleNamespace:
        return SimpleNamespace(mtime_ns=int(os.stat(path).st_mtime) * 10**9)

    fake_fs = SimpleNamespace(
        open_output_stream=fs.LocalFileSystem().open_output_stream,
        get_file_info=get_coarse_file_info,
    )
    first = str(tmp_path / "first")
    second = str(tmp_path / "second")
    _write_with_new_timestamp(fake_fs, first, b"20.5", None)
    _write_with_new_timestamp(
        fake_fs, second, b"20.6", get_coarse_file_info(first).mtime_ns
    )
    assert (
        get_coarse_file_info(second).mtime_ns > get_coarse_file_info(first).mtime_ns
        and Path(second).read_bytes() == b"20.6"
    )
