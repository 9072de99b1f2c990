"""Test that table writes never lose or duplicate rows, regardless of where they are interrupted."""

from __future__ import annotations

from itertools import count
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from gaugelake import Lake
from gaugelake.runtime import measure
from gaugelake.sources.table import IncompleteCommitError
from tests.comparing import assert_same_rows
from tests.samples import frame
from tests.stops import Stopped, stop_at

COLUMNS = {"value": "int", "part": "string"}
OLD_ROWS = [(1, "01"), (2, "02"), (3, "03")]
NEW_ROWS = [(4, "02"), (5, "04")]

WRITE_CASES = {
    "append": (lambda table, df: table.append(df, ["change"]), OLD_ROWS + NEW_ROWS),
    "replace": (
        lambda table, df: table.replace(
            df, ["part=02", "part=03", "part=04"], ["change"]
        ),
        OLD_ROWS[:1] + NEW_ROWS,
    ),
    "overwrite": (lambda table, df: table.overwrite(df, ["change"]), NEW_ROWS),
}


def filled(lake: Lake, name: str):
    table = lake.table(name, COLUMNS, ["part"])
    table.append(frame(lake.spark, COLUMNS, OLD_ROWS))
    return table


@pytest.mark.parametrize("kind", WRITE_CASES)
def test_write_interrupted_at_any_step_commits_exactly_once(lake, kind):
    write, expected = WRITE_CASES[kind]
    new_df = frame(lake.spark, COLUMNS, NEW_ROWS)
    for step in count():
        table = filled(lake, f"stop-{step}")
        try:
            with stop_at(step):
                write(table, new_df)
        except Stopped:
            if not table.has("change"):
                assert_same_rows(table.read(), OLD_ROWS)
                write(table, new_df)
            assert_same_rows(table.read(), expected)
        else:
            assert step > 3
            break


def test_move_interrupted_at_any_step_leaves_each_row_in_one_table(lake):
    for step in count():
        source = filled(lake, f"from-{step}")
        target = filled(lake, f"to-{step}")
        try:
            with stop_at(step):
                source.move_to(target, ["part=01", "part=02"])
        except Stopped:
            source.move_to(target, ["part=01", "part=02"])
            assert_same_rows(source.read(), OLD_ROWS[2:])
            assert_same_rows(target.read(), OLD_ROWS + OLD_ROWS[:2])
        else:
            assert step >= 6
            break


def test_read_raises_until_incomplete_commit_is_recovered(lake):
    table = filled(lake, "table")
    with pytest.raises(Stopped), stop_at(touching="table/part=04"):
        table.replace(frame(lake.spark, COLUMNS, NEW_ROWS))
    with pytest.raises(IncompleteCommitError):
        table.read()
    table.recover()
    assert_same_rows(table.read(), [OLD_ROWS[0], OLD_ROWS[2], *NEW_ROWS])


def test_row_count_mismatch_or_failed_write_leaves_table_unchanged(lake):
    table = filled(lake, "table")
    with pytest.raises(RuntimeError, match="expected 3"):
        table.replace(frame(lake.spark, COLUMNS, NEW_ROWS), expected_rows=3)
    with pytest.raises(Exception, match="broken on purpose"):
        table.overwrite(
            table.read().withColumn(
                "value", F.raise_error("broken on purpose").cast("int")
            )
        )
    assert_same_rows(table.read(), OLD_ROWS)


def test_task_retries_do_not_duplicate_rows_or_double_count_metrics(lake):
    @F.udf("int")
    def fail_first_attempt(value):
        if value % 50 == 49 and TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")
        return value

    df = lake.spark.range(0, 200, 1, 4).select(fail_first_attempt("id").alias("value"))
    assert measure(df, total=F.sum("value")).facts == {"total": sum(range(200))}
    table = lake.table("table", {"value": "int"})
    table.append(df)
    assert_same_rows(table.read(), [(value,) for value in range(200)])


def test_replaced_files_are_retained(lake):
    table = filled(lake, "table")
    file_names = {path.name for path in Path(table.path).rglob("*.parquet")}
    table.overwrite(table.read().filter("value > 9"))
    assert table.read().count() == 0
    assert {
        path.name for path in Path(table.journal, "replaced").rglob("*.parquet")
    } == file_names


def test_missing_table_reads_as_empty_with_declared_schema(lake):
    df = lake.table("nothing", COLUMNS, ["part"]).read()
    assert df.dtypes == list(COLUMNS.items()) and df.count() == 0
