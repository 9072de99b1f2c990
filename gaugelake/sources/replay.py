"""Replay a stored table through a streaming job, for backfills or testing against known data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugelake.runtime import balanced_scan_partitions
from gaugelake.schemas import to_ddl
from gaugelake.sources.table import Table

# By default Spark skips files a week older than the newest it has seen, but late files must always be read.
UNLIMITED_FILE_AGE = "36500d"

StreamStarter = Callable[[DataFrame], StreamingQuery]


def arrivals(
    df: DataFrame, time_col: Column | str, num_batches: int = 2
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` consecutive ranges of ``time_col``, earliest first. Each row is in exactly one."""
    return stretches(df, F.unix_micros(time_col), num_batches)


def stretches(df: DataFrame, order_col: Column, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges like :func:`arrivals`, but by any integer column."""
    min_value, max_value = (
        bound or 0 for bound in df.agg(F.min(order_col), F.max(order_col)).first()
    )
    boundaries = (
        min_value + ((max_value - min_value) // num_batches + 1) * i
        for i in range(1, num_batches)
    )
    batch_index = sum(
        (
            (order_col >= min(boundary, 2**63 - 1)).eqNullSafe(True).cast("int")
            for boundary in boundaries
        ),
        F.lit(0),
    )
    return [df.filter(batch_index == i) for i in range(num_batches)]


def read_table_stream(table: Table) -> DataFrame:
    """Read an unpartitioned table as a stream, picking up files as they are appended."""
    table.storage.make_folder(table.path)
    reader = table.spark.readStream.format(table.format).schema(to_ddl(table.columns))
    return reader.option("maxFileAge", UNLIMITED_FILE_AGE).load(table.path)


def replay_deliveries(
    input_table: Table, batches: Sequence[DataFrame], start_query: StreamStarter
) -> None:
    """Append each batch to ``input_table``, then call ``start_query`` and wait for the query to catch up and stop.

    A batch often spans only a few of a table's files. Smaller scan partitions spread it, and the
    resulting micro-batch, across more tasks.
    """
    with balanced_scan_partitions(input_table.spark):
        for batch in batches:
            input_table.append(batch)
            start_query(read_table_stream(input_table)).awaitTermination()
