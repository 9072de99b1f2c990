"""Exact recurrences over time series that are too long for one task.

A long series is split into blocks. Each block is first evaluated from the initial state, then
re-evaluated from the previous block's end state until the start states converge. Control charts become
independent of their initial state within a few hundred points, so this usually takes two passes.
The result is always identical to a sequential evaluation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.operators.skew import lookup_join
from gaugelake.runtime import checkpoint, measure, small_tasks

UNCUT = 0

_SIGNALS = "array<struct<event_time: timestamp, signal: double>>"
# Appending a signal copies the accumulated array, so arrays are built in chunks of this many points.
_STRETCH = 128


@dataclass(frozen=True)
class Recurrence:
    """A recurrence: ``advance(state, value)`` returns the next state array, ``signal(state)`` the value to emit or null."""

    start: Sequence[float]
    advance: Callable[[Column, Column], Column]
    signal: Callable[[Column], Column]

    def end(self, points: Column, start: Column) -> Column:
        """Return the final state after folding over an array of ``event_time`` and ``value`` structs."""
        return F.aggregate(
            points, start, lambda state, point: self.advance(state, point["value"])
        )

    def signals(self, points: Column, start: Column) -> Column:
        """Return the ``event_time`` and ``signal`` of each point that emits a signal."""
        empty_signals = F.array().cast(_SIGNALS)

        def make_accumulator(
            state: Column, signals: Column, time: Column | None = None
        ) -> Column:
            fields = {
                "state": state,
                "signals": signals,
                "time": F.lit(time).cast("timestamp"),
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        def append_signal(acc: Column) -> Column:
            signal = F.when(acc["time"].isNotNull(), self.signal(acc["state"]))
            entry = F.struct(acc["time"].alias("event_time"), signal.alias("signal"))
            return F.when(signal.isNull(), acc["signals"]).otherwise(
                F.array_append(acc["signals"], entry)
            )

        def fold_point(acc: Column, point: Column) -> Column:
            return make_accumulator(
                self.advance(acc["state"], point["value"]),
                append_signal(acc),
                point["event_time"],
            )

        def fold_chunk(acc: Column, start_index: Column) -> Column:
            def merge_chunk(chunk_acc: Column) -> Column:
                return make_accumulator(
                    chunk_acc["state"],
                    F.concat(acc["signals"], append_signal(chunk_acc)),
                )

            return F.aggregate(
                F.slice(points, start_index, _STRETCH),
                make_accumulator(acc["state"], empty_signals),
                fold_point,
                merge_chunk,
            )

        return F.aggregate(
            F.sequence(F.lit(1), F.size(points), F.lit(_STRETCH)),
            make_accumulator(start, empty_signals),
            fold_chunk,
        )["signals"]


def scan(
    blocks_df: DataFrame, keys: Sequence[str], recurrence: Recurrence, any_cut: bool
) -> DataFrame:
    """Evaluate the recurrence and return the keys, ``event_time`` and ``signal`` of each emitted signal.

    ``blocks_df`` has the keys, a ``block`` number that increases with time, and a time-ordered ``points``
    array. An unsplit series uses the block ``UNCUT``; if no series is split, one pass is enough. Empty
    blocks are dropped, so days without sensor data do not add passes.
    """
    # Collecting the blocks holds all of a task's points in memory.
    with small_tasks(blocks_df.sparkSession):
        blocks_df, start = checkpoint(blocks_df.filter(F.size("points") > 0)), F.lit(
            list(recurrence.start)
        )
    if any_cut:
        start_states_df = _resolve_start_states(
            blocks_df.filter(F.col("block") != UNCUT), list(keys), recurrence
        )
        blocks_df = lookup_join(blocks_df, start_states_df, [*keys, "block"])
        start = F.coalesce("start", start)
    return blocks_df.select(*keys, F.inline(recurrence.signals(F.col("points"), start)))


def _resolve_start_states(
    blocks_df: DataFrame, keys: list[str], recurrence: Recurrence
) -> DataFrame:
    """Iterate until each block's ``start`` state converges. The per-series window sorts only states, never points."""
    block_keys = [*keys, "block"]
    initial_state = F.lit(list(recurrence.start))

    def compute_end_states(df: DataFrame) -> DataFrame:
        return df.select(
            *block_keys,
            "start",
            recurrence.end(F.col("points"), F.col("start")).alias("end"),
        )

    expected_start = F.coalesce(
        F.lag("end").over(Window.partitionBy(*keys).orderBy("block")), initial_state
    )
    states_df = compute_end_states(blocks_df.withColumn("start", initial_state))
    while True:
        is_stale = F.col("due") != F.col("start")
        measured_states = measure(
            states_df.withColumn("due", expected_start), stale=F.count_if(is_stale)
        )
        if not measured_states.facts["stale"]:
            return measured_states.frame.select(*block_keys, "start")
        stale_blocks = measured_states.narrowed(
            measured_states.frame.filter(is_stale).select(
                *block_keys, F.col("due").alias("start")
            )
        )
        recomputed_df = compute_end_states(
            lookup_join(blocks_df, stale_blocks, block_keys, "inner")
        )
        states_df = (
            measured_states.frame.filter(~is_stale)
            .drop("due")
            .unionByName(recomputed_df)
        )
