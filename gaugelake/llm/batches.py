"""Utilities for processing Arrow batches in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Small enough for the arrays derived from one chunk of text to fit in the CPU cache.
CHUNK_BYTES = 1 << 20
# Added to each row's text size, so the number of rows per chunk is also bounded.
_ROW_OVERHEAD_BYTES = 64


def iter_chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``size`` bytes, not counting each one's first text. Texts are never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    for start, stop in pairwise([*find_run_starts(end_offsets // size), len(texts)]):
        yield slice(int(start), int(stop))


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the byte size of a text column."""
    for batch in batches:
        for row_slice in iter_chunk_slices(batch[column], size):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, size: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``func`` to a text column one chunk at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_chunk_slices(texts, size)]
            or [func(texts)]
        )

    # Mark it nondeterministic so the optimizer does not evaluate it once for a filter and again for the projection.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by an integer ``key`` to about ``size`` bytes, keeping each key's rows in one batch."""
    pending: list[pa.RecordBatch] = []
    pending_bytes, last_key = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        key_starts = find_run_starts(keys)[1 if keys[0] == last_key else 0 :]
        row_bytes = batch.nbytes / batch.num_rows
        offset = 0
        last_key = keys[-1]
        for start in key_starts[
            find_run_starts((key_starts * row_bytes * 8 // size).astype(np.int64))
        ]:
            if pending_bytes + (start - offset) * row_bytes >= size:
                yield pa.concat_batches([*pending, batch[offset:start]])
                pending, pending_bytes, offset = [], 0, start
        pending.append(batch[offset:])
        pending_bytes += (batch.num_rows - offset) * row_bytes
    if pending:
        yield pa.concat_batches(pending)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers beginning at each ``starts[i]``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def positions(values: np.ndarray, lookup_values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``lookup_values``, or -1 if it is absent."""
    return (
        pc.index_in(
            pa.array(values),
            value_set=pa.array(lookup_values, pa.from_numpy_dtype(values.dtype)),
        )
        .fill_null(-1)
        .to_numpy()
    )
