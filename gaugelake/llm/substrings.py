"""Exact substring deduplication using super-k-mer partitioning.

A window's minimiser is the smallest hash among its word n-grams, so equal windows have equal minimisers.
Consecutive windows that share one are shuffled as a single string, a super-k-mer, to the minimiser's
bucket, where the windows are sorted and compared word for word. Hashes alone never decide a match.

Minimisers are counted before any text is shuffled. A super-k-mer whose minimiser occurs once cannot
contain a duplicate and is skipped, which covers most of a corpus. Windows with a hot minimiser are
partitioned individually to limit skew, and a task marks a string it has already emitted as a duplicate
map-side instead of shuffling it again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.batches import (
    split_batches,
    concat_ranges,
    find_run_starts,
    iter_chunk_slices,
    rebatch_by_key,
)
from gaugelake.llm.frames import PassthroughFrame, expose_package_to_workers
from gaugelake.llm.words import TokenizedTexts, mix64, run_hashes
from gaugelake.runtime import get_max_group_rows, stored

MINIMISER_WORDS = 8
# Only the top N hot minimisers are split; any other accounts for less than 1/N of the super-k-mers.
_CROWDED_MINIMISERS = 100_000
# Maximum size of each task's cache of emitted strings.
_REMEMBERED = 100_000
# The row key includes a checksum of the text to distinguish rows that share an id.
_ROW = ["id", "checksum"]
_PLACE = "id bigint, checksum int, first int"
_PACKED = pa.schema(
    {
        "id": pa.int64(),
        "checksum": pa.int32(),
        "first": pa.int32(),
        "windows": pa.int32(),
    }
    | {"bucket": pa.int64(), "packed": pa.binary()}
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    repeats within one text, and duplicates are detected on the original input. Each row is returned with
    its remaining text, ``n_words``, ``n_removed`` and ``removed``, the [start, end) ranges of word positions.
    Remaining words keep their spacing. A null text has no words and stays null, a text shorter than the
    window is unchanged, and long texts are searched in full. Repeated rows count as duplicates of each
    other, and rows with a null id are processed normally.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    expose_package_to_workers(docs.sparkSession)
    text = F.col(text_col).cast("string")
    key_cols = {
        "id": F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text)),
        "checksum": F.hash(text),
    }
    passthrough = PassthroughFrame(docs, **key_cols, text=text.cast("binary"))
    # Both joins below read the same columns, so Spark reuses a single shuffle of the documents.
    rows = passthrough.without(text_col)

    minimisers = stored(
        rows.select(*_ROW, "text")
        .mapInArrow(
            partial(_emit_minimisers, window=window), f"{_PLACE}, minimiser bigint"
        )
        .groupBy("minimiser")
        .agg(
            F.count("*").alias("count"),
            *(F.min(name).alias(name) for name in (*_ROW, "first")),
        )
        .withColumn(
            "minimiser",
            F.when(
                F.col("count") > get_max_group_rows(docs.sparkSession) // 16,
                F.col("minimiser"),
            ),
        )
        .filter((F.col("count") == 1) | F.col("minimiser").isNotNull())
    )
    top_minimisers = (
        minimisers.filter(F.col("count") > 1)
        .orderBy(F.desc("count"))
        .limit(_CROWDED_MINIMISERS)
    )
    hot_keys = np.array(
        [row.minimiser for row in top_minimisers.select("minimiser").collect()],
        np.int64,
    )
    singletons = (
        minimisers.filter(F.col("count") == 1)
        .groupBy(*_ROW)
        .agg(F.collect_list("first").alias("lonely"))
    )

    end = F.col("first") + F.col("windows") + window - 1
    duplicate_spans = (
        rows.join(singletons.hint("merge"), _ROW, "left")
        # Map-side deduplication depends on row order, so sort to keep task retries deterministic.
        .sortWithinPartitions(*_ROW)
        .mapInArrow(
            partial(_pack_super_kmers, window=window, crowded=hot_keys),
            f"{_PLACE}, windows int, bucket bigint, packed binary",
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_find_duplicate_spans, window=window), f"{_PLACE}, windows int"
        )
        .groupBy(*_ROW)
        .agg(F.collect_set(F.struct("first", end.alias("end"))).alias("covered"))
    )
    remove_spans_udf = F.arrow_udf(
        _cut,
        "text binary, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>",
    )
    result = rows.join(duplicate_spans.hint("merge"), _ROW, "left")
    result = result.withColumn(
        "cut", remove_spans_udf.asNondeterministic()("text", "covered")
    )
    stats_cols = {
        name: F.col("cut")[name] for name in ("n_words", "n_removed", "removed")
    }
    return passthrough.restore(
        result, **{text_col: F.col("cut.text").cast("string")}, **stats_cols
    )


def extract_super_kmers(
    words: TokenizedTexts, window: int, crowded: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first word index, window count and bucket of each super-k-mer.

    A super-k-mer ends when its minimiser leaves the window, even if the next minimiser is equal. Each of
    its windows therefore has the minimiser at a different offset, so no two of them can be equal.
    """
    positions = words.windows(window)
    hashes = words.hashes()
    ngram_size = min(MINIMISER_WORDS, window)
    ngram_hashes = run_hashes(hashes, ngram_size)
    minimisers = _sliding_minimum(ngram_hashes, window - ngram_size + 1)
    buckets = minimisers[positions].view(np.int64)
    is_end = ngram_hashes[positions] == minimisers[positions]
    if crowded is not None and len(
        hot_idx := np.flatnonzero(np.isin(buckets, crowded))
    ):
        buckets[hot_idx], is_end[hot_idx] = (
            run_hashes(hashes, window)[positions[hot_idx]].view(np.int64),
            True,
        )
    is_start = np.ones(len(positions), bool)
    is_start[1:] = (
        is_end[:-1]
        | (buckets[1:] != buckets[:-1])
        | (positions[1:] != positions[:-1] + 1)
    )
    starts = np.flatnonzero(is_start)
    return positions[starts], np.diff(starts, append=len(positions)), buckets[starts]


def find_duplicate_windows(
    token_ids: np.ndarray, at: np.ndarray, window: int
) -> np.ndarray:
    """Return a boolean mask marking duplicates among the windows that start at the positions in ``at``."""
    windows = sliding_window_view(token_ids, window)
    fingerprints = run_hashes(
        mix64(token_ids.astype(np.uint64) + np.uint64(1)), window
    )[at]
    order = np.argsort(fingerprints)
    ties = np.flatnonzero(fingerprints[order[1:]] == fingerprints[order[:-1]])
    if (windows[at[order[ties]]] != windows[at[order[ties + 1]]]).any():
        # Hash collision between different windows: fall back to sorting the tokens themselves.
        _, inverse, counts = np.unique(
            windows[at], axis=0, return_inverse=True, return_counts=True
        )
        return counts[inverse.ravel()] > 1
    is_duplicate = np.zeros(len(at), bool)
    is_duplicate[order[ties]] = is_duplicate[order[ties + 1]] = True
    return is_duplicate


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    span = 1
    while span < length:
        step = min(span, length - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _emit_minimisers(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words = TokenizedTexts.spaced(batch["text"])
        starts, _, minimisers = extract_super_kmers(words, window)
        row_idx = np.searchsorted(words.first, starts, "right") - 1
        row_keys = {name: batch[name].take(row_idx) for name in _ROW}
        yield pa.record_batch(
            row_keys
            | {
                "first": (starts - words.first[row_idx]).astype(np.int32),
                "minimiser": minimisers,
            }
        )


def _pack_super_kmers(
    batches: Iterator[pa.RecordBatch], window: int, crowded: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the super-k-mers that may contain a duplicate. Known duplicates have a null ``packed`` string."""
    seen: dict[bytes, tuple | None] = {}
    for batch in split_batches(batches, "text"):
        words = TokenizedTexts.spaced(batch["text"])
        singletons = batch["lonely"]
        starts, counts, buckets = extract_super_kmers(words, window, crowded)
        singleton_row_idx = np.repeat(
            np.arange(len(batch)),
            pc.list_value_length(singletons).fill_null(0).to_numpy(),
        )
        is_candidate = ~np.isin(
            starts, words.first[singleton_row_idx] + singletons.flatten().to_numpy()
        )
        starts = starts[is_candidate]
        counts = counts[is_candidate]
        buckets = buckets[is_candidate]
        row_idx = np.searchsorted(words.first, starts, "right") - 1
        locations = zip(
            *(batch[name].take(row_idx).to_pylist() for name in _ROW),
            (starts - words.first[row_idx]).tolist(),
            counts.tolist(),
        )
        byte_spans = zip(
            words.starts[starts].tolist(),
            words.ends[starts + counts + window - 2].tolist(),
        )

        rows = []
        for location, bucket, (start, end) in zip(
            locations, buckets.tolist(), byte_spans
        ):
            packed = b" ".join(words.data[start:end].split())
            if packed not in seen:
                if len(seen) == _REMEMBERED:
                    seen.clear()
                seen[packed] = location
                rows.append((*location, bucket, packed))
            else:
                rows += [
                    (*duplicate, hash(duplicate), None)
                    for duplicate in (location, seen[packed])
                    if duplicate
                ]
                seen[packed] = None
        if rows:
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=_PACKED
            )


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket"):
        yield batch.filter(batch["packed"].is_null()).select(
            [*_ROW, "first", "windows"]
        )
        candidates = batch.filter(batch["packed"].is_valid())
        if not len(candidates):
            continue
        token_ids = (
            pc.split_pattern(candidates["packed"], b" ")
            .flatten()
            .dictionary_encode()
            .indices.to_numpy()
        )
        counts = candidates["windows"].to_numpy().astype(np.int64)
        offsets = np.cumsum(counts + window - 1) - (counts + window - 1)
        positions, row_idx = concat_ranges(offsets, counts), np.repeat(
            np.arange(len(candidates)), counts
        )
        is_duplicate = find_duplicate_windows(token_ids, positions, window)
        positions, row_idx = positions[is_duplicate], row_idx[is_duplicate]
        run_starts = find_run_starts(positions - np.arange(len(positions)) + row_idx)
        row_idx = row_idx[run_starts]
        span_starts = (
            candidates["first"].to_numpy()[row_idx]
            + positions[run_starts]
            - offsets[row_idx]
        )
        span_cols = {
            "first": span_starts.astype(np.int32),
            "windows": np.diff(run_starts, append=len(positions)).astype(np.int32),
        }
        yield pa.record_batch(
            {name: candidates[name].take(row_idx) for name in _ROW} | span_cols
        )


def _cut(texts: pa.Array, covered: pa.Array) -> pa.Array:
    rows = []
    for chunk in iter_chunk_slices(texts):
        words = TokenizedTexts.spaced(texts[chunk])
        for i, (text, spans) in enumerate(
            zip(texts[chunk].to_pylist(), covered[chunk].to_pylist())
        ):
            removed = _merge_spans(
                sorted((span["first"], span["end"]) for span in spans or ())
            )
            word_slice = slice(words.first[i], words.first[i + 1])
            if removed:
                # Remove each span together with its trailing whitespace.
                starts = np.append(
                    words.starts[word_slice] - words.offsets[i], len(text)
                )
                boundaries = [0, *starts[np.ravel(removed)], len(text)]
                text = b"".join(
                    text[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                )
            rows.append(
                (
                    text,
                    word_slice.stop - word_slice.start,
                    sum(end - start for start, end in removed),
                    removed,
                )
            )
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    return pa.array(
        rows,
        pa.struct(
            {
                "text": pa.binary(),
                "n_words": pa.int64(),
                "n_removed": pa.int64(),
                "removed": pa.list_(span_type),
            }
        ),
    )


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
