"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Each input partition is reduced to a run of entries sorted by SHA-256, one per distinct text, holding the
best row so far and the occurrence count. Runs are then merged as in a binomial tree: each round drops
the lowest bits of the partition id and merges all runs whose ids have become equal. To guard against
hash collisions, two entries match only if their length and an independent checksum also agree.

Digests are range-partitioned with a separate tree per range, so runs stay small at every level and the root
has the same parallelism as the leaves. Even a text that makes up a third of the corpus is one entry per run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.frames import PassthroughFrame
from gaugelake.operators.reshape import with_columns_evaluated_once
from gaugelake.operators.skew import lookup_join
from gaugelake.runtime import MeasuredFrame, measure, stored

WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"

# Deduplication key: the digest that runs are sorted by, plus two columns that guard against collisions.
_IDENTITY = ["digest", "bytes", "checksum"]


def mark_exact_duplicates(
    docs: DataFrame,
    ignored: str = WHITE_SPACE,
    id_col: str = "doc_id",
    text_col: str = "text",
    round_bits: int = 4,
    run_entries: int = 2048,
) -> DataFrame:
    """Return every row with its text column replaced by ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they match after removing the ``ignored`` characters. Exactly one row per
    group is kept: the one with the most code points, then the smallest id (nulls last), with remaining
    ties broken arbitrarily. Null texts are treated as empty. Texts are never truncated or shuffled, and
    are read once. Each round merges ``2 ** round_bits`` runs, which grow to about ``run_entries`` entries.
    """
    passthrough = PassthroughFrame(docs, **_input_columns(ignored, id_col, text_col))
    rows = stored(_with_fingerprints(passthrough.without(text_col)))
    joined = lookup_join(
        rows,
        _find_duplicate_texts(rows, round_bits, run_entries),
        _IDENTITY,
        weight="copies",
    )
    best = F.coalesce("best", _dedup_priority())
    return passthrough.restore(
        joined,
        keep_id=best["id"],
        group_size=F.coalesce("copies", F.lit(1)),
        kept=best["row"] == F.col("row"),
        text_sha256=F.lower(F.hex("digest")),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    ignored: str = WHITE_SPACE,
    id_col: str = "doc_id",
    text_col: str = "text",
    round_bits: int = 4,
    run_entries: int = 2048,
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` marks as kept, unchanged and including their text."""
    passthrough = PassthroughFrame(docs, **_input_columns(ignored, id_col, text_col))
    rows = _with_fingerprints(passthrough.frame)
    fingerprints = stored(rows.select(*_IDENTITY, "characters", "id", "row", "run"))
    duplicates = _find_duplicate_texts(fingerprints, round_bits, run_entries)
    is_best = (F.col("best.brevity") == -F.col("characters")) & F.col(
        "best.id"
    ).eqNullSafe(F.col("id"))
    canonical_rows = (
        lookup_join(rows, duplicates, _IDENTITY, "inner", weight="copies")
        .filter(is_best)
        .dropDuplicates(_IDENTITY)
    )
    return passthrough.restore(
        lookup_join(rows, duplicates, _IDENTITY, "anti", weight="copies")
    ).union(passthrough.restore(canonical_rows))


def build_sorted_runs(rows: DataFrame, ranges: int) -> DataFrame:
    """Build the merge trees' leaves: one sorted ``entries`` array per input partition and digest ``range``."""
    distinct_texts = rows.groupBy("run", *_IDENTITY).agg(
        F.min(_dedup_priority()).alias("best"), F.count("*").alias("copies")
    )
    leading_bits = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
    entry = F.struct(F.struct(*_IDENTITY).alias("text"), "best", "copies")
    runs = distinct_texts.groupBy(
        F.shiftright(leading_bits * ranges, 32).alias("range"), "run"
    )
    return runs.agg(F.sort_array(F.collect_list(entry)).alias("entries"))


def merge_round(runs: DataFrame, bits: int) -> DataFrame:
    """Merge the runs whose ids differ only in their lowest ``bits``, leaving one entry per text.

    The JVM's object sort (TimSort) detects the presorted runs in its input and merges them. Entries for
    the same text end up adjacent with the best first, and each run contributes at most one.
    """
    grouped = runs.groupBy("range", F.shiftright("run", bits).alias("run"))
    merged = grouped.agg(
        F.sort_array(F.flatten(F.collect_list("entries"))).alias("entries")
    )
    entries = F.col("entries")

    def is_group_start(index: Column) -> Column:
        return ~F.get(entries, index)["text"].eqNullSafe(
            F.get(entries, index - 1)["text"]
        )

    def merge_group(start: Column, group_index: Column) -> Column:
        end = F.coalesce(F.get("starts", group_index + 1), F.size(entries))
        entry_indices = F.sequence(start, end - 1)
        total_copies = F.aggregate(
            entry_indices,
            F.lit(0).cast("long"),
            lambda acc, index: acc + entries[index]["copies"],
        )
        return entries[start].withField("copies", total_copies)

    with_starts = with_columns_evaluated_once(
        merged,
        starts=F.filter(F.sequence(F.lit(0), F.size(entries) - 1), is_group_start),
    )
    return with_starts.select(
        "range", "run", F.transform("starts", merge_group).alias("entries")
    )


def _find_duplicate_texts(
    rows: DataFrame, round_bits: int, run_entries: int
) -> MeasuredFrame:
    """Return the fully merged entries for texts that occur more than once."""
    if round_bits < 1:
        raise ValueError("a round must merge at least two runs")
    row_count, max_run_id = rows.agg(F.count("*"), F.max("run")).first()
    runs = build_sorted_runs(rows, ranges=row_count // run_entries + 1)
    for _ in range(0, (max_run_id or 0).bit_length(), round_bits):
        runs = merge_round(runs, round_bits)
    entries = runs.select(F.inline_outer("entries"))
    return measure(
        entries.filter(F.col("copies") > 1).select("text.*", "best", "copies")
    )


def _input_columns(ignored: str, id_col: str, text_col: str) -> dict[str, Column]:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    content = reduce(
        lambda acc, character: F.replace(acc, F.lit(character)), ignored, text
    )
    return {
        "id": F.col(id_col),
        "characters": F.length(text),
        "content": content.cast("binary"),
    }


def _with_fingerprints(rows: DataFrame) -> DataFrame:
    key_columns = {
        "digest": _digest(),
        "bytes": F.length("content"),
        "checksum": F.xxhash64("content"),
    }
    position_columns = {
        "run": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    return rows.withColumns(key_columns | position_columns).drop("content")


def _digest() -> Column:
    return F.unhex(F.sha2("content", 256))


def _dedup_priority() -> Column:
    """Return the sort key that ranks duplicates; the row with the smallest key is kept."""
    return F.struct(
        (-F.col("characters")).alias("brevity"),
        F.isnull("id").alias("nameless"),
        "id",
        "row",
    )
