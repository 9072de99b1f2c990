"""Tests for tree-merge exact deduplication against a reference that groups by text."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gaugelake.llm import copies
from gaugelake.llm.copies import drop_exact_duplicates, mark_exact_duplicates
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string"
RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def group_duplicates(rows: list[tuple]) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((doc_id, text))
    return groups


def reference_deduplicate(rows: list[tuple]) -> list[tuple]:
    return [
        (
            doc_id,
            group[0][0],
            len(group),
            i == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, group in group_duplicates(rows).items()
        for i, (doc_id, _) in enumerate(group)
    ]


def corpus() -> list[tuple]:
    """Generate duplicates with varying whitespace, skewed so that one text accounts for a third of the rows."""
    rng = random.Random(0)
    originals = [random_text(rng, 4, "south") for _ in range(150)]
    texts = rng.choices(originals, k=400) + originals[:1] * 200
    rows = [
        (i - 50, text.replace(" ", rng.choice([" ", "", "\t", "\r\n"])))
        for i, text in enumerate(texts)
    ]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize(
    "partitions, round_bits, run_entries", [(1, 4, 2048), (11, 1, 40), (17, 2, 2048)]
)
def test_duplicate_groups_are_independent_of_merge_tree_shape(
    spark, partitions, round_bits, run_entries
):
    docs_df = table(spark, SCHEMA, corpus(), partitions)
    assert_same_rows(
        mark_exact_duplicates(docs_df, round_bits=round_bits, run_entries=run_entries),
        reference_deduplicate(corpus()),
    )


def test_merge_rounds_halve_runs_and_preserve_order_and_counts(spark, monkeypatch):
    round_dfs, original_merge = [], copies.merge_round
    monkeypatch.setattr(
        copies,
        "merge_round",
        lambda *args: round_dfs.append(original_merge(*args)) or round_dfs[-1],
    )
    mark_exact_duplicates(
        table(spark, SCHEMA, corpus(), 8), round_bits=1, run_entries=100
    )
    for round_df, expected_runs in zip(round_dfs, (4, 2, 1), strict=True):
        runs = round_df.orderBy("run", "range").collect()
        assert (
            len({run.run for run in runs}) == expected_runs
            and len({run.range for run in runs}) == 7
        )
        digests = [
            (run.run, bytes(entry.text.digest)) for run in runs for entry in run.entries
        ]
        assert digests == sorted(set(digests))
        assert sum(entry.copies for run in runs for entry in run.entries) == 600


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    # Force collisions with a stub digest that has only 16 possible values.
    monkeypatch.setattr(
        copies,
        "_digest",
        lambda: F.unhex(F.repeat(F.substring(F.sha2("content", 256), 1, 1), 64)),
    )
    result_df = mark_exact_duplicates(table(spark, SCHEMA, corpus(), 5), round_bits=1)
    assert_same_rows(
        result_df.drop("text_sha256"),
        [row[:-1] for row in reference_deduplicate(corpus())],
    )


def test_handles_edge_case_rows(spark, crowded):
    long_text = random_text(random.Random(1), 200_000)
    edge_cases = [
        *BLANK_TEXTS,
        "\xa0",
        "a\x1cb",
        "ab",
        "AB",
        "😀 é",
        "😀é  ",
        long_text,
        long_text + " ",
        long_text + "x",
        "\x0b\x0ca b",
    ]
    rows = (
        corpus()
        + list(enumerate(edge_cases, 1000))
        + [(2000, "twice")] * 3
        + [(None, "twice"), (None, "alone")]
    )
    docs_df = with_conflicting_columns(
        table(spark, SCHEMA, rows), "KEPT", "run", "row", "best", "copies", "content"
    )
    marked_df = mark_exact_duplicates(docs_df)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert_same_rows(marked_df.select(*RESULT_COLUMNS), reference_deduplicate(rows))
    assert_columns_preserved(marked_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [group[0] for group in group_duplicates(rows).values()],
    )


def test_handles_empty_input_and_whitespace_sensitive_matching(spark):
    assert (
        mark_exact_duplicates(documents(spark, [])).select(*RESULT_COLUMNS).collect()
        == []
    )
    deduplicated_df = drop_exact_duplicates(
        documents(spark, ["a b", "ab", "a b"]), ignored=""
    )
    assert_same_rows(deduplicated_df, [(0, "a b"), (1, "ab")])
