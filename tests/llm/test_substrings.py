"""Tests that duplicate substring removal matches a brute-force count of all word windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from gaugelake.llm import substrings
from gaugelake.llm.substrings import remove_duplicate_substrings, find_duplicate_windows
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_columns_preserved,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)


def brute_force_repeated_substrings(
    texts: list[str | None], window: int
) -> list[tuple[int, int, list[bytes]]]:
    tokenized = [tuple((text or "").encode().split()) for text in texts]
    window_counts = Counter(
        words[i : i + window]
        for words in tokenized
        for i in range(len(words) - window + 1)
    )
    results = []
    for words in tokenized:
        duplicate_starts = (
            i
            for i in range(len(words) - window + 1)
            if window_counts[words[i : i + window]] > 1
        )
        removed_positions = {
            position
            for start in duplicate_starts
            for position in range(start, start + window)
        }
        results.append(
            (
                len(words),
                len(removed_positions),
                [
                    word
                    for position, word in enumerate(words)
                    if position not in removed_positions
                ],
            )
        )
    return results


def check(spark, texts, window, ids=None):
    ids = ids or list(range(len(texts)))
    rows = remove_duplicate_substrings(documents(spark, texts, ids), window).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            b" ".join((row.text or "").encode().split()),
        )
        for row in rows
    ]
    expected = [
        (id, n_words, n_removed, b" ".join(remaining_words))
        for id, (n_words, n_removed, remaining_words) in zip(
            ids, brute_force_repeated_substrings(texts, window)
        )
    ]
    assert Counter(actual) == Counter(expected)


def tangled(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    passage = random_text(rng, 90)
    line = random_text(rng, 12)
    texts = [
        f"{random_text(rng, rng.randint(0, 60))} {replace_random_words(rng, passage, rng.randint(0, 2))}\n{random_text(rng, 20)}"
        for _ in range(30)
    ]
    texts += [
        f"{random_text(rng, 40)} {line} {random_text(rng, 40)}" for _ in range(20)
    ]
    texts += [" ".join(rng.choices("ab", k=300)) for _ in range(5)]
    return [
        *texts,
        *BLANK_TEXTS,
        "x " * 36,
        "y " * 35,
        "p q r " * 13,
        passage.replace(" ", "\t\x0b"),
        passage.replace(" ", "\xa0"),
    ]


@pytest.mark.parametrize("window", [1, 9, 35])
def test_matches_brute_force(spark, window):
    check(spark, tangled(window), window)


def test_matches_brute_force_with_skewed_minimizers(spark, crowded):
    check(spark, tangled(0), 35)


def test_requires_exact_window_match_and_preserves_whitespace(spark):
    texts = ["one  a b c\ntwo", "a b c", "a b X d e", "d e", "A b c"]
    rows = (
        remove_duplicate_substrings(documents(spark, texts), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == ["one  two", "", *texts[2:]]
    assert [tuple(span) for span in rows[0].removed] == [(1, 4)]


def test_handles_duplicate_rows_duplicate_ids_null_ids_and_long_text(spark):
    rng = random.Random(3)
    duplicate_text = random_text(rng, 50)
    passage = random_text(rng, 35)
    texts = [
        duplicate_text,
        duplicate_text,
        random_text(rng, 50),
        f"{passage} end",
        random_text(rng, 50),
        f"{random_text(rng, 250_000)} {passage}",
    ]
    check(spark, texts, 35, [1, 1, 1, None, None, 2])


def test_handles_null_text_conflicting_columns_and_empty_input(spark):
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(
            documents(spark, [None]), "checksum", "covered", "N_WORDS"
        )
    )
    assert_same_rows(result_df.select("text", "n_words", "n_removed"), [(None, 0, 0)])
    assert_columns_preserved(result_df)
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_hash_collisions_do_not_affect_results(monkeypatch):
    monkeypatch.setattr(
        substrings,
        "run_hashes",
        lambda values, length: np.zeros(len(values), np.uint64),
    )
    assert find_duplicate_windows(
        np.array([1, 2, 3, 1, 2, 4]), np.arange(5), 2
    ).tolist() == [True, False, False, True, False]
