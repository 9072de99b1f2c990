"""Tests for importance resampling against a pure-Python reference implementation."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from gaugelake.llm import queries
from gaugelake.llm.resampling import (
    HashedNgramFeatures,
    select_top_scored,
    fit_importance,
    score_importance,
)
from gaugelake.llm.selection import select_kth_key, with_global_rank
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    table,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def reference_resample(
    rows: list[tuple],
    target_texts: list[str | None],
    features: HashedNgramFeatures,
    percent: int,
    min_words: int,
) -> list:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text: str | None) -> list[int]:
        tokens = tokenize(text)
        lengths = range(features.shortest, features.longest + 1)
        ngrams = (
            tokens[i : i + length]
            for length in lengths
            for i in range(len(tokens) - length + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % features.buckets for ngram in ngrams]

    def compute_gumbel_noise(doc_id: int | None) -> int:
        id_hash = int(
            hashlib.sha256(
                f"2024:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        return math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))

    corpus_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    smoothed_totals = (
        corpus_counts.total() + features.buckets,
        target_counts.total() + features.buckets,
    )
    ratios = {
        bucket: (target_counts[bucket] + 1)
        * smoothed_totals[0]
        / ((corpus_counts[bucket] + 1) * smoothed_totals[1])
        for bucket in corpus_counts
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    weights = [
        sum(log_ratios[bucket] for bucket in hash_ngrams(text)) for _, text in rows
    ]
    scores = [
        weight + compute_gumbel_noise(doc_id)
        for weight, (doc_id, _) in zip(weights, rows)
    ]
    eligible = [
        i for i, (_, text) in enumerate(rows) if len(tokenize(text)) >= min_words
    ]
    eligible.sort(
        key=lambda i: (-scores[i], math.inf if rows[i][0] is None else rows[i][0])
    )
    ranks = {
        i: rank for rank, i in enumerate(eligible[: percent * len(eligible) // 100], 1)
    }
    return [
        (doc_id, len(hash_ngrams(text)), weights[i], scores[i], ranks.get(i))
        for i, (doc_id, text) in enumerate(rows)
    ]


def run_resampling(
    docs_df,
    target_df,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    percent: int = 10,
    min_words: int = 20,
):
    return select_top_scored(
        score_importance(docs_df, fit_importance(docs_df, target_df, features)),
        percent,
        min_words,
    )


@pytest.mark.parametrize(
    "features",
    [
        HashedNgramFeatures(),
        HashedNgramFeatures(1, 2, 97),
        HashedNgramFeatures(2, 3, 1000),
    ],
)
def test_resampling_matches_reference_on_edge_case_rows(spark, crowded, features):
    rng = random.Random(0)
    texts = [
        random_text(rng, rng.randint(1, 40), rng.choice(["north", "south"]))
        for _ in range(120)
    ]
    texts += [
        *BLANK_TEXTS,
        "É é İ SK_or-VI\x00x{7}",
        "第" * 500 + " " + "a" * 48,
        random_text(rng, 200_000, "south"),
    ]
    rows = [
        *enumerate(texts),
        *[(7, random_text(rng, 30, "south"))] * 60,
        (None, texts[-3]),
        (-1, texts[0]),
    ]
    target_texts = [random_text(rng, 50, "south"), None, ""] * 40
    docs_df = documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    result_df = run_resampling(
        with_conflicting_columns(docs_df, "RANK", "row", "weighed"),
        documents(spark, target_texts),
        features,
        30,
        5,
    )
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS),
        reference_resample(rows, target_texts, features, 30, 5),
    )
    assert_columns_preserved(result_df)


def test_selects_documents_similar_to_target(spark):
    rng = random.Random(1)
    texts = [
        random_text(rng, 30, "south" if doc_id % 5 == 0 else "north")
        for doc_id in range(200)
    ]
    target_df = documents(spark, [random_text(rng, 3000, "south")])
    sampled_rows = collect_rows(
        run_resampling(documents(spark, texts), target_df)
        .filter("rank IS NOT NULL")
        .select("doc_id")
    )
    assert len(sampled_rows) == 20 and all(
        doc_id % 5 == 0 for (doc_id,) in sampled_rows
    )


def test_breaks_ties_by_smallest_id_and_handles_empty_input(spark):
    rows = [
        (3, 20, 5),
        (None, 20, 5),
        (-2, 20, 5),
        (9, 20, 6),
        (0, 19, 99),
        (1, None, 99),
        (2, 20, None),
    ]
    scored_df = table(spark, "doc_id bigint, n_words bigint, score bigint", rows)
    assert_same_rows(
        select_top_scored(scored_df, 75).select("doc_id", "rank").filter("rank > 0"),
        [(9, 1), (-2, 2), (3, 3)],
    )
    assert select_top_scored(scored_df, 24).filter("rank IS NULL").count() == len(rows)
    empty_df = documents(spark, [])
    assert run_resampling(empty_df, empty_df).select(*RESULT_COLUMNS).collect() == []


@pytest.mark.parametrize(
    "pivots, k", [(1, 150), (3, 1), (3, 300), (8, 77), (1023, 201)]
)
def test_quickselect_matches_full_sort(spark, pivots, k):
    rng = random.Random(k)
    keys = [(rng.randint(-5, 5), rng.randint(0, 9)) for _ in range(200)] + [
        (0, 3)
    ] * 100
    df = table(spark, "first bigint, second int", keys)
    assert select_kth_key(df, ["first", "second"], k, pivots) == sorted(keys)[k - 1]


def test_global_ranks_are_consecutive_across_range_partitions(spark, crowded):
    values = random.Random(2).sample(range(10_000), 500)
    ranked_df = with_global_rank(table(spark, "value bigint", zip(values)), ["value"])
    assert len(ranked_df.inputFiles()) == 3
    assert_same_rows(ranked_df, zip(sorted(values), range(1, 501)))
    with pytest.raises(ValueError, match="no key number 501"):
        select_kth_key(ranked_df, ["value"], 501)


def test_resampling_matches_reference_on_full_corpus(spark, medium_folder):
    rows = collect_rows(
        queries.table(spark, medium_folder, "documents").select("doc_id", "text")
    )
    target_texts = [
        text
        for (text,) in collect_rows(
            queries.table(spark, medium_folder, "benchmark").select("text")
        )
    ]
    assert_same_rows(
        queries.importance_sample(spark, medium_folder),
        reference_resample(rows, target_texts, HashedNgramFeatures(), 10, 20),
    )


@pytest.mark.parametrize("size", [0, 10**15])
def test_quickselect_tolerates_incorrect_size_hint(spark, size):
    values = [value % 7 for value in range(500)]
    df = table(spark, "value bigint", [(value,) for value in values])
    assert select_kth_key(df, ["value"], 300, pivots=3, size=size) == (
        sorted(values)[299],
    )
