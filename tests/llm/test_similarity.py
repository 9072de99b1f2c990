"""Tests that LSH forest near-duplicate detection matches a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from gaugelake.llm import similarity
from gaugelake.llm.similarity import (
    LSHForest,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_columns_preserved,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)


def brute_force_similar_pairs(texts: list[str | None]) -> dict[tuple[int, int], float]:
    tokenized = [tuple((text or "").lower().split()) for text in texts]
    shingles = {
        id: {words[i : i + 5] for i in range(max(len(words) - 4, 1))}
        for id, words in enumerate(tokenized)
        if words
    }
    jaccard_by_pair = {
        (left_id, right_id): len(shingles[left_id] & shingles[right_id])
        / len(shingles[left_id] | shingles[right_id])
        for left_id, right_id in combinations(shingles, 2)
    }
    return {
        pair: jaccard for pair, jaccard in jaccard_by_pair.items() if jaccard >= 0.8
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    original = random_text(rng, 200)
    boilerplate = random_text(rng, 70)
    edit_chain = [random_text(rng, 150)]
    for _ in range(12):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    corpus = [
        replace_random_words(rng, original, rng.randint(0, 5)) for _ in range(70)
    ] + edit_chain
    corpus += [
        f"{random_text(rng, rng.randint(3, 40))} {boilerplate}" for _ in range(40)
    ]
    corpus += [random_text(rng, 80) for _ in range(30)] + [
        original.upper(),
        "Two words",
        "two  words",
        "two",
        *BLANK_TEXTS * 2,
    ]
    return rng.sample(corpus, len(corpus))


def check(spark, texts, forest):
    similar_pairs = brute_force_similar_pairs(texts)
    cluster_ids = list(range(len(texts)))
    for _ in texts:
        for left_id, right_id in similar_pairs:
            cluster_ids[left_id] = cluster_ids[right_id] = min(
                cluster_ids[left_id], cluster_ids[right_id]
            )
    degrees = Counter(id for pair in similar_pairs for id in pair)
    expected = [
        (
            id,
            texts.index(text) if (text or "").split() else id,
            cluster_ids[id],
            degrees[id],
        )
        for id, text in enumerate(texts)
    ]
    assert_same_rows(cluster_near_duplicates(documents(spark, texts), forest), expected)
    return cluster_ids


def test_clustering_and_deduplication_match_brute_force(spark, texts):
    cluster_ids = check(spark, texts, LSHForest())
    assert_same_rows(
        drop_near_duplicates(documents(spark, texts)),
        [(id, texts[id]) for id in set(cluster_ids)],
    )


def test_finds_all_pairs_with_skewed_nodes_and_small_blocks(spark, crowded, texts):
    check(spark, texts, LSHForest(block_texts=12))


@pytest.fixture
def sent(monkeypatch):
    """Capture the DataFrame of rows that each join assigns to comparison blocks."""
    original_blocks = similarity._blocks
    captured_dfs = []
    monkeypatch.setattr(
        similarity,
        "_blocks",
        lambda df: captured_dfs.append(original_blocks(df)) or captured_dfs[-1],
    )
    return captured_dfs


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, sent
):
    rng = random.Random(3)
    original = random_text(rng, 300)
    texts = [replace_random_words(rng, original, 1) for _ in range(120)] + [
        replace_random_words(rng, original, 6) for _ in range(3)
    ]
    check(spark, texts + texts[:5], LSHForest(block_texts=8))
    # Comparing every pair of blocks would replicate each text 16 times.
    assert sent[0].count() < 2 * len(texts)


def test_texts_sharing_only_boilerplate_are_not_compared(spark, sent):
    rng = random.Random(4)
    footer = random_text(rng, 170)
    texts = [f"{random_text(rng, rng.randint(30, 90))} {footer}" for _ in range(200)]
    texts += [replace_random_words(rng, text, 2) for text in texts[:10]]
    texts += [
        f"{random_text(rng, 1, 'east')} {text}"
        for text in texts[10:12]
        for _ in range(20)
    ]
    cluster_ids = check(spark, texts, LSHForest(block_texts=8))
    assert len(set(cluster_ids)) == 200 and sent[0].count() < len(texts) / 2


def test_rare_shingle_components_preserve_pairs_at_threshold(spark):
    rng = random.Random(5)
    base_docs = [
        random_text(rng, size, "south").split() for size in (9, 14, 49, 104, 184)
    ]
    # Each truncated text has exactly 80% of the full text's shingles, or one fewer.
    texts = [
        " ".join(words[:end])
        for words in base_docs
        for end in (None, -(len(words) // 5), -(len(words) // 5) - 1)
    ]
    docs_df = documents(spark, texts).selectExpr(
        "cast(string(doc_id) AS binary) AS digest", "text"
    )
    edges_df = similarity._build_rare_shingle_edges(docs_df, LSHForest())
    roots = {
        int(digest): root
        for digest, root in similarity._find_component_roots(edges_df).collect()
    }
    similar_pairs = brute_force_similar_pairs(texts)
    assert sum(jaccard == 0.8 for jaccard in similar_pairs.values()) >= 5
    assert all(roots[left_id] == roots[right_id] for left_id, right_id in similar_pairs)


def test_pairs_have_exact_jaccard_similarity(spark, texts):
    expected = {
        (*pair, jaccard)
        for pair, jaccard in brute_force_similar_pairs(texts).items()
        if all(texts.index(texts[id]) == id for id in pair)
    }
    assert_same_rows(
        find_similar_pairs(documents(spark, texts), LSHForest(block_texts=30)), expected
    )


def test_recall_at_threshold(spark):
    rng = random.Random(1)
    base_docs = [random_text(rng, 104, "south").split() for _ in range(300)]
    texts = [" ".join(words[:size]) for words in base_docs for size in (104, 84, 83)]
    actual_pairs = {
        (row.left_id, row.right_id)
        for row in find_similar_pairs(documents(spark, texts)).collect()
    }
    assert sum((id, id + 1) in actual_pairs for id in range(0, 900, 3)) >= 297
    assert not any((id, id + 2) in actual_pairs for id in range(0, 900, 3))


def test_prefix_length_decreases_to_meet_target_recall():
    assert [
        LSHForest(recall=recall).shortest_prefix for recall in (0.9, 0.999, 0.99999)
    ] == [8, 5, 3]
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(threshold=0.1, trees=2)


def test_handles_duplicate_rows_null_ids_long_texts_and_conflicting_columns(spark):
    rng = random.Random(2)
    duplicate_text = random_text(rng, 30)
    null_id_text = random_text(rng, 30)
    long_text = random_text(rng, 200_000)
    shared_prefix = random_text(rng, 3_000)
    texts = [
        duplicate_text,
        duplicate_text,
        duplicate_text,
        null_id_text,
        null_id_text,
        long_text,
        f"{long_text} end",
        f"{shared_prefix} {random_text(rng, 3_000)}",
        f"{shared_prefix} {random_text(rng, 3_000)}",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [1, 1, None, None, None, 3, 2, 4, 5]),
        "copies",
        "stays",
        "class_id",
    )
    expected = [
        (1, 1, 2),
        (1, 1, 2),
        (None, 1, 2),
        (None, None, 1),
        (None, None, 1),
        (3, 2, 1),
        (2, 2, 1),
        (4, 4, 0),
        (5, 5, 0),
    ]
    assert_same_rows(cluster_near_duplicates(docs_df).drop("copy_of"), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(1,), (None,), (2,), (4,), (5,)]
    )
    assert_columns_preserved(deduplicated_df)


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
