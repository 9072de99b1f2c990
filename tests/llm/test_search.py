"""Tests that M-tree search returns the same results as brute-force search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugelake.llm.search import (
    MTree,
    build_index,
    quantize,
    compute_score_lower_bounds,
    top_k,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), id)
            for id, vector in rows
            if id != query_id
        )
        yield from (
            (query_id, rank, id, -score)
            for rank, (score, id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize("spread, width", [(2, 3), (200, 2), (200, 24), (2**29, 4)])
def test_tree_search_is_exact_with_ties_and_large_scores(spread, width):
    vectors = np.random.default_rng(spread).integers(-spread, spread, (900, width))
    vectors[:300] = vectors[0]
    ids = np.random.default_rng(0).permutation(900)
    scores, neighbor_ids, _ = MTree.load(ids, vectors, leaf_size=8, fanout=4).search(
        vectors[::20], 7, ids[::20]
    )
    rows = list(zip(ids.tolist(), vectors.tolist()))
    assert list(zip(neighbor_ids.ravel(), scores.ravel())) == [
        row[2:] for row in brute_force_top_k(rows, rows[::20], 7)
    ]


def test_stored_bounds_prune_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-1000, 1000, (40, 16)).repeat(200, axis=0) + rng.integers(
        -20, 20, (8000, 16)
    )
    *_, num_products = MTree.load(np.arange(8000), vectors).search(
        vectors[::100], 5, None
    )
    assert num_products < 0.25 * 80 * 8000


def test_reusing_top_k_across_trees_reduces_dot_products():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-1000, 1000, (12_000, 3))
    trees = [
        MTree.load(ids, vectors[ids], 16, 4) for ids in np.split(np.arange(12_000), 6)
    ]
    queries = vectors[:1]
    running_top_k, total_products = (), 0
    for tree in trees:
        *running_top_k, num_products = tree.search(queries, 5, None, running_top_k)
        total_products += num_products
    expected = brute_force_top_k(
        list(enumerate(vectors.tolist())), [(None, queries[0].tolist())], 5
    )
    assert list(zip(running_top_k[1][0], running_top_k[0][0])) == [
        row[2:] for row in expected
    ]
    assert total_products < sum(tree.search(queries, 5, None)[2] for tree in trees)


def test_top_k_matches_brute_force_with_mixed_dimensions_and_integer_widths(spark):
    rng = np.random.default_rng(4)
    rows = [(id, rng.integers(-2, 3, rng.integers(1, 4)).tolist()) for id in range(400)]
    rows += [
        (400 + i, [boundary, 0, 0, -boundary])
        for i, boundary in enumerate((127, 128, -128, 32_768, 2**30))
    ]
    vectors_df = table(spark, VECTORS_SCHEMA, rows)
    result_df = top_k(
        build_index(vectors_df, tree_rows=10),
        vectors_df.filter("vec_id % 4 = 0"),
        5,
        block_queries=16,
    )
    assert_same_rows(result_df, brute_force_top_k(rows, rows[::4], 5))


def test_top_k_matches_brute_force_with_multiple_trees_and_query_blocks(spark):
    rows = list(enumerate(np.random.default_rng(2).integers(-3, 4, (600, 5)).tolist()))
    vectors_df = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, rows), "vector", "tree", "score", "rank"
    )
    result_df = top_k(
        build_index(vectors_df, tree_rows=150),
        vectors_df.filter("vec_id % 20 = 0"),
        5,
        block_queries=8,
    )
    assert_same_rows(result_df, brute_force_top_k(rows, rows[::20], 5))


def test_top_k_handles_duplicates_nulls_and_empty_inputs(spark):
    valid_rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [3]),
        (1, [3]),
        (2, []),
        (3, [0, 0, 5]),
        (4, [-1, -1]),
        (7, [2**40, 0]),
    ]
    vectors_df = table(
        spark, VECTORS_SCHEMA, [*valid_rows, (5, None), (6, [1, None]), (None, [9, 9])]
    )
    index = build_index(vectors_df, tree_rows=2)
    assert_same_rows(
        top_k(index, vectors_df, 10),
        brute_force_top_k(valid_rows, dict(valid_rows).items(), 10),
    )
    assert_same_rows(
        top_k(index, vectors_df.filter("vec_id = 0"), 2, skip_own=False),
        [(0, 1, 7, 2**40), (0, 2, 0, 5)],
    )
    empty_df = table(spark, VECTORS_SCHEMA, [])
    assert (
        top_k(build_index(empty_df), vectors_df, 5).count()
        == top_k(index, empty_df, 5).count()
        == 0
    )


def test_quantize_floors_values_nulls_non_finite_vectors_and_raises_on_overflow(spark):
    rows = [
        ([0.5, -0.001],),
        ([np.nan],),
        ([-np.inf],),
        ([None, 1.0],),
        ([3e38, np.nan],),
        (None,),
    ]
    actual = (
        table(spark, "vector array<float>", rows, 1)
        .select(quantize(F.col("vector"), 256))
        .collect()
    )
    assert [row[0] for row in actual] == [[128, -1], None, None, None, None, None]
    with pytest.raises(Exception, match="too large for an integer"):
        table(spark, "vector array<float>", [([3e38],)], 1).select(
            quantize(F.col("vector"), 256)
        ).collect()


def test_large_values_are_scored_exactly_and_raise_only_on_actual_overflow():
    vectors = np.array(
        [[256, 0], [256 * 10**7, 0], [128, 0], [2**54 + 1, 2**54], [0, 0]]
    )
    ids = np.arange(5)
    tree = MTree.load(ids, vectors)
    scores, neighbor_ids, _ = tree.search(
        np.array([[256, 0], [2**20, -(2**20)]]), 3, ids[:2]
    )
    assert (
        neighbor_ids.tolist() == [[3, 1, 2], [0, 2, 3]]
        and scores[0, 0] == 2**62 + 256
        and scores[1, 2] == 2**20
    )
    with pytest.raises(OverflowError):
        tree.search(vectors[1:2], 1, None)


def test_queries_on_clustered_vectors_visit_under_a_quarter_of_trees_on_average(spark):
    rng = np.random.default_rng(5)
    matrix = rng.integers(-256, 256, (64, 16))[
        rng.integers(0, 64, 8192)
    ] + rng.integers(-12, 12, (8192, 16))
    rows = list(enumerate(matrix.tolist()))
    vectors_df = table(spark, VECTORS_SCHEMA, rows)
    index = build_index(vectors_df, tree_rows=256)
    queries_df = vectors_df.filter("vec_id % 200 = 0")
    assert_same_rows(
        top_k(index, queries_df, 5), brute_force_top_k(rows, rows[::200], 5)
    )

    _, queries, lower_bounds = map(
        np.array,
        zip(
            *compute_score_lower_bounds(
                index, queries_df.toDF("id", "vector"), 5
            ).collect()
        ),
    )
    visited_counts = [
        len(trees)
        for trees in index.routing.groves(queries, lower_bounds, grove_trees=1)
    ]
    assert index.routing.trees == 32 and np.mean(visited_counts) < 32 / 4
