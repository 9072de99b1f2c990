"""Tests that shards are contiguous, co-locate identical texts and minimize the maximum shard size."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugelake.llm.sharding import (
    Boundary,
    assign_shards,
    find_minimax_cuts,
    write_shards,
)
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)


def compute_shard_sizes(
    group_sizes: list[int], shards: int, probes: int, max_boundaries: int = 10**6
) -> tuple[list[int], int]:
    """Return the shard sizes and the number of boundaries the search looked up."""
    prefix_sums = list(accumulate(group_sizes, initial=0))
    requested_indices = []

    def look_up_boundaries(indices):
        requested_indices.extend(indices)
        return [Boundary(i, prefix_sums[i], i) for i in indices]

    starts = find_minimax_cuts(
        Boundary(len(group_sizes), prefix_sums[-1], len(group_sizes)),
        shards,
        look_up_boundaries,
        max_boundaries,
        probes,
    )
    return [
        end - start
        for start, end in pairwise([*(start.size for start in starts), prefix_sums[-1]])
    ], len(requested_indices)


@given(
    st.lists(st.integers(1, 9) | st.integers(1, 500), min_size=1, max_size=90),
    st.integers(1, 6),
)
@settings(deadline=None, database=None, max_examples=150)
def test_max_shard_size_is_optimal(group_sizes, shards):
    prefix_sums = list(accumulate(group_sizes, initial=0))

    @cache
    def compute_minimax_size(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1:
            return prefix_sums[-1] - prefix_sums[start]
        return min(
            max(
                prefix_sums[end] - prefix_sums[start],
                compute_minimax_size(end, remaining_shards - 1),
            )
            for end in range(start, len(prefix_sums))
        )

    shard_sizes, _ = compute_shard_sizes(group_sizes, shards, probes=1)
    assert (
        max(shard_sizes) == compute_minimax_size(0, shards)
        and len(shard_sizes) == min(shards, len(group_sizes))
        and min(shard_sizes) > 0
    )
    assert max(
        compute_shard_sizes(group_sizes, shards, probes=1, max_boundaries=1)[0]
    ) == compute_minimax_size(0, shards)


def test_cut_search_is_exact_with_few_boundary_lookups():
    rng = random.Random(0)
    group_sizes = [int(rng.lognormvariate(7, 1.2)) + 16 for _ in range(300_000)]
    shard_sizes, num_lookups = compute_shard_sizes(group_sizes, 40, probes=8192)
    assert (
        max(shard_sizes) == max(compute_shard_sizes(group_sizes, 40, probes=10**7)[0])
        and num_lookups < 40_000
    )
    assert max(
        compute_shard_sizes(group_sizes, 40, probes=8192, max_boundaries=1)[0]
    ) == max(shard_sizes)


@pytest.mark.parametrize("shards, max_boundaries", [(7, 1), (300, 4000)])
def test_cut_search_is_exact_with_limited_memory(shards, max_boundaries):
    group_sizes = random.Random(2).choices(range(1, 100), k=20_000)
    shard_sizes, _ = compute_shard_sizes(
        group_sizes, shards, probes=16, max_boundaries=max_boundaries
    )
    assert max(shard_sizes) == max(
        compute_shard_sizes(group_sizes, shards, probes=10**6)[0]
    )


def test_oversized_group_leaves_other_shards_balanced():
    shard_sizes, _ = compute_shard_sizes(
        [10] * 450 + [5000] + [10] * 450, 11, probes=16
    )
    assert sorted(shard_sizes) == [900] * 10 + [5000]


@pytest.mark.parametrize("shards", [1, 7])
def test_assigns_contiguous_slots_and_colocates_identical_texts(
    spark, crowded, shards, tmp_path
):
    rng = random.Random(1)
    texts = (
        [random_text(rng, rng.randint(1, 80), "south") for _ in range(200)]
        + ["hot"] * 120
        + BLANK_TEXTS * 2
    )
    ids = [None, None, *range(2, 318), 317, 317, *range(320, len(texts))]
    result_df = assign_shards(
        with_conflicting_columns(
            documents(spark, texts, ids), "Size", "slot", "groups"
        ),
        shards,
    )
    rows = result_df.collect()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    shard_sizes = Counter()
    for row in rows:
        assert row.size == len((row.text or "").encode()) + 16
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text].add(row.shard)
        shard_sizes[row.shard] += row.size
    assert len(rows) == len(texts) and set(slots_by_shard) == set(range(shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_text.values()) and max(
        shard_sizes.values()
    ) < 1.25 * min(shard_sizes.values())
    assert_columns_preserved(result_df)
    reordered_df = assign_shards(documents(spark, texts[::-1], ids[::-1]), shards)
    assert reordered_df.exceptAll(result_df.select(*reordered_df.columns)).count() == 0
    write_shards(reordered_df, str(tmp_path / "shards"))
    assert len(list((tmp_path / "shards").glob("shard=*"))) == shards


def test_handles_fewer_rows_than_shards_long_text_and_empty_input(spark):
    rows = (
        assign_shards(documents(spark, ["é" * 3_000_000, "b"]), 40)
        .select("size", "shard", "slot")
        .collect()
    )
    assert {(row.size, row.slot) for row in rows} == {(6_000_016, 0), (17, 0)} and {
        row.shard for row in rows
    } == {0, 1}
    assert assign_shards(documents(spark, []), 40).count() == 0
