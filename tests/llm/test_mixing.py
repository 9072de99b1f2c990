"""Tests that source mixing allocates Sainte-Laguë quotas and fills them exactly."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from gaugelake.llm.mixing import interleave, mix_sources, assign_round_robin_weights
from gaugelake.llm.sharding import assign_shards
from gaugelake.runtime import stored
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_columns_preserved,
    table,
    with_conflicting_columns,
)

DOCS = "doc_id bigint, text string, source string"
WEIGHTS = "source string, weight double"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["big"] * 150 + ["Z"] * 3 + ["é"] * 30 + [""] * 20 + [None] * 25
    base_rows = [
        (doc_id, "w\t" * rng.randint(1, 90), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *base_rows,
        base_rows[0],
        (None, "a b", "big"),
        (900, "w " * 40_000, "é"),
        *((901, blank, "mute") for blank in BLANK_TEXTS),
    ]


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark, rows):
    weights_df = assign_round_robin_weights(table(spark, DOCS, rows), (5, 2, 1))
    assert_same_rows(
        weights_df, zip(["", "Z", "big", "mute", "é", None], [5.0, 2.0, 1.0] * 2)
    )


def test_targets_quotas_and_spans_match_sequential_reference(spark, rows):
    docs_df = with_conflicting_columns(
        table(spark, DOCS, rows), "Size", "end", "position", "copy"
    )
    weights = {"": 5, "Z": 2, "big": 1, "mute": 5, "é": 2, None: 1}
    mix = mix_sources(
        docs_df,
        assign_round_robin_weights(docs_df, (5, 2, 1)),
        block_words=50,
        shards=6,
    )
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    capped_sources: set = set()
    while True:
        words_per_weight = (
            sizes.total() - sum(3 * sizes[name] for name in capped_sources)
        ) / sum(weights[name] for name in weights.keys() - capped_sources)
        if not (
            over_cap := {
                name
                for name in weights.keys() - capped_sources
                if words_per_weight * weights[name] > 3 * sizes[name]
            }
        ):
            break
        capped_sources |= over_cap
    targets = {
        name: min(3.0 * sizes[name], words_per_weight * weight)
        for name, weight in weights.items()
    }
    assert_same_rows(
        mix.documents.select("source", "source_size", "target").distinct(),
        [(name, sizes[name], targets[name]) for name in weights],
    )

    total_blocks = (sizes.total() + 25) // 50
    allocated_blocks = Counter()
    expected = Counter()
    for block in range(total_blocks):
        next_source = max(
            [None, *sorted(filter(lambda name: name is not None, weights))],
            key=lambda name: targets[name] / (2 * allocated_blocks[name] + 1),
        )
        allocated_blocks[next_source] += 1
        expected[
            next_source,
            next(
                shard for shard in range(6) if block < total_blocks * (shard + 1) // 6
            ),
        ] += 1
    quotas = mix.quotas.collect()
    assert Counter({(row.source, row.shard): row.blocks for row in quotas}) == expected

    sampled_words, span_words = Counter(), Counter()
    for row in mix.documents.collect():
        assert (
            0 <= row.taken <= 3 * row.size
            and abs(row.copies * row.size - row.taken) <= row.size / 2
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[name] - target) <= 50 for name, target in targets.items()
    )
    for row in mix.spans().collect():
        assert 0 <= row.first_word < row.end_word <= row.size
        span_words[row.source, row.shard] += row.end_word - row.first_word
    assert span_words == Counter(
        {(row.source, row.shard): row.end - row.start for row in quotas}
    )
    assert mix.whole_documents().count() == sum(
        row.copies for row in mix.documents.select("copies").collect()
    )
    assert_columns_preserved(mix.whole_documents())


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark, rows):
    def collect_sample(input_rows, partitions, seed):
        weights_df = table(spark, WEIGHTS, [("big", 1.0)])
        mix = mix_sources(
            table(spark, DOCS, input_rows, partitions),
            weights_df,
            share=0.05,
            seed=seed,
        )
        return Counter(
            mix.documents.filter("taken > 0")
            .select("doc_id", "source", "taken")
            .collect()
        )

    baseline = collect_sample(rows, 1, 0)
    assert baseline == collect_sample(rows[::-1], 4, 0) != collect_sample(
        rows, 1, 1
    ) and {row.source for row in baseline} == {"big"}


def test_dropping_text_gives_same_mix_without_recounting_words(spark, rows):
    docs_df = with_conflicting_columns(table(spark, DOCS, rows), "Size", "draw")
    weights_df = table(spark, WEIGHTS, [("é", 1.0)])
    result_df = mix_sources(docs_df, weights_df, keep_text=False).documents
    assert "regexp_" not in result_df._jdf.queryExecution().optimizedPlan().toString()
    assert Counter(result_df.collect()) == Counter(
        mix_sources(docs_df, weights_df).documents.drop("text").collect()
    )
    assert (
        mix_sources(
            table(spark, DOCS, []), weights_df, keep_text=False
        ).documents.count()
        == 0
    )


def test_handles_ties_missing_weights_and_empty_input(spark):
    docs_df = table(
        spark,
        DOCS,
        [(doc_id, "w " * 10, source) for doc_id, source in enumerate("abcd")],
    )
    weights_df = table(
        spark,
        WEIGHTS,
        [("b", 0.5), ("b", 0.5), ("a", 1.0), ("c", None), ("d", -1.0), ("absent", 9.0)],
    )
    mix = mix_sources(docs_df, weights_df, share=0.75, block_words=10, shards=2)
    assert_same_rows(
        mix.documents.select("source", "target", "taken"),
        [("a", 15.0, 20), ("b", 15.0, 10), ("c", 0.0, 0), ("d", 0.0, 0)],
    )
    assert_same_rows(
        mix_sources(docs_df, table(spark, WEIGHTS, []))
        .documents.select("target", "taken")
        .distinct(),
        [(0.0, 0)],
    )
    assert mix_sources(table(spark, DOCS, []), weights_df).documents.count() == 0


def test_shards_preserve_source_proportions_and_repeats_are_one_epoch_apart(spark):
    rng = random.Random(1)
    sources = ["big"] * 2400 + ["small"] * 300 + [None] * 900
    docs_df = table(
        spark,
        DOCS,
        [
            (doc_id, "w " * rng.randint(0, 40) or None, source)
            for doc_id, source in enumerate(sources)
        ],
    )
    mix = mix_sources(
        docs_df, table(spark, WEIGHTS, [("big", 2.0), ("small", 1.0), (None, 2.0)])
    )
    interleaved_df = interleave(
        with_conflicting_columns(
            stored(mix.whole_documents().select(docs_df.columns)), "EPOCH", "starts"
        )
    )
    result_df = stored(
        assign_shards(interleaved_df, 8, order_col="turn", size_col="size")
    )
    assert_columns_preserved(result_df)
    result_rows = result_df.orderBy("shard", "slot").collect()
    assert [row.turn for row in result_rows] == sorted(row.turn for row in result_rows)

    max_doc_size = max(row.size for row in result_rows)
    for source in set(sources):
        source_rows = [row for row in result_rows if row.source == source]
        quota = sum(row.size for row in source_rows) / 8
        assert all(
            abs(sum(row.size for row in source_rows if row.shard == shard) - quota)
            <= 2 * max_doc_size
            for shard in range(8)
        )
        epoch_size = sources.count(source)
        assert all(
            (row.doc_id, row.epoch)
            == (source_rows[i % epoch_size].doc_id, i // epoch_size)
            for i, row in enumerate(source_rows)
        )
    assert max(row.epoch for row in result_rows) == 2
    assert interleave(table(spark, DOCS, [])).count() == 0
