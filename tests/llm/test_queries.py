"""End-to-end tests for the corpus queries and pipeline."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from gaugelake.llm import queries, queries_sql
from gaugelake.runtime import stored
from tests.comparing import assert_same_table, run_sql
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_columns_preserved,
    replace_random_words,
    random_text,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
QUERIES_WITH_SQL = [
    "repeated_passages",
    "archived_pages",
    "nearest_vectors",
    "near_duplicate_classes",
    "infilling_examples",
    "importance_sample",
    "exact_copies",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, medium_folder, name):
    assert_same_table(
        getattr(queries, name)(spark, medium_folder),
        run_sql(getattr(queries_sql, name.upper()), medium_folder),
    )


@pytest.mark.parametrize(
    "name", ["infilling_examples", "importance_sample", "exact_copies"]
)
def test_query_matches_reference_sql_on_edge_case_texts_with_skewed_keys(
    spark, tmp_path, crowded, name
):
    # Synthetic fragments: ASCII and Unicode whitespace, sentinel tokens, and characters of up to four UTF-8 bytes.
    fragments = [
        *" \t\n\x0b\x0c\r\x00\x1c\x85\xa0\u2003\u0301aZ9İß語😀_-<>",
        "<P>",
        "<S",
        "M>",
        " word ",
        " Word ",
    ]
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([1, 2, 6, 150])))
        for _ in range(400)
    ]
    texts += [
        *BLANK_TEXTS,
        "x" * 300,
        random_text(rng, 30_000),
        *[random_text(rng, 25)] * 200,
    ]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts, -5)]
    table(spark, DOCUMENTS_SCHEMA, rows, partitions=5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    benchmark_df = table(
        spark, "item_id bigint, text string", enumerate([None, *texts[:40]])
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    expected = run_sql(getattr(queries_sql, name.upper()), str(tmp_path))
    assert_same_table(getattr(queries, name)(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "query", [queries.balanced_shards, queries.source_mix, queries.exact_copies]
)
def test_sharding_mixing_and_exact_deduplication_avoid_python_udfs_and_cross_joins(
    spark, small_folder, query
):
    result_df = query(spark, small_folder)
    assert result_df.count() == queries.table(spark, small_folder, "documents").count()
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    item = random_text(rng, 25)
    clean_rows = [
        (doc_id, random_text(rng, 120, language), language, "ab"[doc_id % 3 == 0])
        for doc_id, language in enumerate(["north", "south"] * 80)
    ]
    clean_rows += [
        (160, random_text(rng, 60_000), None, None),
        (None, random_text(rng, 50), "north", "a"),
    ]
    unknown_language_rows = [
        (200 + i, text, None, "a")
        for i, text in enumerate([*BLANK_TEXTS, "совсем другое письмо " * 9])
    ]
    duplicate_rows = [
        clean_rows[0],
        (300, *clean_rows[1][1:]),
        (301, replace_random_words(rng, clean_rows[2][1], 1), "north", "b"),
    ]
    contaminated_rows = [(400, f"{random_text(rng, 90)} {item}", "north", "a")]
    table(spark, "item_id bigint, text string", [(1, item)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    docs_df = with_conflicting_columns(
        table(
            spark,
            DOCUMENTS_SCHEMA,
            clean_rows + unknown_language_rows + duplicate_rows + contaminated_rows,
        ),
        "score",
        "leaks",
        "size",
        "copies",
    )
    columns, stage_id_counts = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, str(tmp_path)))
        assert (
            docs_df.columns == columns
            and docs_df.filter("score = 'mine' AND size = 'mine'").count()
            == docs_df.count()
        )
        stage_id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    assert stage_id_counts[:3] == [
        Counter(row[0] for row in rows)
        for rows in (
            clean_rows + duplicate_rows + contaminated_rows,
            clean_rows + contaminated_rows,
            clean_rows,
        )
    ]
    assert (
        stage_id_counts[3].keys() <= stage_id_counts[2].keys()
        and max(stage_id_counts[3].values()) == 3
    )

    sharded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert (
        sharded_df.select("shard", "slot").distinct().count()
        == stage_id_counts[3].total()
    )
    assert_columns_preserved(sharded_df)


def test_pipeline_keeps_documents_without_labels_or_sources(spark, tmp_path):
    rng = random.Random(1)
    rows = [(doc_id, random_text(rng, 64), None, None) for doc_id in range(6)]
    table(spark, DOCUMENTS_SCHEMA, [*rows, rows[0], (None,) * 4]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, "item_id bigint, text string", [(None, None)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ) == list(range(6))


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, "item_id bigint, text string", []).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.count() == 0 and result_df.columns[-3:] == [
        "size",
        "shard",
        "slot",
    ]
