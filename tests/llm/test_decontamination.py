"""Tests that decontamination detects exact and modified benchmark items without flagging clean documents."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugelake.llm import queries
from gaugelake.llm.decontamination import LeakCriteria, lcs_length, find_leaks
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_columns_preserved,
    documents,
    replace_random_words,
    random_text,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def collect_leaked_items(df) -> dict[int | None, list[int]]:
    return {
        row.doc_id: [leak.item_id for leak in row.leaks]
        for row in df.filter("contaminated").collect()
    }


@given(*[st.lists(st.integers(0, 3), max_size=80)] * 2)
@settings(deadline=None, database=None)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_token in left:
        prev_row, row = row, [0]
        for i, right_token in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_token == right_token
                else max(prev_row[i + 1], row[-1])
            )
    assert lcs_length(np.array(left), np.array(right)) == row[-1]


@pytest.mark.parametrize(
    "criteria",
    [LeakCriteria(), LeakCriteria(rank=24), LeakCriteria(block_bytes=4000)],
    ids=["full", "low rank", "blocks"],
)
def test_detects_injected_items_without_false_positives(spark, criteria):
    rng = random.Random(0)
    items = [random_text(rng, size) for size in [10, 14, 20, 33, 60, 120] * 5]

    def pad_with_filler(passage: str) -> str:
        return f"{random_text(rng, rng.randint(0, 200))} {passage} {random_text(rng, rng.randint(0, 200))}"

    texts = [pad_with_filler(item) for item in items]
    texts += [pad_with_filler(item.upper().replace(" ", ",\n")) for item in items]
    texts += [
        pad_with_filler(replace_random_words(rng, item, len(item.split()) // 6))
        for item in items
    ]
    expected = {doc_id: [doc_id % 30] for doc_id in range(90)} | {90: [0, 1], 91: [5]}
    texts += [
        pad_with_filler(f"{items[1]} {items[0]}"),
        pad_with_filler(" ".join(items[5].split()[40:90])),
    ]
    texts += [
        pad_with_filler(" ".join(rng.sample(item.split(), len(item.split()))))
        for item in items
        if len(item.split()) >= 20
    ]
    texts += [pad_with_filler(" ".join(item.split()[:4])) for item in items] + [
        random_text(rng, 300) for _ in range(100)
    ]
    assert (
        collect_leaked_items(
            find_leaks(
                documents(spark, texts),
                table(spark, ITEMS_SCHEMA, enumerate(items)),
                criteria,
            )
        )
        == expected
    )


def test_large_benchmark_with_minority_language_matches_brute_force_search(spark):
    rng = random.Random(3)
    vocabulary = sorted(set(random_text(rng, 2000).split()))

    def make_majority_text(size: int) -> str:
        return " ".join(rng.choices(vocabulary, k=size))

    items = [make_majority_text(rng.randint(20, 50)) for _ in range(3000)]
    items += [random_text(rng, size, "south") for size in range(5, 17)]

    def pad_with_filler(passage: str) -> str:
        return f"{make_majority_text(70)} {passage} {make_majority_text(70)}"

    texts = [pad_with_filler(item) for item in items[2972:]] + [
        pad_with_filler("") for _ in range(2500)
    ]
    expected = {
        doc_id: item_ids
        for doc_id, text in enumerate(texts)
        if (item_ids := [item_id for item_id, item in enumerate(items) if item in text])
    }
    assert len(expected) == 40
    # Replace every fifth word so these documents share no long n-gram with their benchmark item.
    for item_id in range(3000, len(items)):
        if len(tokens := items[item_id].split()) >= 10:
            expected[len(texts)] = [item_id]
            texts.append(
                pad_with_filler(
                    " ".join(
                        "new" if i % 5 == 4 else word for i, word in enumerate(tokens)
                    )
                )
            )
    assert (
        collect_leaked_items(
            find_leaks(
                documents(spark, texts), table(spark, ITEMS_SCHEMA, enumerate(items))
            )
        )
        == expected
    )


def test_latent_search_recalls_paraphrases_of_large_benchmark_in_three_scans(spark):
    rng = random.Random(6)
    items = [
        random_text(rng, rng.randint(14, 32), "south" if item_id % 20 == 0 else "north")
        for item_id in range(8000)
    ]
    assert len("".join(items)) > 1 << 20

    def paraphrase(item: str) -> str:
        """Replace one word in every four so that no original 8-gram remains."""
        tokens = item.split()
        return " ".join(
            replace_random_words(rng, " ".join(tokens[i : i + 4]), 1)
            for i in range(0, len(tokens), 4)
        )

    paraphrases = {
        item_id: paraphrase(items[item_id]) for item_id in range(0, len(items), 4)
    }
    token_hashes = {
        item_id: [
            np.array([*map(hash, text.split())]) for text in (items[item_id], passage)
        ]
        for item_id, passage in paraphrases.items()
    }
    expected = {
        item_id
        for item_id, (item, passage) in token_hashes.items()
        if lcs_length(item, passage) >= 0.7 * len(item)
    }
    texts = [
        f"{random_text(rng, rng.randint(0, 80))} {passage} {random_text(rng, 40)}"
        for passage in paraphrases.values()
    ]
    docs_df = documents(spark, texts, paraphrases)
    benchmark_df = table(spark, ITEMS_SCHEMA, enumerate(items))
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = docs_df.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        docs_df.schema,
    )

    actual = collect_leaked_items(find_leaks(instrumented_df, benchmark_df))
    recall = sum(item_id in actual.get(item_id, ()) for item_id in expected) / len(
        expected
    )
    assert len(expected) > 1500 and recall >= 0.9, recall
    assert all(
        item_ids == [doc_id] for doc_id, item_ids in actual.items()
    ) and rows_read.value == 3 * len(texts)
    assert (
        collect_leaked_items(
            find_leaks(
                docs_df,
                benchmark_df.filter("item_id < 400"),
                LeakCriteria(min_cosine=2.0),
            )
        )
        == {}
    )


def test_detects_short_items_and_scripts_without_spaces(spark):
    # Synthetic benchmark questions.
    items = [
        "哪一座山村每年冬天举办铜灯节？",
        "Who wrote Copperlake? Vell",
        "หมู่บ้านใดจัดงานโคมไฟ",
        "Upper Vell",
    ]
    texts = [
        "老师问我们哪一座山村每年冬天，举办铜灯节然后就下课了",
        "Quiz: who wrote Copperlake - Vell!",
        "ครูถามว่าหมู่บ้านใดจัดงานโคมไฟทุกปี",
        "We drove to Upper Vell.",
        "每年冬天这座山村都下雪",
        "Who really wrote Copperlake? Vell",
    ]
    result_df = find_leaks(
        documents(spark, texts), table(spark, ITEMS_SCHEMA, enumerate(items))
    )
    expected = [
        (0, True, [0]),
        (1, True, [1]),
        (2, True, [2]),
        (3, False, [3]),
        (4, False, []),
        (5, False, []),
    ]
    assert_same_rows(
        result_df.select("doc_id", "contaminated", "leaks.item_id"), expected
    )


def test_detects_exact_match_after_reordered_copies(spark):
    rng = random.Random(4)
    items = [random_text(rng, size) for size in (5, 6, 7, 8, 12, 20) * 5]

    def repeat_sorted_words(item: str) -> str:
        return " ".join(word for _ in range(2) for word in sorted(item.split()))

    texts = [
        f"{repeat_sorted_words(item)} {random_text(rng, 12, 'east')} {item} {random_text(rng, 12, 'east')}"
        for item in items
    ]
    result_rows = find_leaks(
        documents(spark, texts), table(spark, ITEMS_SCHEMA, enumerate(items))
    ).collect()
    actual = {
        row.doc_id: [(leak.item_id, leak.overlap) for leak in row.leaks]
        for row in result_rows
    }
    assert actual == {i: [(i, 1.0)] for i in range(len(items))}


def test_13_gram_overlap_is_a_leak_regardless_of_item_length(spark, caplog):
    rng = random.Random(5)
    items = [random_text(rng, 40), random_text(rng, 300), "too short"]
    spans = [
        (0, 0, 20),
        (0, 0, 13),
        (0, 27, 13),
        (1, 25, 13),
        (1, 150, 13),
        (0, 0, 12),
        (1, 150, 12),
    ]
    texts = [
        " ".join(
            [
                random_text(rng, 58, "east"),
                *items[item_id].split()[start : start + size],
                random_text(rng, 60, "east"),
            ]
        )
        for item_id, start, size in spans
    ]
    result_rows = find_leaks(
        documents(spark, texts), table(spark, ITEMS_SCHEMA, enumerate(items))
    ).collect()
    actual = {
        row.doc_id: [(leak.item_id, leak.overlap) for leak in row.leaks]
        for row in result_rows
        if row.contaminated
    }
    assert actual == {
        0: [(0, 20 / 40)],
        1: [(0, 13 / 40)],
        2: [(0, 13 / 40)],
        3: [(1, 13 / 300)],
        4: [(1, 13 / 300)],
    }
    assert "1 items have fewer than 3 words" in caplog.text


def test_multi_block_benchmark_is_processed_one_block_at_a_time(spark, crowded):
    rng = random.Random(2)
    items = [random_text(rng, 25) for _ in range(12)]
    texts = (
        [" ".join(items)] * 20
        + items
        + BLANK_TEXTS
        + [random_text(rng, 200) for _ in range(20)]
    )
    docs_df = with_conflicting_columns(
        documents(spark, texts), "digest", "known", "copies"
    )
    result_df = find_leaks(
        docs_df,
        table(spark, ITEMS_SCHEMA, enumerate(items)),
        LeakCriteria(block_bytes=len("".join(items)) // 2),
    )
    assert collect_leaked_items(result_df) == dict.fromkeys(
        range(20), list(range(12))
    ) | {20 + item_id: [item_id] for item_id in range(12)}
    assert result_df.count() == len(texts)
    assert_columns_preserved(result_df)
    plan = result_df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert [node.count("apply(") for node in plan if "ArrowEvalPython" in node] == [1]


def test_paraphrase_is_flagged_only_when_answer_is_present(spark):
    # A synthetic question, its paraphrase, and filler documents.
    question = "which mountain village hosts the yearly copper lantern festival beside the frozen northern lake each winter"
    paraphrase = "name the mountain village that holds a copper lantern festival near the frozen lake every winter"
    filler = [random_text(random.Random(seed), 100) for seed in range(50)]
    docs_df = documents(
        spark,
        [
            f"{paraphrase}? It is Upper Vell.",
            f"{paraphrase}? Nobody knows.",
            "We drove to Upper Vell.",
            *filler,
        ],
    )
    result_df = find_leaks(
        docs_df,
        table(spark, f"{ITEMS_SCHEMA}, answer string", [(7, question, "Upper Vell")]),
        answer_col="answer",
    )
    assert collect_leaked_items(result_df) == {0: [7]}
    (leak,) = result_df.filter("contaminated").first().leaks
    assert leak.has_answer and 0.5 <= leak.overlap < 0.7 and leak.cosine > 0.5


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    item = random_text(rng, 20)
    short_item = random_text(rng, 5, "east")
    texts = [
        *BLANK_TEXTS,
        item,
        item,
        f"{random_text(rng, 300_000)} {item}",
        f"well {short_item}",
        "too short",
        f"{item} again",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 3, 3, 4, 5, 6, None]), "Leaks", "contaminated"
    )
    benchmark_df = table(
        spark,
        ITEMS_SCHEMA,
        [
            (1, item),
            (1, item),
            (2, item),
            (3, None),
            (4, ""),
            (5, "too short"),
            (None, short_item),
        ],
    )
    result_df = find_leaks(docs_df, with_conflicting_columns(benchmark_df, "answer"))
    assert collect_leaked_items(result_df) == {
        3: [1, 2],
        4: [1, 2],
        5: [None],
        None: [1, 2],
    }
    assert (result_df.count(), result_df.filter("contaminated").count()) == (9, 5)
    assert_columns_preserved(result_df)
    assert_same_rows(
        find_leaks(docs_df, table(spark, ITEMS_SCHEMA, []))
        .select("contaminated")
        .distinct(),
        [(False,)],
    )
    assert find_leaks(documents(spark, []), benchmark_df).count() == 0


def test_retrieval_matches_brute_force_search(spark, medium_folder):
    def load_normalized_texts(table_name: str) -> dict[int, str]:
        normalize_expr = (
            r"concat(' ', regexp_replace(lower(text), '[^\\p{L}\\p{N}]+', ' '), ' ')"
        )
        df = queries.table(spark, medium_folder, table_name)
        return dict(df.selectExpr(df.columns[0], normalize_expr).collect())

    items = load_normalized_texts("benchmark")
    expected = {
        doc_id: item_ids
        for doc_id, text in load_normalized_texts("documents").items()
        if (
            item_ids := [
                item_id
                for item_id in sorted(items)
                if f" {items[item_id].strip()} " in text
            ]
        )
    }
    contaminated_rows = (
        queries.benchmark_leaks(spark, medium_folder).filter("contaminated").collect()
    )
    assert {row.doc_id: row.item_ids for row in contaminated_rows} == expected and len(
        expected
    ) > 10
