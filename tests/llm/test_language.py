"""Tests for language identification: probability normalization, held-out accuracy and rejection."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest

from gaugelake.llm import queries
from gaugelake.llm.language import (
    extract_char_ngrams,
    fit_language_models,
    identify_languages,
)
from tests.llm.corpus import (
    BLANK_TEXTS,
    SYLLABLES,
    assert_columns_preserved,
    documents,
    random_text,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [
        (random_text(rng, rng.randint(5, 150), language), language)
        for language in ("north", "south")
        for _ in range(150)
    ]
    return table(
        spark,
        LABELLED_SCHEMA,
        [*rows, rows[0], (None, "west"), ("zzz zzz", None), ("123", "north")],
    )


@pytest.fixture(scope="module")
def models(labelled):
    return fit_language_models(labelled)


def test_probabilities_sum_to_one_per_context_even_when_pruned(labelled, models):
    contexts = extract_char_ngrams(pa.array(["skor la qqq"]))[0] & np.uint64(2**48 - 1)
    all_symbols = np.arange(2**16, dtype=np.uint64) << np.uint64(48)
    pruned_models = fit_language_models(labelled, max_ngrams=400)
    assert (
        sum(
            len(level.shares.hashes)
            for levels in pruned_models.levels.values()
            for level in levels
        )
        <= 400
    )
    for model in (models, pruned_models):
        for context in contexts:
            assert [
                probs.sum() for probs in model.probabilities(context | all_symbols)
            ] == pytest.approx([1, 1], abs=1e-4)


def test_prunes_and_logs_only_when_max_ngrams_is_exceeded(labelled, models, caplog):
    def count_ngrams(model) -> int:
        return sum(
            len(level.shares.hashes)
            for levels in model.levels.values()
            for level in levels
        )

    total_ngrams = count_ngrams(models)
    assert (
        count_ngrams(fit_language_models(labelled, max_ngrams=total_ngrams))
        == total_ngrams
    )
    assert "prunes" not in caplog.text
    assert (
        0.9 * (total_ngrams // 2)
        <= count_ngrams(fit_language_models(labelled, max_ngrams=total_ngrams // 2))
        <= total_ngrams // 2
    )
    assert all(
        f"prunes the probability mass of {language} by" in caplog.text
        for language in ("north", "south")
    )


def char_ngrams(text: str) -> list[str]:
    return [f"   {text} "[i : i + 4] for i in range(len(text) + 1)]


def fit_reference_model(*texts: str) -> Callable[[str], float]:
    """Fit a textbook interpolated Kneser-Ney model that returns the probability of a 4-gram's last character."""
    counts = {4: Counter(ngram for text in texts for ngram in char_ngrams(text))}
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram: str) -> float:
        if not ngram:
            return 2.0**-16
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(counts[len(ngram)].values())
        discount = min(
            max(
                (count_of_counts[1] + 1)
                / (count_of_counts[1] + 2 * count_of_counts[2] + 2),
                0.1,
            ),
            0.95,
        )
        successor_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        backoff_prob = compute_probability(ngram[1:])
        return (
            (
                max(ngram_counts[ngram] - discount, 0)
                + discount * len(successor_counts) * backoff_prob
            )
            / sum(successor_counts)
            if successor_counts
            else backoff_prob
        )

    return compute_probability


def test_probabilities_match_kneser_ney_reference(spark):
    text = "abab abba baab abab"
    model = fit_language_models(table(spark, LABELLED_SCHEMA, [(text, "one")]))
    reference_model = fit_reference_model(text)
    (probs,) = model.probabilities(extract_char_ngrams(pa.array(["Abba, bc!"]))[0])
    assert probs.tolist() == pytest.approx(
        [reference_model("   abba bc "[i : i + 4]) for i in range(8)], rel=1e-4
    )


def test_predicts_language_with_lowest_reference_cross_entropy(spark):
    rng = random.Random(6)
    corpus = {
        language: [random_text(rng, 15, language) for _ in range(4)]
        for language in SYLLABLES
    }
    models = fit_language_models(
        table(
            spark,
            LABELLED_SCHEMA,
            [(text, label) for label, texts in corpus.items() for text in texts],
        )
    )
    reference_models = {
        language: fit_reference_model(*texts) for language, texts in corpus.items()
    }
    mixed_texts = [
        " ".join(random_text(rng, 1, rng.choice(list(SYLLABLES))) for _ in range(4))
        for _ in range(25)
    ]
    for text, prediction in zip(
        mixed_texts, models.judge(pa.array(mixed_texts)).to_pylist()
    ):
        cross_entropy, language = min(
            (-np.log2([*map(model, char_ngrams(text))]).mean(), label)
            for label, model in reference_models.items()
        )
        assert (prediction["lang_pred"], prediction["cross_entropy"]) == (
            language,
            pytest.approx(cross_entropy, rel=1e-4),
        )


def test_sampling_caps_training_data_and_keeps_every_language(labelled, models):
    large_doc_df = table(
        labelled.sparkSession,
        LABELLED_SCHEMA,
        [(random_text(random.Random(7), 50_000, "east"), "east")],
    )
    sampled_models = fit_language_models(
        labelled.union(large_doc_df), sample_bytes=3000
    )
    assert list(sampled_models.levels) == ["east", "north", "south"]
    assert (
        0
        < len(sampled_models.levels["north"][-1].shares.hashes)
        < len(models.levels["north"][-1].shares.hashes)
    )


def test_accepts_known_languages_and_rejects_unknown_ones(spark, models):
    rng = random.Random(1)
    texts = [
        random_text(rng, size, language)
        for language in SYLLABLES
        for size in (12, 60, 400)
    ]
    predictions = (
        identify_languages(documents(spark, [*texts, "совсем другое письмо"]), models)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.rejected) for row in predictions[:6]] == [
        ("north", False)
    ] * 3 + [("south", False)] * 3
    assert all(
        row.rejected and row.lang_pred in ("north", "south") for row in predictions[6:]
    )
    assert all(0.9 < row.score <= 1 for row in predictions[:6])


def test_calibrated_threshold_rejects_closely_related_language(models):
    rng = random.Random(3)
    known_texts = [
        random_text(rng, rng.randint(5, 150), language)
        for language in ("north", "south")
        for _ in range(200)
    ]
    # Simulate a related language by reversing one syllable of a known language.
    related_texts = [random_text(rng, 150).replace("ty", "yt") for _ in range(50)]
    assert not any(models.judge(pa.array(known_texts)).field("rejected").to_pylist())
    assert all(models.judge(pa.array(related_texts)).field("rejected").to_pylist())


def test_small_calibration_set_does_not_reject_known_languages(labelled):
    rng = random.Random(4)
    texts = [
        random_text(rng, 40, language)
        for language in ("north", "south")
        for _ in range(20)
    ]
    models = fit_language_models(labelled, calibration_rows=2)
    assert not any(models.judge(pa.array(texts)).field("rejected").to_pylist())


def test_handles_edge_case_rows(spark, models):
    rng = random.Random(2)
    short_text = random_text(rng, 9)
    long_mixed_text = random_text(rng, 2_000) + " " + random_text(rng, 300_000, "south")
    texts = [*BLANK_TEXTS, "12 + 3 ́", short_text, short_text, long_mixed_text, "𠀀"]
    result_df = identify_languages(
        with_conflicting_columns(
            documents(spark, texts, [None, 1, 2, 3, 4, 4, 5, 6]), "Score", "rejected"
        ),
        models,
    )
    predictions = (
        result_df.orderBy("doc_id")
        .select("lang_pred", "score", "cross_entropy", "rejected")
        .collect()
    )
    assert [tuple(row) for row in predictions[:4]] == [("und", 0.0, None, True)] * 4
    assert (
        predictions[4] == predictions[5]
        and predictions[6].lang_pred == "south"
        and predictions[7].lang_pred != "und"
    )
    assert_columns_preserved(result_df)


def test_batch_predictions_match_single_text_predictions(models):
    texts = ["sk", "", "la mo", "o", None, "ñ."]
    assert models.judge(pa.array(texts)).to_pylist() == [
        models.judge(pa.array([text], pa.string()))[0].as_py() for text in texts
    ]


def test_handles_ties_empty_input_and_invalid_utf8(spark, models):
    tied_models = fit_language_models(
        table(spark, LABELLED_SCHEMA, [("same words", "b"), ("same words", "a")])
    )
    assert tuple(identify_languages(documents(spark, ["same"]), tied_models).first())[
        2:4
    ] == ("a", 0.5)
    empty_models = fit_language_models(table(spark, LABELLED_SCHEMA, []))
    predictions = (
        identify_languages(documents(spark, ["skor", "12", None]), empty_models)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        ("und", False),
        ("und", True),
        ("und", True),
    ]
    assert identify_languages(documents(spark, []), models).count() == 0
    # Synthetic input containing invalid UTF-8.
    malformed_df = spark.sql("SELECT CAST(X'736B6F72FF20736B' AS STRING) AS text")
    assert (
        identify_languages(malformed_df, models).select("lang_pred").first()[0]
        == "north"
    )


def test_identifies_languages_of_held_out_documents(spark, medium_folder):
    result_df = queries.document_languages(spark, medium_folder).join(
        queries.table(spark, medium_folder, "documents"), "doc_id"
    )
    held_out_rows = (
        result_df.filter("held_out").select("lang", "lang_pred", "rejected").collect()
    )
    assert (
        sum(row.lang == row.lang_pred for row in held_out_rows)
        >= 0.97 * len(held_out_rows)
        > 100
    )
    assert sum(row.rejected for row in held_out_rows) <= 0.02 * len(held_out_rows)
