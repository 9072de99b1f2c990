"""Helpers for building small synthetic test corpora from random words in invented languages."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": "sk or vi nd ha ul ty gr ek fj".split(),
    "south": "la mo re zi qua ño be to cí pu".split(),
    "east": "ka ri su mi wo te nya ho ze chi".split(),
}
BLANK_TEXTS = [None, "", " \t\r\n "]


def words(rng: random.Random, num_words: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    return " ".join(words(rng, num_words, language))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    tokens = text.split()
    for i in rng.sample(range(len(tokens)), num_replacements):
        tokens[i] = random_text(rng, 1, "east")
    return " ".join(tokens)


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(
        spark.sparkContext.parallelize([tuple(row) for row in rows], partitions), schema
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    return table(
        spark,
        "doc_id bigint, text string",
        enumerate(texts) if ids is None else zip(ids, texts),
    )


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add columns, all set to "mine", whose names collide with operators' internal columns or need quoting."""
    default_cols = (
        "id",
        "digest",
        "key",
        "lane",
        "count",
        "verdict",
        "_carried_0",
        "a.b c",
    )
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in dict.fromkeys((*default_cols, *extra_cols))
        ),
    )


def assert_columns_preserved(df: DataFrame) -> None:
    """Assert that the default ``with_conflicting_columns`` columns are unchanged and all column names are unique."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    passthrough_df = df.select(
        "id", "digest", "key", "lane", "count", "verdict", "_carried_0", "`a.b c`"
    ).distinct()
    assert [set(row) for row in passthrough_df.collect()] == [{"mine"}]
