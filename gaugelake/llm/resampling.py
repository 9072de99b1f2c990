"""Select documents similar to a target corpus by importance resampling (DSIR, Xie et al., 2023).

Word n-grams are hashed into a fixed number of buckets and counted over the source and target corpora.
The per-bucket log ratios form a small lookup array, and a document's log weight is the sum over its n-grams.
Adding Gumbel noise and taking the top scores gives a weighted sample without replacement (Gumbel top-k).
Quickselect finds the cutoff score, so unselected rows are never sorted.

The texts are scanned twice and never shuffled. All log weights are integers in thousandths of a nat, which
makes the sums, and therefore the sample, independent of how the input is partitioned.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.batches import split_batches, make_text_udf
from gaugelake.llm.frames import (
    PassthroughFrame,
    expose_package_to_workers,
    seeded_random_ints,
)
from gaugelake.llm.selection import key_at_most, select_kth_key, with_global_rank
from gaugelake.llm.words import TokenizedTexts
from gaugelake.runtime import stored

UNITS_PER_NAT = 1000

# Per-byte CRC-32 lookup table. Words longer than _SHORT_WORD_BYTES are finished individually with zlib.
_CRC_TABLE = ~np.array(
    [zlib.crc32(bytes([byte]), 0xFFFFFFFF) for byte in range(256)], np.uint32
)
_SHORT_WORD_BYTES = 48


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Space-joined n-grams of ``shortest`` to ``longest`` words, hashed with CRC-32 into ``buckets``.

    A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000

    def of(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the n-gram count per text and the bucket ids, flattened in text order."""
        checksums = np.zeros(len(words.starts), np.uint32)
        for length in range(1, self.longest + 1):
            starts = words.windows(length)
            registers = (
                ~checksums[starts]
                if length == 1
                else _crc_step(~checksums[starts], ord(" "))
            )
            checksums[starts] = ~_crc_words(registers, words, starts + length - 1)
            if length >= self.shortest:
                yield np.maximum(words.counts - length + 1, 0), checksums[
                    starts
                ] % self.buckets


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log-likelihood ratios (``gains``) of the target corpus to the source corpus."""

    features: HashedNgramFeatures
    gains: np.ndarray

    def weigh(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, feature count and log weight (the sum of its features' log ratios)."""
        words = TokenizedTexts.ascii_folded(texts)
        feature_counts, weights = np.zeros((2, len(texts)), np.int64)
        for ngram_counts, buckets in self.features.of(words):
            prefix_sums = np.concatenate([[0], np.cumsum(self.gains[buckets])])
            ends = np.cumsum(ngram_counts)
            feature_counts += ngram_counts
            weights += prefix_sums[ends] - prefix_sums[ends - ngram_counts]
        return pa.StructArray.from_arrays(
            [words.counts, feature_counts, weights], ["n_words", "n_features", "weight"]
        )


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    text_col: str = "text",
) -> ImportanceModel:
    """Fit an importance model from the feature counts of both DataFrames, with add-one smoothing.

    Texts are not truncated, null texts have no features and duplicate rows are all counted. An empty
    DataFrame gives a uniform distribution over the buckets.
    """
    expose_package_to_workers(docs.sparkSession)
    source_counts, target_counts = (
        _count_bucket_features(df, text_col, features) + 1.0 for df in (docs, target)
    )
    ratios = target_counts * source_counts.sum() / (source_counts * target_counts.sum())
    return ImportanceModel(
        features,
        np.array(
            [math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios], np.int64
        ),
    )


def score_importance(
    docs: DataFrame,
    model: ImportanceModel,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight`` and ``score`` (the weight plus Gumbel noise seeded by id).

    Texts are not truncated, and a null or empty text has weight 0. A null id gets the same noise as
    an empty id, and duplicate rows get the same score.
    """
    expose_package_to_workers(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    weight_udf = make_text_udf(
        lambda texts: model_bc.value.weigh(texts),
        "n_words bigint, n_features bigint, weight bigint",
    )
    passthrough = PassthroughFrame(
        docs,
        id=F.col(id_col),
        weighed=weight_udf(F.col(text_col).cast("string").cast("binary")),
    )
    (random_int,) = seeded_random_ints(seed, F.col("id"), 1)
    gumbel_noise = F.floor(-UNITS_PER_NAT * F.ln(-F.ln((random_int + 0.5) / 2.0**32)))
    metrics = {
        name: F.col("weighed")[name] for name in ("n_words", "n_features", "weight")
    }
    return passthrough.restore(
        passthrough.frame, **metrics, score=metrics["weight"] + gumbel_noise
    )


def select_top_scored(
    scored_df: DataFrame,
    percent: float = 10,
    min_words: int = 20,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add a ``rank`` to the output of :func:`score_importance`: 1-based for selected rows, null otherwise.

    Selects the top ``percent`` by score, rounded down, of the rows with at least ``min_words`` words.
    Ties are broken by ascending id, nulls last. Duplicate rows are ranked separately, so the cutoff
    may fall between them. The input is materialized once, so drop unneeded columns first.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    passthrough = PassthroughFrame(
        scored_df,
        eligible=F.coalesce(F.col("n_words") >= min_words, F.lit(False))
        & F.col("score").isNotNull(),
        shortfall=-F.col("score"),
        id=F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)),
        row=F.monotonically_increasing_id(),
    )
    df = stored(passthrough.frame)
    sort_cols = ("shortfall", "id", "row")
    eligible_df = df.filter("eligible")
    num_eligible = eligible_df.count()
    sample_size = math.floor(Fraction(str(percent)) * num_eligible / 100)
    if not sample_size:
        return passthrough.restore(df, rank=F.lit(None).cast("long"))
    is_selected = F.col("eligible") & key_at_most(
        sort_cols,
        select_kth_key(eligible_df, sort_cols, sample_size, size=num_eligible),
    )
    ranked_df = with_global_rank(df.filter(is_selected), sort_cols).unionByName(
        df.filter(~is_selected), allowMissingColumns=True
    )
    return passthrough.restore(ranked_df, rank=F.col("rank"))


def _count_bucket_features(
    df: DataFrame, text_col: str, features: HashedNgramFeatures
) -> np.ndarray:
    """Count features per bucket. Each task emits at most one row per bucket, regardless of input size or skew."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.buckets, np.int64)
        for batch in split_batches(batches, "text"):
            for _, buckets in features.of(TokenizedTexts.ascii_folded(batch["text"])):
                totals += np.bincount(buckets, minlength=features.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    text_df = df.select(F.col(text_col).cast("string").cast("binary").alias("text"))
    bucket_totals = (
        text_df.mapInArrow(count_partition, "bucket bigint, count bigint")
        .groupBy("bucket")
        .agg(F.sum("count"))
        .toArrow()
    )
    counts = np.zeros(features.buckets, np.int64)
    counts[bucket_totals[0].to_numpy()] = bucket_totals[1].to_numpy()
    return counts


def _crc_step(registers: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    return _CRC_TABLE[registers.astype(np.uint8) ^ byte] ^ (registers >> 8)


def _crc_words(
    registers: np.ndarray, words: TokenizedTexts, word_indices: np.ndarray
) -> np.ndarray:
    """Return each CRC register updated with its word. Vectorized across words, one byte position at a time."""
    data = np.frombuffer(words.data, np.uint8)
    result = registers.copy()
    active = np.arange(len(word_indices))
    offsets = words.starts[word_indices]
    ends = words.ends[word_indices]
    for _ in range(_SHORT_WORD_BYTES):
        result[active] = registers = _crc_step(registers, data[offsets])
        unfinished = np.flatnonzero(offsets + 1 < ends)
        active = active[unfinished]
        offsets = offsets[unfinished] + 1
        ends = ends[unfinished]
        registers = registers[unfinished]
    suffixes = zip(offsets.tolist(), ends.tolist(), (~registers).tolist())
    result[active] = ~np.array(
        [zlib.crc32(words.data[start:end], crc) for start, end, crc in suffixes],
        np.uint32,
    )
    return result
