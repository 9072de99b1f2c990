"""Language identification with one interpolated Kneser-Ney character model per language.

Spark counts the character 4-grams of the labelled texts and derives continuation counts for the lower
orders. Each model stores its probabilities in arrays sorted by n-gram hash. A text is assigned the
language with the lowest cross-entropy (bits per character), and is rejected if that exceeds a threshold
calibrated on known languages. Texts are normalized to lower-case words, each followed by one boundary symbol.
"""

from __future__ import annotations

import logging
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.llm.batches import iter_chunk_slices, make_text_udf
from gaugelake.llm.frames import (
    PassthroughFrame,
    expose_package_to_workers,
    sanitize_utf8,
)
from gaugelake.llm.words import concat_texts, mix64
from gaugelake.operators.skew import lookup_join
from gaugelake.runtime import checkpoint, stored

log = logging.getLogger(__name__)

UNDETERMINED = "und"
# An n-gram is packed into one integer, 16 bits per character, with the last character in the highest bits.
ORDER, _BITS = 4, 16
_CHUNK_BYTES = 2 << 20
# N-grams are pruned by log-scale count bin; this is the number of bins per doubling of the count.
_COUNT_BINS = 16
# One in this many texts is held out from the trial model, which is used to calibrate the rejection threshold.
_CALIBRATION_SHARE = 8
# Minimum number of calibration texts needed to estimate the spread of their scores.
_MIN_TEXTS = 20
# Length in characters at which sampling noise and topic contribute equal variance to a text's cross-entropy.
_SHORT_TEXT_LENGTH = 100
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class HashArray:
    """Lookup table of values sorted by key hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> HashArray:
        hashes = mix64(keys)
        sort_idx = np.argsort(hashes)
        return cls(hashes[sort_idx], values[sort_idx].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default, np.float32)
        idx = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(
            self.hashes[idx] == hashes, self.values[idx], np.float32(default)
        )


@dataclass(frozen=True)
class NgramLevel:
    """Discounted n-gram probabilities and per-context backoff weights for one model order."""

    shares: HashArray
    backoffs: HashArray


@dataclass(frozen=True)
class LanguageModels:
    """Per-language n-gram levels, lowest order first, and their calibration parameters."""

    levels: dict[str, list[NgramLevel]]
    typical_bits: dict[str, float]
    excess_limit: float = np.inf
    sharpness: float = 1.0

    def probabilities(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each language, the probability of each n-gram's last character given its context."""
        lookups = []
        for order in range(1, ORDER + 1):
            suffixes = ngrams >> np.uint64(_BITS * (ORDER - order))
            lookups.append(
                [
                    np.unique(mix64(keys), return_inverse=True)
                    for keys in (suffixes, _ngram_context(suffixes, order))
                ]
            )
        for levels in self.levels.values():
            probs = np.full(len(ngrams), 2.0**-_BITS)
            for level, ((suffixes, suffix_idx), (contexts, context_idx)) in zip(
                levels, lookups
            ):
                probs = (
                    level.shares.get(suffixes, 0)[suffix_idx]
                    + level.backoffs.get(contexts, 1)[context_idx] * probs
                )
            yield probs

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bits per character under each language, and its normalized length in characters."""
        ngrams, offsets = extract_char_ngrams(texts)
        encoded = pc.dictionary_encode(pa.array(ngrams))
        lengths = np.diff(offsets)
        codes = encoded.indices.to_numpy().astype(np.intp)
        non_empty = np.flatnonzero(lengths)
        entropies = np.zeros((len(texts), len(self.levels)))
        if len(non_empty):
            for lang_idx, probs in enumerate(
                self.probabilities(encoded.dictionary.to_numpy())
            ):
                entropies[non_empty, lang_idx] = (
                    np.add.reduceat(-np.log2(probs)[codes], offsets[non_empty])
                    / lengths[non_empty]
                )
        return entropies, lengths

    def excess(self, entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each text's cross-entropy above the median of its best language, scaled down for short texts."""
        medians = np.array(
            [self.typical_bits.get(language, np.inf) for language in self.levels]
        )
        return (entropies.min(axis=1) - medians[entropies.argmin(axis=1)]) / np.sqrt(
            1 + _SHORT_TEXT_LENGTH / np.maximum(lengths, 1)
        )

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language, confidence, cross-entropy and rejection flag for each text."""
        is_scorable = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        best_idx = score = min_entropy = np.zeros(len(texts), int)
        rejected = ~is_scorable
        if self.levels:
            entropies, lengths = self.cross_entropies(texts)
            best_idx = entropies.argmin(axis=1)
            min_entropy = entropies.min(axis=1)
            score = _compute_posteriors(entropies, lengths, self.sharpness).max(axis=1)
            rejected |= self.excess(entropies, lengths) > self.excess_limit
        is_scorable = is_scorable & bool(self.levels)
        columns = {
            "lang_pred": pa.array([*self.levels, UNDETERMINED]).take(
                np.where(is_scorable, best_idx, len(self.levels))
            ),
            "score": pa.array(np.where(is_scorable, score, 0.0)),
            "cross_entropy": pa.array(min_entropy.astype(float), mask=~is_scorable),
            "rejected": pa.array(rejected),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def fit_language_models(
    labelled_df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_bytes: int = 64 << 20,
    max_ngrams: int | None = None,
    calibration_rows: int = 20_000,
    false_rejection_rate: float = 0.001,
    min_excess_bits: float = 2.0,
) -> LanguageModels:
    """Fit one model per language on rows with a non-null text and language. Duplicate rows are all counted.

    A language with more than ``sample_bytes`` of text is downsampled by text hash to whole rows totalling
    about that many bytes. This bounds model size, since by default every observed n-gram is kept.
    Set ``max_ngrams`` for smaller models: rare n-grams are pruned, their probability mass backs off to
    the next lower order, and a warning reports the mass pruned for each language.

    Calibration uses at most ``calibration_rows`` texts held out from a trial model. The rejection threshold
    is the ``1 - false_rejection_rate`` quantile of their scores, plus a margin equal to the gap between
    their median and 99th percentile. With fewer than 20 such texts, the threshold is instead floored at
    ``min_excess_bits`` bits per character above a language's median. A language with no calibration
    texts never rejects a text.
    """
    expose_package_to_workers(labelled_df.sparkSession)
    sample_df = labelled_df.select(
        sanitize_utf8(text_col).alias("text"),
        F.col(lang_col).cast("string").alias("lang"),
    ).dropna()
    sample_df = stored(
        _sample_per_language(sample_df, sample_bytes).withColumn(
            "unseen", F.pmod("hash", _CALIBRATION_SHARE) == 0
        )
    )
    final_levels, trial_levels = _estimate_models(
        _kneser_ney_counts(sample_df), max_ngrams
    )
    models = LanguageModels(final_levels, {})
    if not trial_levels:
        return models
    held_out_df = sample_df.filter("unseen")
    calibrated = _calibrate(
        LanguageModels(trial_levels, {}),
        held_out_df,
        calibration_rows,
        false_rejection_rate,
        min_excess_bits,
    )
    return replace(calibrated, levels=final_levels)


def identify_languages(
    docs: DataFrame, models: LanguageModels, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, its ``cross_entropy`` and ``rejected`` to each row.

    Predictions use the full text and no other column. A rejected text still reports its closest
    language; ties are broken by language name. A text that is null or has no letters is ``und`` with
    score 0 and is rejected. If no language was fitted, every text is ``und`` with score 0, but texts
    with a letter are not rejected, since there is no evidence for rejecting them.
    """
    expose_package_to_workers(docs.sparkSession)
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)
    predict_udf = make_text_udf(
        lambda texts: broadcast_models.value.judge(texts),
        _PREDICTION_SCHEMA,
        _CHUNK_BYTES,
    )
    passthrough = PassthroughFrame(docs, verdict=predict_udf(sanitize_utf8(text_col)))
    output_cols = ("lang_pred", "score", "cross_entropy", "rejected")
    return passthrough.restore(
        passthrough.frame, **{name: F.col("verdict")[name] for name in output_cols}
    )


def extract_char_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character, and per-text offsets. N-grams never cross text boundaries."""
    data, _ = concat_texts(texts)
    symbols = _build_alphabet().take(
        np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
    )
    keep_mask = symbols != 0
    keep_mask[1:] |= keep_mask[:-1].copy()
    text_lengths = pc.utf8_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    kept_idx = np.flatnonzero(keep_mask)
    offsets = np.searchsorted(kept_idx, np.concatenate([[0], np.cumsum(text_lengths)]))
    padded = np.concatenate(
        [np.zeros(ORDER - 1, np.uint16), symbols[kept_idx], np.zeros(1, np.uint16)]
    )
    ngrams = np.ndarray(len(kept_idx), "<u8", padded, strides=(2,)).copy()
    for position in range(ORDER - 1):
        prev_text_bits = np.uint64(_BITS * (ORDER - 1 - position))
        leading_idx = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[leading_idx] = ngrams[leading_idx] >> prev_text_bits << prev_text_bits
    return ngrams, offsets


@cache
def _build_alphabet() -> np.ndarray:
    """Map letters and marks to lower-case 16-bit symbols, others to 0. Non-BMP letters share the surrogate range."""
    symbols = np.zeros(0x110000, np.uint16)
    for code_point in range(0x40000):
        if unicodedata.category(character := chr(code_point))[0] in "LM":
            lower = ord(character.lower()[0])
            symbols[code_point] = lower if lower < 0x10000 else 0xD800 + lower % 0x800
    return symbols


def _ngram_context(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64((1 << _BITS * (order - 1)) - 1)


def _sample_per_language(df: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample about ``sample_bytes`` per language, taking the rows with the lowest ``hash`` and at least one row."""
    hashed_df = df.withColumn("hash", F.xxhash64("text"))
    unit_hash = F.col("hash") / 2.0**64 + 0.5
    fraction = F.greatest(
        sample_bytes / (F.sum(F.octet_length("text")) + 1), F.min(unit_hash)
    )
    fractions_df = hashed_df.groupBy("lang").agg(fraction.alias("share"))
    return (
        lookup_join(hashed_df, fractions_df, ["lang"], "inner")
        .filter(unit_hash <= F.col("share"))
        .drop("share")
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(
            {
                "lang": batch["lang"],
                "unseen": batch["unseen"],
                "row": np.arange(len(batch)),
            }
        )
        for group in (
            groups.group_by(["lang", "unseen"], use_threads=False)
            .aggregate([("row", "list")])
            .to_pylist()
        ):
            texts = batch["text"].take(group["row_list"])
            chunk_counts = [
                pc.value_counts(extract_char_ngrams(texts[chunk])[0].view(np.int64))
                for chunk in iter_chunk_slices(texts)
            ]
            counts = pa.Table.from_struct_array(pa.concat_arrays(chunk_counts))
            counts = counts.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            labels = {
                name: pa.repeat(group[name], len(counts)) for name in ("lang", "unseen")
            }
            yield from pa.table(
                labels | {"gram": counts["values"], "count": counts["counts_sum"]}
            ).to_batches()


def _kneser_ney_counts(df: DataFrame) -> DataFrame:
    """Compute, per model, raw counts for the highest order and continuation counts for the lower orders."""

    def ngram_suffix(length: Column) -> Column:
        return F.call_function(
            "shiftrightunsigned", F.col("gram"), (ORDER - length) * _BITS
        )

    highest_order_df = checkpoint(
        df.mapInArrow(
            _count_ngrams, "lang string, unseen boolean, gram bigint, count bigint"
        )
        .withColumn(
            "trial",
            F.explode(
                F.when(F.col("unseen"), F.lit([False])).otherwise(F.lit([False, True]))
            ),
        )
        .groupBy("lang", "trial", "gram")
        .agg(F.sum("count").alias("count"))
    )
    lower_orders_df = (
        highest_order_df.withColumn(
            "order", F.explode(F.sequence(F.lit(1), F.lit(ORDER - 1)))
        )
        .select(
            "lang", "trial", "order", ngram_suffix(F.col("order") + 1).alias("extended")
        )
        .distinct()
        .groupBy(
            "lang",
            "trial",
            "order",
            F.shiftrightunsigned("extended", _BITS).alias("gram"),
        )
        .count()
    )
    return checkpoint(
        lower_orders_df.unionByName(highest_order_df.withColumn("order", F.lit(ORDER)))
    )


def _estimate_models(
    counts_df: DataFrame, max_ngrams: int | None
) -> tuple[dict[str, list[NgramLevel]], ...]:
    """Estimate the final and trial models, deriving discounts and pruning thresholds from a count histogram."""
    key_cols = ["lang", "trial", "order"]
    # Hash-based jitter breaks ties, so n-grams with equal counts need not all be kept or pruned together.
    jitter = F.pmod(F.xxhash64("gram"), 1024) / 1024
    counts_df = counts_df.withColumn(
        "grade", F.floor(_COUNT_BINS * F.log2(F.col("count") + jitter))
    )
    histogram_df = counts_df.groupBy(*key_cols, "grade").agg(
        F.count("*"),
        F.sum("count"),
        *(F.count_if(F.col("count") == count) for count in (1, 2)),
    )
    bin_sizes = defaultdict(dict)
    total_counts = defaultdict(int)
    singletons = defaultdict(int)
    doubletons = defaultdict(int)
    for (
        *key,
        count_bin,
        n_ngrams,
        bin_total,
        n_singletons,
        n_doubletons,
    ) in histogram_df.collect():
        key = tuple(key)
        bin_sizes[key][count_bin] = n_ngrams
        total_counts[key] += bin_total
        singletons[key] += n_singletons
        doubletons[key] += n_doubletons
    if not bin_sizes:
        return {}, {}

    thresholds = (
        dict.fromkeys(bin_sizes, 0)
        if max_ngrams is None
        else _compute_pruning_thresholds(bin_sizes, max_ngrams)
    )
    min_bins = {
        f"{order}/{str(is_trial).lower()}/{lang}": min_bin
        for (lang, is_trial, order), min_bin in thresholds.items()
    }
    min_bin_map = F.create_map(
        *(F.lit(part) for item in min_bins.items() for part in item)
    )
    context = F.col("gram").bitwiseAND(
        F.expr(f"shiftleft(1L, {_BITS} * (`order` - 1)) - 1")
    )
    retained = (
        counts_df.withColumn(
            "total", F.sum("count").over(Window.partitionBy(*key_cols, context))
        )
        .filter(
            F.col("grade") >= min_bin_map[F.concat_ws("/", "order", "trial", "lang")]
        )
        .drop("grade")
        .toArrow()
    )

    models: tuple[dict[str, list[NgramLevel]], ...] = ({}, {})
    pruning_report = defaultdict(list)
    for key in sorted(bin_sizes):
        lang, is_trial, order = key
        level_counts = retained.filter(
            reduce(
                pc.and_,
                (pc.equal(retained[name], value) for name, value in zip(key_cols, key)),
            )
        )
        discount = np.clip(
            (singletons[key] + 1) / (singletons[key] + 2 * doubletons[key] + 2),
            0.1,
            0.95,
        )
        models[is_trial].setdefault(lang, []).append(
            _build_level(level_counts.sort_by("gram"), order, discount)
        )
        if not is_trial and (
            pruned_count := total_counts[key] - level_counts["count"].to_numpy().sum()
        ):
            pruning_report[lang].append(
                f"{100 * pruned_count / total_counts[key]:.3g}% at order {order}"
            )
    for lang, details in pruning_report.items():
        log.warning(
            "max_ngrams prunes the probability mass of %s by %s",
            lang,
            ", ".join(details),
        )
    return models


def _compute_pruning_thresholds(
    bin_sizes: dict[tuple, dict[int, int]], max_ngrams: int
) -> dict[tuple, int]:
    """Return the lowest count bin to keep per n-gram table. Smaller tables go first and pass on unused budget."""
    thresholds = {}
    for is_trial in (False, True):
        tables = sorted(
            (sum(bins.values()), key)
            for key, bins in bin_sizes.items()
            if key[1] == is_trial
        )
        remaining_budget = max_ngrams
        for i, (_, key) in enumerate(tables):
            quota, n_kept, thresholds[key] = (
                remaining_budget // (len(tables) - i),
                0,
                max(bin_sizes[key]) + 1,
            )
            for count_bin, n_ngrams in sorted(bin_sizes[key].items(), reverse=True):
                if n_kept + n_ngrams > quota:
                    break
                n_kept, thresholds[key] = n_kept + n_ngrams, count_bin
            remaining_budget -= n_kept
    return thresholds


def _build_level(counts: pa.Table, order: int, discount: float) -> NgramLevel:
    ngrams = counts["gram"].to_numpy().view(np.uint64)
    discounted_probs = (counts["count"].to_numpy() - discount) / counts[
        "total"
    ].to_numpy()
    contexts, context_idx = np.unique(
        _ngram_context(ngrams, order), return_inverse=True
    )
    backoff_weights = np.maximum(
        1 - np.bincount(context_idx, discounted_probs, len(contexts)), 1e-12
    )
    return NgramLevel(
        HashArray.of(ngrams, discounted_probs), HashArray.of(contexts, backoff_weights)
    )


def _calibrate(
    trial_models: LanguageModels,
    held_out_df: DataFrame,
    max_rows: int,
    false_rejection_rate: float,
    min_excess_bits: float,
) -> LanguageModels:
    broadcast_models = held_out_df.sparkSession.sparkContext.broadcast(trial_models)
    languages = list(trial_models.levels)

    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.column_stack(broadcast_models.value.cross_entropies(texts)).tolist(),
            pa.list_(pa.float64()),
        )

    metrics_udf = make_text_udf(compute_metrics, "array<double>", _CHUNK_BYTES)
    eligible_df = held_out_df.filter(
        F.col("lang").isin(languages) & F.col("text").rlike(r"\p{L}")
    )
    (max_hash,) = (
        eligible_df.select("hash")
        .distinct()
        .orderBy("hash")
        .limit(max_rows)
        .agg(F.max("hash"))
        .first()
    )
    scored_df = eligible_df.filter(F.col("hash") <= max_hash).select(
        "hash", "lang", metrics_udf("text").alias("figures")
    )
    sample = (
        scored_df.filter(F.element_at("figures", -1) > 0)
        .distinct()
        .orderBy("hash", "lang")
        .limit(max_rows)
        .collect()
    )
    if not sample:
        return trial_models
    metrics = np.array([row.figures for row in sample])
    labels = np.array([languages.index(row.lang) for row in sample])
    entropies = metrics[:, :-1]
    lengths = metrics[:, -1]
    medians = {
        languages[idx]: float(np.median(entropies[labels == idx, idx]))
        for idx in np.unique(labels)
    }
    trial_models = replace(trial_models, typical_bits=medians)

    def log_loss(sharpness: float) -> float:
        return -np.log(
            _compute_posteriors(entropies, lengths, sharpness)[
                np.arange(len(labels)), labels
            ]
            + 1e-4
        ).sum()

    threshold = _compute_rejection_threshold(
        trial_models.excess(entropies, lengths), false_rejection_rate, min_excess_bits
    )
    return replace(
        trial_models,
        excess_limit=float(threshold),
        sharpness=float(min(np.geomspace(0.01, 2, 24), key=log_loss)),
    )


def _compute_rejection_threshold(
    scores: np.ndarray, false_rejection_rate: float, min_excess_bits: float
) -> float:
    threshold = np.quantile(scores, 1 - false_rejection_rate, method="higher")
    if len(scores) < _MIN_TEXTS:
        return max(threshold, min_excess_bits)
    # Round the percentile down so a small sample's worst score does not set both the threshold and the margin.
    median, p99 = np.quantile(scores, [0.5, 0.99], method="lower")
    margin = p99 - median
    tail_prob = max(0.01, 2 / (len(scores) + 1))
    # A small sample misses the most extreme scores, so extrapolate assuming an exponential tail.
    extrapolated = median + margin * np.log(
        2 * max(false_rejection_rate, 1e-9)
    ) / np.log(2 * tail_prob)
    return max(threshold, extrapolated) + margin


def _compute_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Return language posteriors. Evidence scales with sqrt(length) because characters are not independent."""
    odds = np.exp2(
        -sharpness
        * np.sqrt(lengths)[:, None]
        * (entropies - entropies.min(axis=1, keepdims=True))
    )
    return odds / odds.sum(axis=1, keepdims=True)
