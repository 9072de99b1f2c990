"""Toxicity scoring based on the clauses matched by a weighted finite-state grammar.

Words are tagged using a lexicon, and the grammar labels each clause containing a slur or a violent verb
as an insult, a targeted insult, a threat, a denial or a quotation. A text's score is a logistic function
of the total weight of each clause label in it. No training data is required. Given labelled data, the lexicon
is extended with the corpus's own abusive words and stems, in any language, and the model weights are refitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gaugelake.llm.batches import (
    split_batches,
    positions,
    find_run_starts,
    make_text_udf,
)
from gaugelake.llm.frames import (
    PassthroughFrame,
    expose_package_to_workers,
    sanitize_utf8,
)
from gaugelake.llm.grammar import CLAUSE_LABELS, VOCABULARY, Tag, clause_grammar
from gaugelake.llm.words import TokenizedTexts, mix64
from gaugelake.runtime import stored

# Default weights before fitting: the bias, one per clause label, and one for attack density.
PRIOR_WEIGHTS = (-3.5, 3.0, 5.0, 6.0, 0.0, 0.0, 1.0)
# Cap on the density feature, in attacks per 100 words.
_DENSE = 2.0
_STEM_BYTES = (4, 5, 6, 7, 8)
_IS_CLAUSE_END = bytes(byte in b".!?;\n" for byte in range(256))
_IS_PAUSE = bytes(byte in b",:" for byte in range(256))
# Number of bits a term key leaves free for the index of a text within its batch.
_TEXT_BITS = np.uint64(16)
# Presence values are quantized to multiples of 1 / _STEPS, a power of two, so their sums are exact in any order.
_STEPS = 1 << 16
# A term is learned only if it covers at least this many more toxic texts than clean ones.
_MIN_GAIN = 2.5
_PREDICTION_SCHEMA = (
    "score double, clauses array<struct<reading: string, weight: double, text: string>>"
)


def _compute_term_keys(words: TokenizedTexts) -> np.ndarray:
    """Return one row of whole-word keys and one row per stem length. Words shorter than the stem get key 0."""
    lengths = words.ends - words.starts
    prefixes = words.heads(8)
    stems = (
        np.where(lengths >= size, mix64(prefixes << np.uint64(64 - 8 * size)), 0)
        for size in _STEM_BYTES
    )
    return (np.stack([words.hashes(), *stems]) >> _TEXT_BITS).view(np.int64)


def _find_words_after_marks(words: TokenizedTexts, mark_table: bytes) -> np.ndarray:
    return np.searchsorted(
        words.starts,
        np.flatnonzero(np.frombuffer(words.data.translate(mark_table), bool)),
    )


def _build_base_lexicon() -> dict[int, tuple[Tag, float]]:
    keys_by_tag = {
        tag: _compute_term_keys(TokenizedTexts.plain(pa.array([terms])))[0]
        for tag, terms in VOCABULARY.items()
    }
    return {
        key: (tag, 1.0) for tag, keys in keys_by_tag.items() for key in keys.tolist()
    }


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon mapping term keys to a tag and a weight, plus the logistic regression weights."""

    lexicon: dict[int, tuple[Tag, float]] = field(default_factory=_build_base_lexicon)
    weights: tuple[float, ...] = PRIOR_WEIGHTS

    def clauses(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, Tag, float, int, int]]:
        """Yield (text index, label, weight, first word, last word) per matched clause. Trigger weights are summed."""
        keys = _compute_term_keys(words)
        lexicon_keys = np.array(list(self.lexicon), np.int64)
        entry_idx = positions(keys.ravel(), lexicon_keys).reshape(keys.shape)
        # A whole-word match takes precedence over any stem, and a longer stem over a shorter one.
        entry_idx, stem_matches = entry_idx[0], entry_idx[:0:-1]
        for stem_match in stem_matches:
            entry_idx = np.where(entry_idx < 0, stem_match, entry_idx)
        tags, term_weights = (
            np.array(column) for column in zip(*self.lexicon.values(), (Tag.OTHER, 0.0))
        )
        tags = tags[entry_idx]
        triggers = np.flatnonzero(
            (tags == Tag.SLUR) | (tags == Tag.EPITHET) | (tags == Tag.VIOLENCE)
        )
        if not len(triggers):
            return
        clause_starts = np.union1d(
            _find_words_after_marks(words, _IS_CLAUSE_END),
            np.append(np.flatnonzero(tags == Tag.END) + 1, 0),
        )
        after_pause = np.zeros(len(tags) + 1, bool)
        after_pause[_find_words_after_marks(words, _IS_PAUSE)] = True
        clause_ids = np.searchsorted(clause_starts, triggers, "right") - 1
        run_starts = find_run_starts(clause_ids)
        grammar = clause_grammar()
        for i, trigger_weight in zip(
            clause_ids[run_starts],
            np.add.reduceat(term_weights[entry_idx[triggers]], run_starts),
        ):
            start = clause_starts[i]
            end = clause_starts[i + 1] - (tags[clause_starts[i + 1] - 1] == Tag.END)
            symbols = np.insert(
                tags[start:end], np.flatnonzero(after_pause[start:end]), Tag.PAUSE
            )
            label, weight = grammar.read(symbols.tolist())
            if label != Tag.OTHER:
                yield np.searchsorted(
                    words.first, start, "right"
                ) - 1, label, weight * trigger_weight, start, end - 1

    def features(
        self, words: TokenizedTexts, clauses: list[tuple[int, Tag, float, int, int]]
    ) -> np.ndarray:
        """Build the feature matrix, with one row per text and one column per model weight."""
        label_totals = np.zeros((len(words.counts), len(CLAUSE_LABELS)))
        for text_idx, label, weight, _, _ in clauses:
            label_totals[text_idx, CLAUSE_LABELS.index(label)] += weight
        density = (
            100
            * label_totals[:, : CLAUSE_LABELS.index(Tag.DENIED)].sum(axis=1)
            / np.maximum(words.counts, 1)
        )
        return np.column_stack(
            [
                np.ones(len(label_totals)),
                np.log1p(label_totals),
                np.minimum(density, _DENSE),
            ]
        )

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score and matched clauses for each text."""
        words = TokenizedTexts.plain(texts)
        clauses = list(self.clauses(words))
        matches = [[] for _ in range(len(texts))]
        for text_idx, label, weight, first, last in clauses:
            matches[text_idx].append(
                (
                    label.name.lower(),
                    weight,
                    words.data[words.starts[first] : words.ends[last]].decode(),
                )
            )
        clause_type = pa.struct(
            {"reading": pa.string(), "weight": pa.float64(), "text": pa.string()}
        )
        scores = _sigmoid(self.features(words, clauses) @ self.weights)
        return pa.StructArray.from_arrays(
            [pa.array(scores), pa.array(matches, pa.list_(clause_type))],
            ["score", "clauses"],
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 60_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    terms_per_pass: int = 2_000,
) -> ToxicityModel:
    """Extend the lexicon and refit the weights on at most ``max_labels`` labelled rows, sampled by id hash.

    Labels other than 0 and 1, null ids and null texts are ignored. Duplicate texts count once and take
    their majority label; ties count as toxic. Unless both classes are present, the default model is returned.
    Every word and stem in the sample is a candidate term. The driver processes ``terms_per_pass`` candidates
    at a time, which affects the number of passes but not which terms are selected.
    """
    expose_package_to_workers(docs.sparkSession)
    model = ToxicityModel()
    sampled_labels = (
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).try_cast("int").alias("label")
        )
        .filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_labels)
    )
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_utf8(text_col).alias("text")
    ).filter(F.col("text").isNotNull())
    sample = stored(
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("text")
        .agg((F.avg("label") >= 0.5).alias("toxic"))
    )
    if sample.select("toxic").distinct().count() < 2:
        return model

    is_complete = False
    while not is_complete:
        new_terms, is_complete = _learn_terms(sample, model, terms_per_pass)
        model = replace(model, lexicon=model.lexicon | new_terms)

    def extract_features(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.plain(texts)
        return pa.array(
            model.features(words, list(model.clauses(words))).tolist(),
            pa.list_(pa.float64()),
        )

    examples = sample.select(
        "toxic",
        make_text_udf(extract_features, "array<double>")("text").alias("features"),
    ).toArrow()
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(examples), -1)
    )
    return replace(model, weights=_fit_weights(features, examples["toxic"].to_numpy()))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel | None = None, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and the matched ``clauses`` to each row.

    The score depends only on the text, which is never truncated, so duplicate rows get the same score.
    Null and empty texts score the same as any text with no matching clause.
    """
    expose_package_to_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model or ToxicityModel())
    passthrough = PassthroughFrame(
        docs,
        verdict=make_text_udf(
            lambda texts: broadcast_model.value.judge(texts), _PREDICTION_SCHEMA
        )(sanitize_utf8(text_col)),
    )
    score = F.col("verdict.score")
    return passthrough.restore(
        passthrough.frame,
        score=score,
        predicted=(score >= 0.5).cast("int"),
        clauses=F.col("verdict.clauses"),
    )


def _compute_term_presence(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term keys, text indices and presence values for all (term, text) pairs, sorted by term.

    Presence is the term's frequency per 100 words, capped at 1. Frequency is used because abusive terms
    occur densely, whereas a long clean text may contain almost any word once.
    """
    words = TokenizedTexts.plain(texts)
    packed_pairs = np.sort(
        (
            _compute_term_keys(words).view(np.uint64) << _TEXT_BITS
            | words.owners.view(np.uint64)
        ).ravel()
    )
    packed_pairs = packed_pairs[packed_pairs >> _TEXT_BITS > 0]
    starts = find_run_starts(packed_pairs)
    terms = (packed_pairs[starts] >> _TEXT_BITS).view(np.int64)
    text_idx = packed_pairs[starts].astype(np.uint16)
    presence = np.minimum(
        100 * np.diff(starts, append=len(packed_pairs)) / words.counts[text_idx], 1
    )
    return terms, text_idx, np.round(presence * _STEPS) / _STEPS


def _learn_terms(
    sample: DataFrame, model: ToxicityModel, terms_per_pass: int
) -> tuple[dict[int, tuple[Tag, float]], bool]:
    """Run one pass of greedy term selection. Return the new lexicon entries and whether selection is complete.

    Spark computes each term's marginal gain over the current lexicon. Gains only decrease as terms are selected,
    so selection can continue among the top candidates for as long as they beat the best excluded term.
    """
    slurs = [key for key, (tag, _) in model.lexicon.items() if tag == Tag.SLUR]
    settled = [key for key, (tag, _) in model.lexicon.items() if tag != Tag.EPITHET]
    count_terms = partial(
        _count_terms,
        slurs=np.array(slurs, np.int64),
        settled=np.array(settled, np.int64),
    )
    sum_cols = ("toxic", "unexplained", "clean")
    counts_by_term = sample.mapInArrow(
        count_terms, "term bigint, toxic double, unexplained double, clean double"
    ).groupBy("term")
    candidates = (
        counts_by_term.agg(*(F.sum(name).alias(name) for name in sum_cols))
        .withColumn("gain", F.col("unexplained") - F.col("clean"))
        .filter(F.col("gain") >= _MIN_GAIN)
        .orderBy(F.desc("gain"), "term")
        .take(terms_per_pass + 1)
    )
    is_last_pass = len(candidates) <= terms_per_pass
    cutoff = (
        (_MIN_GAIN, -np.inf)
        if is_last_pass
        else (candidates[-1].gain, -candidates.pop().term)
    )
    candidates.sort(key=lambda row: row.term)
    terms = np.array(slurs + [row.term for row in candidates], np.int64)
    presence_udf = make_text_udf(
        partial(_extract_term_presence, wanted=terms),
        "array<struct<term: bigint, presence: double>>",
    )
    terms_by_text = (
        sample.filter("toxic")
        .select(presence_udf("text"))
        .toArrow()[0]
        .combine_chunks()
    )
    selected = _choose_terms(terms_by_text, len(slurs), candidates, cutoff)
    return {
        row.term: (Tag.SLUR, row.toxic / (row.toxic + row.clean + 0.5))
        for row in selected
    }, is_last_pass


def _count_terms(
    batches: Iterator[pa.RecordBatch], slurs: np.ndarray, settled: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum each term's presence in toxic texts, in the share of them not explained by ``slurs``, and in clean texts.

    Terms in ``settled`` are excluded from the output.
    """
    for batch in split_batches(batches, "text", 2 << 20):
        terms, text_idx, presence = _compute_term_presence(batch["text"])
        if len(terms):
            starts, is_toxic = (
                find_run_starts(terms),
                batch["toxic"].to_numpy(zero_copy_only=False)[text_idx],
            )
            unexplained = np.maximum(
                is_toxic
                - np.bincount(text_idx, presence * (positions(terms, slurs) >= 0))[
                    text_idx
                ],
                0,
            )
            contributions = {
                "toxic": presence * is_toxic,
                "unexplained": np.minimum(presence, unexplained),
                "clean": presence * ~is_toxic,
            }
            sums = {
                name: np.add.reduceat(values, starts)
                for name, values in contributions.items()
            }
            yield pa.record_batch({"term": terms[starts]} | sums).filter(
                positions(terms[starts], settled) < 0
            )


def _extract_term_presence(texts: pa.Array, wanted: np.ndarray) -> pa.Array:
    """For each text, list the ``wanted`` terms it contains as (index into ``wanted``, presence) structs."""
    terms, text_idx, presence = _compute_term_presence(texts)
    term_idx = positions(terms, wanted).astype(np.int64)
    matches = np.flatnonzero(term_idx >= 0)
    matches = matches[np.argsort(text_idx[matches], kind="stable")]
    entries = pa.StructArray.from_arrays(
        [term_idx[matches], presence[matches]], ["term", "presence"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx[matches], np.arange(len(texts) + 1)).astype(np.int32),
        entries,
    )


def _choose_terms(
    terms_by_text: pa.Array,
    num_known: int,
    candidates: list[Row],
    cutoff: tuple[float, float],
) -> Iterator[Row]:
    """Greedily yield the candidate with the highest marginal gain on toxic texts until it falls below ``cutoff``.

    Term indices below ``num_known`` are already in the lexicon. Discounting texts that are already explained excludes
    rare words that merely co-occur with a slur in a text with many near-duplicates. Ties go to the smaller key.
    """
    text_idx, (
        term_idx,
        presence,
    ) = terms_by_text.value_parent_indices().to_numpy(), map(
        np.asarray, terms_by_text.flatten().flatten()
    )
    clean = np.array([row.clean for row in candidates])
    unexplained = np.ones(len(terms_by_text))
    is_selected = term_idx < num_known
    while candidates:
        unexplained -= np.bincount(
            text_idx[is_selected], presence[is_selected], len(terms_by_text)
        )
        is_active = ~is_selected & (unexplained[text_idx] > 0)
        text_idx = text_idx[is_active]
        term_idx = term_idx[is_active]
        presence = presence[is_active]
        gain = (
            np.bincount(
                term_idx - num_known,
                np.minimum(presence, unexplained[text_idx]),
                len(clean),
            )
            - clean
        )
        if (gain[best := int(gain.argmax())], -candidates[best].term) < cutoff:
            return
        is_selected = term_idx == num_known + best
        yield candidates[best]


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression regularized towards ``PRIOR_WEIGHTS``, so unseen clause labels keep their weight."""
    features, inverse = np.unique(features, axis=0, return_inverse=True)
    text_counts = np.bincount(inverse.ravel())
    toxic_counts = np.bincount(inverse.ravel(), labels)
    weights, reg_param = np.array(PRIOR_WEIGHTS), 0.3
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (toxic_counts - text_counts * probs) - reg_param * (
            weights - PRIOR_WEIGHTS
        )
        step = np.linalg.solve(
            (features.T * text_counts * probs * (1 - probs)) @ features
            + reg_param * np.eye(len(PRIOR_WEIGHTS)),
            gradient,
        )
        weights += step / max(np.abs(step).max(), 1)
    return tuple(weights.tolist())


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
