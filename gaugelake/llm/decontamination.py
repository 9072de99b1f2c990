"""Detect verbatim and paraphrased benchmark items in a corpus using latent semantic retrieval.

1. Documents and items are split into passages. Each passage is a TF-IDF vector over the benchmark's
   informative terms, with frequencies counted over the whole corpus.
2. A randomised SVD (Halko, Martinsson and Tropp, 2011) of all passages gives the latent space. Spark
   multiplies the passages by a thin matrix and sums the products; only that matrix is factorised.
3. A corpus passage is a candidate for the item passages with which it has high cosine similarity in
   that space; only this step retrieves paraphrases. An inverted index of each item passage's rarest
   terms prunes pairs with little overlap. Verbatim quotes are also retrieved by exact n-gram lookup.
4. Candidates are verified lexically. A leak needs a long common subsequence, a shorter one together
   with the item's answer, or a long contiguous run of the item's words.

The corpus is scanned three times: to count frequencies, to fit the basis and to search. A benchmark too
large to broadcast is processed in blocks, each with its own three passes. Results from earlier blocks
are stored by text digest and joined to the results of the last block.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.batches import (
    split_batches,
    positions,
    concat_ranges,
    find_run_starts,
    make_text_udf,
)
from gaugelake.llm.frames import (
    PassthroughFrame,
    digest,
    expose_package_to_workers,
    sanitize_utf8,
)
from gaugelake.llm.words import TokenizedTexts, run_hashes
from gaugelake.operators.skew import lookup_join
from gaugelake.runtime import stored

log = logging.getLogger(__name__)

# Passages overlap by half, so each passage of a quoted item fits entirely within one document passage.
ITEM_PASSAGE, DOCUMENT_PASSAGE = 32, 64
# Per item passage, this many of the rarest words found in the corpus are kept as terms regardless of frequency.
_MIN_TERMS = 8
# Total weight of the corpus passages relative to the benchmark's, so that the corpus does not dominate the SVD.
_CORPUS_WEIGHT = 0.1
_OVERSAMPLING = 16
_DENSE_BATCH_ROWS = 512
# Number of terms indexed per item passage, and the fraction a document passage must contain to be compared with it.
_INDEXED_TERMS, _INDEX_SHARE = 16, 0.25
# Shorter items are only matched verbatim, because paraphrases of them would match by chance.
_MIN_PARAPHRASE_WORDS = 5
# Maximum number of columns in the passage matrix. Above this, terms of similar frequency share a column.
_COLUMNS = 1 << 14
# Rows per shuffled block of partial sums, and the number of tasks combined in the first aggregation stage.
_SLAB_ROWS, _FAN_IN = 64, 512
_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, cosine: double, overlap: double, has_answer: boolean, "
    "start: int, end: int, conclusive: boolean>>"
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for retrieving candidate passages and verifying them as leaks.

    A candidate has a latent cosine similarity of at least ``min_cosine`` with an item passage, and its
    projection onto that passage is at least ``min_projection`` of the passage's norm. Regardless of
    ``rank``, a passage is also a candidate if it shares ``min_matched`` consecutive words with an item,
    or all of a shorter item.

    A candidate is a leak if a common subsequence covers ``copied`` of the item or of that passage, or
    ``reworded`` of the item with the answer nearby. In both cases ``min_matched`` words must match, or
    all of a shorter item. A quote of ``min_run`` consecutive words is a leak regardless of item length.

    Items of any length are searched for and reported, but those with fewer than ``min_item_words``
    words also occur in clean texts, so their leaks are not ``conclusive``.
    """

    rank: int = 256
    max_term_share: float = 0.01
    min_cosine: float = 0.2
    min_projection: float = 0.3
    copied: float = 0.7
    reworded: float = 0.5
    min_matched: int = 8
    min_item_words: int = 3
    block_bytes: int = 16 << 20
    seed: int = 0
    min_run: int = 13


@dataclass(frozen=True)
class _Passages:
    """Passages as ranges of word offsets. ``owners`` holds the index of each passage's source text."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, length: int, stride: int) -> _Passages:
        counts = np.where(
            words.counts > 0,
            1 + (np.maximum(words.counts - length, 0) + stride - 1) // stride,
            0,
        )
        owners = np.repeat(np.arange(len(counts)), counts)
        starts = words.first[owners] + stride * concat_ranges(
            np.zeros_like(counts), counts
        )
        return cls(owners, starts, np.minimum(starts + length, words.first[owners + 1]))

    def entries(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (passage, term) pairs. Out-of-vocabulary words are -1 in ``term_ids``."""
        in_vocab = np.flatnonzero(term_ids >= 0)
        offsets = np.searchsorted(in_vocab, self.starts)
        counts = np.searchsorted(in_vocab, self.ends) - offsets
        pairs = np.sort(
            np.repeat(np.arange(len(counts)) << 32, counts)
            | term_ids[in_vocab[concat_ranges(offsets, counts)]]
        )
        pairs = pairs[find_run_starts(pairs)]
        return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass(frozen=True)
class _Postings:
    """Inverted index: ``holders[first[i]:first[i + 1]]`` are the item passages that contain key ``i``."""

    first: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, passage_ids: np.ndarray, keys: np.ndarray, num_keys: int) -> _Postings:
        order = np.argsort(keys, kind="stable")
        return cls(
            np.searchsorted(keys[order], np.arange(num_keys + 1)).astype(np.int32),
            passage_ids[order].astype(np.int32),
        )

    def shared(
        self, rows: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted ``row << 32 | item_passage`` pairs that share a key, and their shared key counts."""
        counts = self.first[keys + 1] - self.first[keys]
        pairs = (
            np.repeat(rows << 32, counts)
            | self.holders[concat_ranges(self.first[keys], counts)]
        )
        return np.unique(pairs, return_counts=True)


@dataclass(frozen=True)
class _NgramIndex:
    """Sorted hashes of the items' n-grams of one ``length``, with the passages in which they start."""

    length: int
    hashes: np.ndarray
    # Bitmap of the hashes' low bits. Rejects most of a text's n-grams before the binary search.
    sieve: np.ndarray
    postings: _Postings

    @classmethod
    def of(
        cls,
        words: TokenizedTexts,
        hashes: np.ndarray,
        passages: _Passages,
        max_length: int,
    ) -> Iterator[_NgramIndex]:
        """Yield one index per n-gram length. An item shorter than ``max_length`` words is a single n-gram."""
        lengths = np.minimum(words.counts, max_length)
        for length in np.unique(lengths[lengths > 0]).tolist():
            starts = words.windows(length)
            starts = starts[lengths[words.owners[starts]] == length]
            keys = np.full(len(hashes), -1)
            unique_hashes, keys[starts] = np.unique(
                run_hashes(hashes, length).view(np.int64)[starts], return_inverse=True
            )
            bitmap = np.zeros(8 << len(unique_hashes).bit_length(), bool)
            bitmap[unique_hashes & len(bitmap) - 1] = True
            yield cls(
                length,
                unique_hashes,
                bitmap,
                _Postings.of(*passages.entries(keys), len(unique_hashes)),
            )

    def find(self, words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
        """Return the key of the indexed n-gram that starts at each word, or -1 if there is none."""
        starts = words.windows(self.length)
        ngram_hashes = run_hashes(hashes, self.length).view(np.int64)
        starts = starts[self.sieve[ngram_hashes[starts] & len(self.sieve) - 1]]
        keys = np.full(len(hashes), -1)
        nearest = np.minimum(
            np.searchsorted(self.hashes, ngram_hashes[starts]), len(self.hashes) - 1
        )
        keys[starts] = np.where(
            self.hashes[nearest] == ngram_hashes[starts], nearest, -1
        )
        return keys


@dataclass(frozen=True)
class _LatentSpace:
    """The ``terms``, each term's column and each column's latent vector. Term frequencies are binary."""

    terms: np.ndarray
    columns: np.ndarray
    basis: np.ndarray

    def vectors(
        self, rows: np.ndarray, term_ids: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Project ``num_rows`` passages, given as sorted (row, term) pairs, into the latent space."""
        vectors = np.zeros((num_rows, self.basis.shape[1]), np.float32)
        for row_ids, sums in _sparse_dense_matmul(
            rows, self.columns[term_ids], self.basis
        ):
            vectors[row_ids] = sums
        return vectors


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Search index for one block of items, with each passage's latent vector and minimum shared term count."""

    criteria: LeakCriteria
    ids: list[int | None]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    passages: _Passages
    space: _LatentSpace
    directions: np.ndarray
    lengths: np.ndarray
    index: _Postings
    least_shared: np.ndarray
    runs: tuple[_NgramIndex, ...]

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the best match for every item it contains."""
        words = TokenizedTexts.plain(texts)
        hashes = words.hashes()
        leaks_by_text = [{} for _ in range(len(texts))]
        passages = _Passages.of(words, DOCUMENT_PASSAGE, DOCUMENT_PASSAGE // 2)
        for doc_passage, item_passage, cosine, shares_ngram in self._candidates(
            words, hashes, passages
        ):
            text_idx = passages.owners[doc_passage]
            item_idx = self.passages.owners[item_passage]
            best = leaks_by_text[text_idx].get(item_idx)
            if best is None or best[2] < 1:
                text_hashes = hashes[words.first[text_idx] : words.first[text_idx + 1]]
                evidence = self._verify(
                    text_hashes,
                    passages.starts[doc_passage] - words.first[text_idx],
                    item_passage,
                    shares_ngram,
                )
                if evidence and (best is None or evidence[0] > best[2]):
                    conclusive = (
                        len(self.words[item_idx]) >= self.criteria.min_item_words
                    )
                    leaks_by_text[text_idx][item_idx] = (
                        self.ids[item_idx],
                        cosine,
                        *evidence,
                        conclusive,
                    )
        fields = {
            "item_id": pa.int64(),
            "cosine": pa.float64(),
            "overlap": pa.float64(),
            "has_answer": pa.bool_(),
        }
        return pa.array(
            [list(leaks.values()) for leaks in leaks_by_text],
            pa.list_(
                pa.struct(
                    fields
                    | {"start": pa.int32(), "end": pa.int32(), "conclusive": pa.bool_()}
                )
            ),
        )

    def _candidates(
        self, words: TokenizedTexts, hashes: np.ndarray, passages: _Passages
    ) -> Iterator[tuple[int, int, float, bool]]:
        """Yield (document passage, item passage, latent cosine similarity, whether they share an n-gram)."""
        criteria = self.criteria
        entries = passages.entries(positions(hashes, self.space.terms))
        ngram_matches = [
            (index.postings, passages.entries(index.find(words, hashes)))
            for index in self.runs
        ]
        for offset in range(0, len(passages.owners), _DENSE_BATCH_ROWS):
            rows, term_ids = _slice_sparse_rows(*entries, offset)
            ngram_pairs = np.concatenate(
                [
                    postings.shared(*_slice_sparse_rows(*matches, offset))[0]
                    for postings, matches in ngram_matches
                ]
            )
            pairs, shared_counts = self.index.shared(rows, term_ids)
            pairs = np.union1d(
                pairs[shared_counts >= self.least_shared[pairs & 0xFFFFFFFF]],
                ngram_pairs,
            )
            doc_rows = pairs >> 32
            item_rows = pairs & 0xFFFFFFFF
            shares_ngram = np.isin(pairs, ngram_pairs)

            is_paired = np.isin(rows, doc_rows)
            vectors = self.space.vectors(
                rows[is_paired], term_ids[is_paired], _DENSE_BATCH_ROWS
            )
            projections = _paired_dot_products(
                vectors, doc_rows, self.directions, item_rows
            )
            cosines = np.clip(
                projections
                / np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)[doc_rows],
                -1,
                1,
            )
            is_similar = (cosines >= criteria.min_cosine) & (
                projections >= criteria.min_projection * self.lengths[item_rows]
            )
            candidates = np.flatnonzero(is_similar | shares_ngram)
            for i in candidates[np.argsort(-cosines[candidates], kind="stable")]:
                yield offset + doc_rows[i], item_rows[i], float(
                    cosines[i]
                ), shares_ngram[i]

    def _verify(
        self, text: np.ndarray, offset: int, wanted: int, shares_ngram: bool
    ) -> tuple[float, bool, int, int] | None:
        """Verify the text near ``offset`` against the item passage with index ``wanted``.

        Return the overlap, whether the answer is present and the compared word range, or None if it is not a leak.
        """
        item_idx = self.passages.owners[wanted]
        criteria = self.criteria
        item_words = self.words[item_idx]
        answer = self.answers[item_idx]
        passage_words = item_words[
            self.passages.starts[wanted] : self.passages.ends[wanted]
        ]
        matched, start, end = _align(item_words, text, offset)
        # Other occurrences of the item's words nearby can shift the alignment away from a verbatim copy.
        run_length, run_start = (
            _longest_common_run(item_words, text, offset)
            if shares_ngram and matched < len(item_words)
            else (0, 0)
        )
        if run_length > matched:
            matched = run_length
            start = run_start
            end = run_start + run_length
        answer_window = text[start : end + 2 * len(answer)]
        has_answer = bool(len(answer)) and lcs_length(
            answer, answer_window
        ) >= 0.75 * len(answer)
        min_matched = min(criteria.min_matched, len(item_words))
        min_overlap = criteria.reworded if has_answer else criteria.copied
        is_leak = run_length >= criteria.min_run or matched >= max(
            min_overlap * len(item_words), min_matched
        )
        if not is_leak and len(passage_words) < len(item_words):
            is_leak = _align(passage_words, text, offset)[0] >= max(
                criteria.copied * len(passage_words), min_matched
            )
        return (matched / len(item_words), has_answer, start, end) if is_leak else None


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``: each matched item's cosine, overlap, answer check and word range.

    A text is contaminated if any of its leaks is conclusive. Matching ignores case, spacing and punctuation,
    scripts without spaces are tokenised by character, and texts of any length are searched in full. If an
    item has no answer, its last quarter is used as the answer. Null and empty texts are clean, null items
    are ignored, duplicate rows get the same result, and an empty benchmark leaves every text clean. The
    benchmark is processed in blocks of ``criteria.block_bytes`` to limit the broadcast size.
    """
    expose_package_to_workers(docs.sparkSession)
    answer = sanitize_utf8(answer_col) if answer_col else F.lit(None).cast("string")
    items = benchmark.select(
        F.col(item_id_col).cast("long").alias("id"),
        sanitize_utf8(item_text_col).alias("text"),
        answer.alias("answer"),
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")))).first()[0]
        or 0
    )
    num_blocks = -(-total_bytes // criteria.block_bytes)
    corpus = docs.select(sanitize_utf8(text_col).alias("text"))
    prior_results, broadcast_index = [], None
    for block in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("text"), num_blocks) == block
        ).distinct()
        if index := _fit_benchmark_index(corpus, block_items, criteria):
            if broadcast_index:
                prior_results.append(_find_contaminated_texts(corpus, broadcast_index))
                broadcast_index.unpersist()
            broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    text = sanitize_utf8(text_col)
    no_leaks = F.array().cast(_LEAKS_SCHEMA)
    passthrough = PassthroughFrame(
        docs,
        digest=digest(text),
        leaks=_search_leaks(broadcast_index, text) if broadcast_index else no_leaks,
    )
    df, leaks = passthrough.frame, F.col("leaks")
    if prior_results:
        by_digest = reduce(DataFrame.unionByName, prior_results).groupBy("digest")
        prior_df = by_digest.agg(
            F.flatten(F.collect_list("leaks")).alias("known"),
            F.max("copies").alias("copies"),
        )
        df = lookup_join(df, prior_df, ["digest"], weight="copies")
        leaks = F.concat(leaks, F.coalesce("known", no_leaks))
    return passthrough.restore(
        df,
        contaminated=F.exists(leaks, lambda leak: leak["conclusive"]),
        leaks=F.array_sort(leaks),
    )


def lcs_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common subsequence, using a bit-parallel algorithm (Hyyrö, 2004)."""
    match_masks: dict[int, int] = {}
    for i, word in enumerate(left.tolist()):
        match_masks[word] = match_masks.get(word, 0) | 1 << i
    row = full_mask = (1 << len(left)) - 1
    for word in right.tolist():
        matches = row & match_masks.get(word, 0)
        row = (row + matches | row - matches) & full_mask
    return len(left) - row.bit_count()


def _align(item: np.ndarray, text: np.ndarray, offset: int) -> tuple[int, int, int]:
    """Return the LCS length, start and end of the best-matching window near ``offset``, 1.5x the item's length."""
    region_start = max(offset - len(item), 0)
    window_size = len(item) * 3 // 2
    region = text[region_start : offset + DOCUMENT_PASSAGE + len(item)]
    vocabulary = np.unique(item)
    word_ids = np.minimum(np.searchsorted(vocabulary, region), len(vocabulary) - 1)
    in_vocab = vocabulary[word_ids] == region
    # Down-weight words that repeat in the region, since they say less about the item's position.
    weights = in_vocab / np.maximum(
        np.bincount(word_ids[in_vocab], minlength=len(vocabulary))[word_ids], 1
    )
    start = (
        int(
            np.convolve(
                weights, np.hanning(window_size + 2)[1:-1] ** 0.25, "valid"
            ).argmax()
        )
        if len(region) > window_size
        else 0
    )
    window = region[start : start + window_size]
    return (
        lcs_length(item, window),
        region_start + start,
        region_start + start + len(window),
    )


def _longest_common_run(
    item: np.ndarray, text: np.ndarray, offset: int
) -> tuple[int, int]:
    """Return the length and text position of the longest run of words shared with the item near ``offset``."""
    region_start = max(offset - len(item), 0)
    region = text[region_start : offset + DOCUMENT_PASSAGE + len(item)]
    best_length = 0
    best_start = 0
    upper_bound = min(len(item), len(region))
    while best_length < upper_bound:
        length = (best_length + upper_bound + 1) // 2
        if (
            is_match := np.isin(run_hashes(region, length), run_hashes(item, length))
        ).any():
            best_length = length
            best_start = int(is_match.argmax())
        else:
            upper_bound = length - 1
    return best_length, region_start + best_start


def _slice_sparse_rows(
    rows: np.ndarray, columns: np.ndarray, offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the entries for the batch of sorted ``rows`` starting at ``offset``, with rows renumbered from zero."""
    batch = slice(*np.searchsorted(rows, [offset, offset + _DENSE_BATCH_ROWS]))
    return rows[batch] - offset, columns[batch]


def _paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    products = np.zeros(len(left_rows), np.float32)
    for start in range(0, len(products), _DENSE_BATCH_ROWS):
        batch = slice(start, start + _DENSE_BATCH_ROWS)
        products[batch] = np.einsum(
            "ij,ij->i",
            left[left_rows[batch]],
            right[right_rows[batch]].astype(np.float32),
        )
    return products


def _search_leaks(shared: Broadcast, text: Column) -> Column:
    return make_text_udf(lambda texts: shared.value.leaks(texts), _LEAKS_SCHEMA)(text)


def _find_contaminated_texts(corpus: DataFrame, shared: Broadcast) -> DataFrame:
    """Return the ``digest``, ``leaks`` and number of ``copies`` of each text that matches the broadcast index."""
    matched_df = corpus.withColumn(
        "leaks", _search_leaks(shared, F.col("text"))
    ).filter(F.size("leaks") > 0)
    by_digest = matched_df.groupBy(digest(F.col("text")).alias("digest"))
    return stored(
        by_digest.agg(F.max("leaks").alias("leaks"), F.count("*").alias("copies"))
    )


def _fit_benchmark_index(
    corpus: DataFrame, items: DataFrame, criteria: LeakCriteria
) -> _BenchmarkIndex | None:
    table = items.toArrow().sort_by([("id", "ascending"), ("text", "ascending")])
    word_counts = TokenizedTexts.plain(table["text"].combine_chunks()).counts
    if num_short := np.count_nonzero(
        (word_counts > 0) & (word_counts < criteria.min_item_words)
    ):
        log.warning(
            "%d items have fewer than %d words and contaminate no text",
            num_short,
            criteria.min_item_words,
        )
    table = table.filter(word_counts > 0)
    if not len(table):
        return None
    words, answer_words = (
        TokenizedTexts.plain(table[name].combine_chunks())
        for name in ("text", "answer")
    )
    hashes = words.hashes()
    passages = _Passages.of(words, ITEM_PASSAGE, ITEM_PASSAGE // 2)
    # Extend each item's last passage backwards to full length to avoid short trailing passages.
    passages = replace(
        passages,
        starts=np.maximum(passages.ends - ITEM_PASSAGE, words.first[passages.owners]),
    )
    texts, answers = np.split(hashes, words.first[1:-1]), np.split(
        answer_words.hashes(), answer_words.first[1:-1]
    )
    answers = [
        answer if len(answer) else text[-max(len(text) // 4, 3) :]
        for text, answer in zip(texts, answers)
    ]

    vocabulary = np.unique(hashes)
    counts = _aggregate_matrix(
        corpus,
        partial(_accumulate_passage_counts, vocabulary=vocabulary),
        (len(vocabulary) + 1, 1),
        np.float64,
    )
    frequency = counts[:-1, 0]
    num_passages = counts[-1, 0]
    rows, word_ids = passages.entries(positions(hashes, vocabulary))
    word_ids = word_ids[
        np.lexsort((frequency[word_ids], frequency[word_ids] == 0, rows))
    ]
    rarity_rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    is_informative = frequency <= criteria.max_term_share * num_passages
    is_informative[word_ids[rarity_rank < _MIN_TERMS]] = True
    is_term = is_informative[word_ids]
    term_ids = (np.cumsum(is_informative) - 1)[word_ids]

    terms = vocabulary[is_informative]
    num_columns = min(len(terms), _COLUMNS)
    columns = (
        np.argsort(np.argsort(frequency[is_informative], kind="stable"))
        * num_columns
        // len(terms)
    )
    idf = np.bincount(
        columns, 1 + np.log((1 + num_passages) / (1 + frequency[is_informative]))
    ) / np.bincount(columns)
    squared_norms = (idf[columns[term_ids[is_term]]] ** 2).sum(), (
        frequency[is_informative] * idf[columns] ** 2
    ).sum()
    corpus_weight = _CORPUS_WEIGHT * squared_norms[0] / max(squared_norms[1], 1)
    space = _fit_latent_space(
        corpus,
        items,
        _LatentSpace(terms, columns, idf[:, None]),
        criteria,
        corpus_weight,
    )
    vectors = space.vectors(rows[is_term], term_ids[is_term], len(passages.owners))
    norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)

    is_indexed = is_term & (rarity_rank < _INDEXED_TERMS) & (frequency[word_ids] > 0)
    is_indexed &= words.counts[passages.owners[rows]] >= _MIN_PARAPHRASE_WORDS
    offsets = words.first[passages.owners]
    return _BenchmarkIndex(
        criteria,
        table["id"].to_pylist(),
        texts,
        answers,
        _Passages(passages.owners, passages.starts - offsets, passages.ends - offsets),
        space,
        directions=(vectors / norms[:, None]).astype(np.float16),
        lengths=norms,
        index=_Postings.of(rows[is_indexed], term_ids[is_indexed], len(terms)),
        least_shared=np.ceil(
            _INDEX_SHARE * np.bincount(rows[is_indexed], minlength=len(vectors))
        ).astype(np.int8),
        runs=tuple(
            _NgramIndex.of(
                words, hashes, passages, min(criteria.min_matched, criteria.min_run)
            )
        ),
    )


def _fit_latent_space(
    corpus: DataFrame,
    items: DataFrame,
    idf_space: _LatentSpace,
    criteria: LeakCriteria,
    corpus_weight: float,
) -> _LatentSpace:
    """Fit the leading right singular vectors of the passage matrix A. ``idf_space.basis`` holds each column's IDF.

    A random matrix Q is refined by one power iteration, for which the benchmark's passages are enough.
    Summing AᵀAQ over all passages then gives the vectors by the Nyström method. Each term's vector
    is rescaled so that its norm equals its IDF, so truncation does not suppress a rare topic or language.
    """
    idf = idf_space.basis

    def compute_gram_product(
        texts: DataFrame, length: int, stride: int, matrix: np.ndarray
    ) -> np.ndarray:
        broadcast_space = texts.sparkSession.sparkContext.broadcast(
            replace(idf_space, basis=(idf * matrix).astype(np.float32))
        )
        accumulate = partial(
            _accumulate_gram_product,
            shared=broadcast_space,
            length=length,
            stride=stride,
        )
        product = _aggregate_matrix(texts, accumulate, matrix.shape, np.float32)
        broadcast_space.unpersist()
        return idf * product

    item_gram_product = partial(
        compute_gram_product, items.select("text"), ITEM_PASSAGE, ITEM_PASSAGE // 2
    )
    random_matrix = np.random.default_rng(criteria.seed).standard_normal(
        (len(idf), min(criteria.rank + _OVERSAMPLING, len(idf)))
    )
    q = np.linalg.qr(item_gram_product(random_matrix) + 1e-3 * random_matrix)[0]
    sketch = item_gram_product(q) + corpus_weight * compute_gram_product(
        corpus, DOCUMENT_PASSAGE, DOCUMENT_PASSAGE, q
    )
    eigenvalues, eigenvectors = np.linalg.eigh((q.T @ sketch + sketch.T @ q) / 2)
    is_significant = eigenvalues > 1e-5 * eigenvalues.max()
    singular_vectors = np.linalg.svd(
        sketch
        @ (eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])),
        full_matrices=False,
    )[0]
    components = singular_vectors[:, : criteria.rank]
    scales = idf / np.maximum(np.linalg.norm(components, axis=1, keepdims=True), 1e-30)
    return replace(idf_space, basis=(scales * components).astype(np.float32))


def _accumulate_passage_counts(
    batches: Iterator[pa.RecordBatch], total: np.ndarray, vocabulary: np.ndarray
) -> None:
    """Add the number of passages containing each word to ``total``, with the overall passage count in the last row."""
    for chunk in split_batches(batches, "text"):
        words = TokenizedTexts.plain(chunk["text"])
        passages = _Passages.of(words, DOCUMENT_PASSAGE, DOCUMENT_PASSAGE)
        total[:-1, 0] += np.bincount(
            passages.entries(positions(words.hashes(), vocabulary))[1],
            minlength=len(vocabulary),
        )
        total[-1] += len(passages.owners)


def _accumulate_gram_product(
    batches: Iterator[pa.RecordBatch],
    total: np.ndarray,
    shared: Broadcast,
    length: int,
    stride: int,
) -> None:
    space = shared.value
    for chunk in split_batches(batches, "text"):
        words = TokenizedTexts.plain(chunk["text"])
        passages = _Passages.of(words, length, stride)
        rows, term_ids = passages.entries(positions(words.hashes(), space.terms))
        projected = space.vectors(rows, term_ids, len(passages.owners))
        columns = space.columns[term_ids]
        order = np.argsort(columns)
        for column_ids, vectors in _sparse_dense_matmul(
            columns[order], rows[order], projected
        ):
            total[column_ids] += vectors


def _sparse_dense_matmul(
    rows: np.ndarray, columns: np.ndarray, dense: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, values) batches of S @ ``dense``, where S has ones at (rows, columns).

    ``rows`` must be sorted. Rows of similar length are batched so that their n-th entries are added in one step.
    """
    starts = find_run_starts(rows)
    lengths = np.diff(starts, append=len(rows))
    longest_first = np.argsort(-lengths)
    for offset in range(0, len(starts), _DENSE_BATCH_ROWS):
        batch = longest_first[offset : offset + _DENSE_BATCH_ROWS]
        batch_starts = starts[batch]
        batch_lengths = lengths[batch]
        sums = dense[columns[batch_starts]]
        for step, num_active in enumerate(
            np.searchsorted(-batch_lengths, -np.arange(1, batch_lengths[0])).tolist(), 1
        ):
            sums[:num_active] += dense[columns[batch_starts[:num_active] + step]]
        yield rows[batch_starts], sums


def _aggregate_matrix(
    texts: DataFrame,
    accumulate: Callable[..., None],
    shape: tuple[int, int],
    dtype: type,
) -> np.ndarray:
    """Sum the per-partition matrices filled by ``accumulate``.

    Executors reduce them in row blocks, so the driver collects only one copy.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        accumulate(batches, total := np.zeros(shape, dtype))
        starts = [
            start
            for start in range(0, shape[0], _SLAB_ROWS)
            if total[start : start + _SLAB_ROWS].any()
        ]
        yield _blocks_to_batch(
            {start: total[start : start + _SLAB_ROWS] for start in starts}
        )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, cells in zip(batch["start"].to_pylist(), batch["cells"]):
                sums[start] = sums.get(start, 0.0) + np.frombuffer(
                    cells.as_buffer(), dtype
                ).astype(float)
        yield _blocks_to_batch(
            {start: cells.astype(dtype) for start, cells in sums.items()}
        )

    schema = "start bigint, cells binary"
    total = np.zeros(shape)
    blocks_df = texts.mapInArrow(compute_partial_sums, schema).withColumn(
        "group", F.floor(F.spark_partition_id() / _FAN_IN)
    )
    for keys in (["start", "group"], ["start"]):
        blocks_df = blocks_df.repartition(*keys).mapInArrow(sum_blocks, schema)
    for start, cells in blocks_df.collect():
        total[start : start + _SLAB_ROWS] = np.frombuffer(cells, dtype).reshape(
            -1, shape[1]
        )
    return total


def _blocks_to_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    cells = pa.array([block.tobytes() for block in blocks.values()], pa.binary())
    return pa.record_batch(
        {"start": pa.array(list(blocks), pa.int64()), "cells": cells}
    )
