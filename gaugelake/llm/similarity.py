"""Jaccard similarity self-join on word shingles, using a MinHash LSH forest (Bawa et al., 2005).

1. Identical texts are deduplicated, and each text gets a MinHash signature with a few values per tree.
2. Sorted by those values, the texts form the leaves of a prefix trie. Each trie is traversed bottom-up,
   shortening the prefix one value at a time and merging texts whose full signatures match closely enough.
   Fully merged branches are skipped, and traversal stops at the depth that gives the target recall.
3. The connected components are the candidate groups. Each is verified by exact set intersection, in blocks.

No stage emits a row per candidate pair: each block reports its edges as counts and a spanning forest.
A large group is first compared with its most central text. Jaccard distance is a metric, so the texts
within half the maximum distance of the centre (the core) all match, and are counted without comparison.
If many non-core texts remain, the group may be connected only by a common passage. Such a group is
split by prefix filtering: any two similar texts share one of their rarest shingles (Xiao et al., 2008).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.llm.batches import (
    split_batches,
    concat_ranges,
    find_run_starts,
    iter_chunk_slices,
    make_text_udf,
    rebatch_by_key,
)
from gaugelake.llm.frames import (
    PassthroughFrame,
    digest,
    expose_package_to_workers,
    sanitize_utf8,
)
from gaugelake.llm.words import TokenizedTexts, mix64, run_hashes
from gaugelake.operators.components import connected_components
from gaugelake.operators.skew import lookup_join
from gaugelake.runtime import checkpoint, stored

# Maximum false negative rate of the full-signature filter for pairs at the threshold.
_AGREEMENT_LOSS = 1e-5
_BLOCK_BYTES = 2 << 20
_MATRIX_CELLS = 1 << 22
# Above this many non-core buckets, replicating each text to all of them costs more than counting its shingles.
_FRINGE_LANES = 4


@dataclass(frozen=True)
class LSHForest:
    """Similarity threshold and search parameters for the MinHash LSH forest.

    ``recall`` is the probability of finding a pair exactly at the threshold; it is higher for more
    similar pairs. Trie nodes with more than ``block_texts`` texts go to verification unfiltered, and
    groups are verified in blocks of that many texts per side, so neither step truncates the results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    trees: int = 20
    depth: int = 8
    block_texts: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.recall_at(1) < self.recall:
            raise ValueError("these trees cannot reach this recall at this threshold")

    def recall_at(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares a ``depth``-value prefix in any tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    @property
    def shortest_prefix(self) -> int:
        return next(
            depth
            for depth in range(self.depth, 0, -1)
            if self.recall_at(depth) >= self.recall
        )

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching signature values for a pair to become a candidate."""
        num_hashes = self.trees * self.depth
        p = self.threshold
        pmf = [
            math.comb(num_hashes, k) * p**k * (1 - p) ** (num_hashes - k)
            for k in range(num_hashes + 1)
        ]
        return int(np.searchsorted(np.cumsum(pmf), _AGREEMENT_LOSS))

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all shingles, in order, and the shingle count per text."""
        words = TokenizedTexts.spaced(pc.utf8_lower(texts))
        padding = self.shingle_words - 1
        # Zero-pad each text so that one shorter than a shingle still yields a single shingle.
        starts = words.first + padding * np.arange(len(words.first))
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - padding, np.minimum(words.counts, 1))
        return (
            run_hashes(padded, self.shingle_words)[concat_ranges(starts[:-1], counts)],
            counts,
        )

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return the low 16 bits of each MinHash value, ordered by tree, or null for a text with no words."""
        shingles, counts = self.shingles(texts)
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        starts = (np.cumsum(counts) - counts)[counts > 0]
        multipliers = mix64(
            np.arange(self.trees * self.depth, dtype=np.uint64)
            + np.uint64(self.seed << 32 | 1)
        )
        minhashes = np.zeros((len(multipliers), len(texts)), np.uint16)
        permuted = np.empty_like(values)
        for row, multiplier in enumerate(
            multipliers.astype(np.uint32) | 1 if len(starts) else ()
        ):
            minhashes[row, counts > 0] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return pa.array(
            [column.tobytes() for column in minhashes.T], pa.binary(), mask=counts == 0
        )


def cluster_near_duplicates(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning each row's id, ``copy_of``, ``class_id`` and ``n_links``.

    Two rows match if the Jaccard similarity of their lowercased word shingle sets is at least the
    threshold. ``n_links`` is a row's number of matches, ``class_id`` the smallest id in its cluster
    (connected component), and ``copy_of`` the smallest id with identical text. A text shorter than a
    shingle counts as one shingle. A null or blank text has none and forms a singleton cluster. Repeated
    rows are exact duplicates of each other. Rows with a null id match normally but never supply a
    cluster's id. Long texts are not truncated.
    """
    rows, clusters = _build_clusters(docs, forest, id_col, text_col)
    return lookup_join(
        rows.select("id", "digest"), clusters, ["digest"], weight="copies"
    ).select(
        F.col("id").alias(id_col),
        F.coalesce("copy_of", "id").alias("copy_of"),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``cluster_near_duplicates`` cluster, the one with the smallest id."""
    _, clusters = _build_clusters(docs, forest, id_col, text_col)
    passthrough = PassthroughFrame(
        docs, id=F.col(id_col), digest=digest(sanitize_utf8(text_col))
    )
    rows = lookup_join(
        passthrough.frame,
        clusters.select("digest", "copies", "copy_of", "stays"),
        ["digest"],
        weight="copies",
    )
    canonical_rows = rows.filter(
        F.col("stays") & F.col("id").eqNullSafe(F.col("copy_of"))
    ).dropDuplicates(["digest"])
    return passthrough.restore(
        rows.filter(F.col("stays").isNull()).unionByName(canonical_rows)
    )


def find_similar_pairs(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``jaccard`` for similar distinct texts, each identified by its ``copy_of``."""
    _, _, groups = _build_candidate_groups(docs, forest, id_col, text_col)
    blocks = _blocks(_partition_candidate_groups(groups, forest, cores=False))
    return blocks.mapInArrow(
        partial(_emit_pairs, forest=forest),
        "left_id bigint, right_id bigint, jaccard double",
    )


def _build_clusters(
    docs: DataFrame, forest: LSHForest, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their signatures, and the cluster of each text that has an exact or near duplicate."""
    rows, texts, groups = _build_candidate_groups(docs, forest, id_col, text_col)
    bucketed = _partition_candidate_groups(groups, forest, cores=True)
    block_edges = _blocks(bucketed).mapInArrow(
        partial(_aggregate_edges, forest=forest),
        "digest binary, root binary, links bigint",
    )
    core_edges = bucketed.filter("core").select(
        "digest", "centre", F.col("core_copies") - F.col("copies")
    )
    verified_edges = checkpoint(
        block_edges.union(core_edges).filter(F.col("links") > 0)
    )
    roots = connected_components(verified_edges, "digest", "root").withColumnRenamed(
        "node", "digest"
    )
    degrees = verified_edges.groupBy("digest").agg(F.sum("links").alias("links"))
    members = checkpoint(
        texts.drop("signature")
        .join(degrees.join(roots, "digest", "left"), "digest", "left")
        .filter((F.col("copies") > 1) | F.col("links").isNotNull())
        .withColumn("root", F.coalesce("root", "digest"))
    )
    sort_key = F.struct(
        F.col("copy_of").isNull().alias("nameless"), "copy_of", "digest"
    )
    representatives = members.groupBy("root").agg(
        F.min(sort_key).alias("head"), F.count("*").alias("texts")
    )
    return rows, lookup_join(members, representatives, ["root"], weight="texts").select(
        "digest",
        "copies",
        "copy_of",
        F.col("head.copy_of").alias("class_id"),
        (F.col("head.digest") == F.col("digest")).alias("stays"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )


def _build_candidate_groups(
    docs: DataFrame, forest: LSHForest, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the rows with signatures, the distinct texts, and each group's texts with its ``root`` and ``centre``."""
    expose_package_to_workers(docs.sparkSession)
    sanitized = docs.select(
        F.col(id_col).cast("long").alias("id"), sanitize_utf8(text_col).alias("text")
    )
    sanitized = sanitized.withColumn("digest", digest(F.col("text")))
    minhash_udf = make_text_udf(forest.signatures, "binary", size=1 << 19)
    rows = stored(
        sanitized.select(
            "id",
            "digest",
            F.octet_length("text").alias("bytes"),
            minhash_udf("text").alias("signature"),
        )
    )
    texts = stored(
        rows.filter(F.col("signature").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("id").alias("copy_of"),
            F.count("*").alias("copies"),
            *(F.any_value(name).alias(name) for name in ("bytes", "signature")),
        )
    )

    leaves = _find_shared_leaves(texts, forest)
    roots = _find_component_roots(_build_forest_edges(leaves, texts, forest))
    collision_counts = leaves.groupBy("digest").agg(F.sum("count").alias("company"))
    members = checkpoint(
        texts.drop("signature").join(roots, "digest").join(collision_counts, "digest")
    )
    groups = lookup_join(
        sanitized.drop("id"),
        _with_group_centres(members, forest),
        ["digest"],
        "inner",
        weight="copies",
    )
    return rows, texts, stored(groups.dropDuplicates(["digest"]))


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Return the connected component ``root`` of every node in the (``digest``, ``other``) edge list."""
    roots = connected_components(edges, "digest", "other")
    return roots.selectExpr("node AS digest", "root").union(
        roots.select("root", "root").distinct()
    )


def _with_group_centres(members: DataFrame, forest: LSHForest) -> DataFrame:
    """Add the group size (``texts``) and, for multi-block groups, the ``centre``: the text with the most LSH collisions."""
    centre = F.when(_lanes(forest) > 1, F.max(F.struct("company", "digest"))["digest"])
    group_stats = members.groupBy("root").agg(
        centre.alias("centre"), F.count("*").alias("texts")
    )
    return lookup_join(members, group_stats, ["root"], weight="texts")


def _partition_candidate_groups(
    groups: DataFrame, forest: LSHForest, cores: bool
) -> DataFrame:
    """Add bucket counts to the candidate groups, splitting those with too many non-core buckets."""

    def add_bucket_counts(members: DataFrame) -> DataFrame:
        return _with_bucket_counts(
            (
                _with_core_flags(members, forest)
                if cores
                else members.withColumn("core", F.lit(False))
            ),
            forest,
        )

    bucketed = add_bucket_counts(groups)
    is_oversized = F.col("fringe_lanes") > _FRINGE_LANES
    if bucketed.filter(is_oversized).isEmpty():
        return bucketed
    oversized = (
        bucketed.filter(is_oversized)
        .select(*groups.columns)
        .drop("root", "centre", "texts")
    )
    subgroups = stored(
        oversized.join(
            _find_component_roots(_build_rare_shingle_edges(oversized, forest)),
            "digest",
        )
    )
    return bucketed.filter(~is_oversized).unionByName(
        add_bucket_counts(_with_group_centres(subgroups, forest))
    )


def _build_rare_shingle_edges(texts: DataFrame, forest: LSHForest) -> DataFrame:
    """Build edges that connect all pairs meeting the threshold, but not those sharing only frequent shingles.

    This is prefix filtering. With each text's shingles ranked by descending frequency, the rank of a
    pair's rarest shared shingle is, in both texts, at least the size of their intersection. At threshold
    t, that size is at least a fraction t of either set, and 2t / (1 + t) of the smaller one.
    """
    text_shingles = texts.select("digest", "text").mapInArrow(
        partial(_emit_shingles, forest=forest),
        "digest binary, size bigint, shingle bigint",
    )
    shared_shingles = (
        text_shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    rank = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.desc("count"), "shingle")
    )
    rare_shingles = checkpoint(
        lookup_join(
            text_shingles, shared_shingles, ["shingle"], "inner", weight="count"
        )
        .select("digest", "shingle", ((rank + 1e-6) / F.col("size")).alias("share"))
        .filter(F.col("share") >= forest.threshold)
    )
    hub_candidate = F.when(
        F.col("share") >= 2 * forest.threshold / (1 + forest.threshold), F.col("digest")
    )
    hubs = rare_shingles.groupBy("shingle").agg(
        F.min(hub_candidate).alias("other"), F.count("*").alias("count")
    )
    hubs = hubs.filter(F.col("other").isNotNull() & (F.col("count") > 1))
    return lookup_join(
        rare_shingles, hubs, ["shingle"], "inner", weight="count"
    ).select("digest", "other")


def _emit_shingles(
    batches: Iterator[pa.RecordBatch], forest: LSHForest
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        shingles, counts = forest.shingles(batch["text"])
        shingle_sets = [
            np.unique(hashes).view(np.int64)
            for hashes in np.split(shingles, np.cumsum(counts)[:-1])
        ]
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        row_idx = np.repeat(np.arange(len(shingle_sets)), sizes)
        yield pa.record_batch(
            {
                "digest": batch["digest"].take(row_idx),
                "size": sizes[row_idx],
                "shingle": np.concatenate(shingle_sets),
            }
        )


def _with_core_flags(groups: DataFrame, forest: LSHForest) -> DataFrame:
    """Flag texts close to their group's centre as ``core``. Single-block groups have no core."""

    def is_near_centre(texts: pa.Array, centres: pa.Array) -> pa.Array:
        centre_sets, flags = {}, []
        for chunk in iter_chunk_slices(texts):
            shingles, counts = forest.shingles(texts[chunk])
            for hashes, centre in zip(
                np.split(shingles, np.cumsum(counts)[:-1]), centres[chunk].to_pylist()
            ):
                if centre not in centre_sets:
                    centre_sets[centre] = set(
                        forest.shingles(pa.array([centre]))[0].tolist()
                    )
                hashes = set(hashes.tolist())
                flags.append(
                    len(hashes & centre_sets[centre])
                    / len(hashes | centre_sets[centre])
                    > (1 + forest.threshold) / 2 + 1e-12
                )
        return pa.array(flags, pa.bool_())

    large_groups = groups.filter(F.col("centre").isNotNull())
    centres = large_groups.filter(F.col("digest") == F.col("centre")).select(
        "root", "texts", F.col("text").alias("central")
    )
    flagged = lookup_join(large_groups.drop("texts"), centres, ["root"], weight="texts")
    flagged = flagged.withColumn(
        "core", F.arrow_udf(is_near_centre, "boolean")("text", "central")
    ).drop("central")
    return stored(flagged).unionByName(
        groups.filter(F.col("centre").isNull()).withColumn("core", F.lit(False))
    )


def _lanes(forest: LSHForest, condition: Column | bool = True) -> Column:
    """Return an aggregate expression for the number of buckets needed by the texts matching ``condition``."""
    total_bytes = F.sum(F.when(F.lit(condition), F.col("bytes")))
    return F.greatest(
        F.ceil(F.count_if(F.lit(condition)) / forest.block_texts),
        F.ceil(total_bytes / _BLOCK_BYTES),
    )


def _with_bucket_counts(groups: DataFrame, forest: LSHForest) -> DataFrame:
    is_core = F.col("core")
    group_stats = groups.groupBy("root").agg(
        _lanes(forest, is_core).alias("core_lanes"),
        _lanes(forest, ~is_core).alias("fringe_lanes"),
        F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
        F.count("*").alias("members"),
    )
    return lookup_join(groups, group_stats, ["root"], weight="members")


def _blocks(laned: DataFrame) -> DataFrame:
    """Replicate each text to every block (bucket pair) that needs it, sorted by block.

    Core buckets are numbered last and are never paired with each other.
    """
    is_core = F.col("core")
    non_core_buckets = F.col("fringe_lanes")
    digest_hash = F.xxhash64("digest")
    bucket = F.when(
        is_core, non_core_buckets + F.pmod(digest_hash, F.col("core_lanes"))
    ).otherwise(F.pmod(digest_hash, non_core_buckets))
    paired_buckets = F.sequence(
        F.lit(0),
        non_core_buckets + F.when(is_core, 0).otherwise(F.col("core_lanes")) - 1,
    )
    return (
        laned.filter(non_core_buckets > 0)
        .select("*", bucket.alias("lane"), F.explode(paired_buckets).alias("other"))
        .withColumns(
            {"low": F.least("lane", "other"), "high": F.greatest("lane", "other")}
        )
        .withColumn("block", F.xxhash64("root", "low", "high"))
        .select(
            "block",
            "root",
            "low",
            "high",
            "lane",
            "digest",
            "copy_of",
            "copies",
            "text",
        )
        .repartition("block")
        .sortWithinPartitions("block", "root", "low", "high", "digest")
    )


def _find_shared_leaves(texts: DataFrame, forest: LSHForest) -> DataFrame:
    """Return a row per text and shared trie ``node`` at the shortest prefix, with the node's ``count`` of texts."""
    prefix_bytes = 2 * forest.shortest_prefix
    prefixes = (
        F.substring("signature", 2 * forest.depth * tree + 1, prefix_bytes)
        for tree in range(forest.trees)
    )
    nodes = F.array(
        *(F.xxhash64(F.lit(tree), prefix) for tree, prefix in enumerate(prefixes))
    )
    leaves = texts.select("digest", F.posexplode(nodes).alias("tree", "node"))
    shared_nodes = leaves.groupBy("node").count().filter(F.col("count") > 1)
    return checkpoint(
        lookup_join(leaves, shared_nodes, ["node"], "inner", weight="count")
    )


def _build_forest_edges(
    leaves: DataFrame, texts: DataFrame, forest: LSHForest
) -> DataFrame:
    """Build edges that connect every candidate pair found by the LSH forest."""
    leaves = leaves.withColumn("crowded", F.col("count") > forest.block_texts).drop(
        "count"
    )
    trie_edges = (
        leaves.filter(~F.col("crowded"))
        .join(texts.select("digest", "signature"), "digest")
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(
            partial(_traverse_tries, forest=forest), "digest binary, other binary"
        )
    )
    # Connect an oversized node's texts to a synthetic hub. Its id is longer than a digest, so the two cannot collide.
    hub_edges = leaves.filter("crowded").select(
        "digest",
        F.concat(F.lit(b"\xff" * 16), F.col("node").cast("string").cast("binary")),
    )
    return trie_edges.union(hub_edges)


def _traverse_tries(
    batches: Iterator[pa.RecordBatch], forest: LSHForest
) -> Iterator[pa.RecordBatch]:
    min_matches = forest.least_agreement
    for leaves in rebatch_by_key(batches, "node"):
        leaves = leaves.sort_by("digest")
        signatures = np.frombuffer(
            b"".join(leaves["signature"].to_pylist()), np.uint16
        ).reshape(len(leaves), -1)
        paths = signatures.reshape(len(leaves), forest.trees, -1)[
            np.arange(len(leaves)), leaves["tree"].to_numpy()
        ]
        paths = np.column_stack([leaves["node"].to_numpy(), paths])
        order = np.lexsort(paths.T[::-1])
        labels = np.arange(len(leaves))
        child_ids = np.arange(len(leaves))
        for depth in range(forest.depth, forest.shortest_prefix - 1, -1):
            branch_ids = np.concatenate(
                [[0], np.cumsum(np.diff(paths[order, : depth + 1], axis=0).any(axis=1))]
            )
            active = np.arange(len(leaves))
            for offset in count(1):
                if offset & (offset - 1) == 0:
                    is_unmerged = (np.diff(branch_ids) == 0) & (
                        np.diff(labels[order]) != 0
                    )
                    active = active[
                        np.isin(branch_ids[active], branch_ids[1:][is_unmerged])
                    ]
                active = active[active + offset < len(leaves)]
                active = active[branch_ids[active + offset] == branch_ids[active]]
                if not len(active):
                    break
                pending = active[
                    (child_ids[active] != child_ids[active + offset])
                    & (labels[order[active]] != labels[order[active + offset]])
                ]
                left = order[pending]
                right = order[pending + offset]
                is_candidate = (
                    np.count_nonzero(signatures[left] == signatures[right], axis=1)
                    >= min_matches
                )
                labels = _union_sets(labels, left[is_candidate], right[is_candidate])
            child_ids = branch_ids
        non_roots = np.flatnonzero(labels != np.arange(len(leaves)))
        yield pa.record_batch(
            {
                "digest": leaves["digest"].take(non_roots),
                "other": leaves["digest"].take(labels[non_roots]),
            }
        )


def _union_sets(labels: np.ndarray, nodes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Union the sets of each pair. On input and output, every label is the smallest element of its set."""
    while (is_disjoint := labels[nodes] != labels[other]).any():
        nodes = labels[nodes[is_disjoint]]
        other = labels[other[is_disjoint]]
        np.minimum.at(labels, np.maximum(nodes, other), np.minimum(nodes, other))
        while ((compressed := labels[labels]) != labels).any():
            labels = compressed
    return labels


def _iter_similarity_edges(
    batches: Iterator[pa.RecordBatch], forest: LSHForest
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of blocks with their edges as (left index, right index, Jaccard) arrays, each pair once."""
    for rows in rebatch_by_key(batches, "block"):
        shingle_chunks = [
            forest.shingles(rows["text"][chunk])
            for chunk in iter_chunk_slices(rows["text"])
        ]
        shingles, counts = (np.concatenate(column) for column in zip(*shingle_chunks))
        offsets, edges = np.concatenate([[0], np.cumsum(counts)]), []
        bucket, low, high = (rows[name].to_numpy() for name in ("lane", "low", "high"))
        keys = (rows["root"].dictionary_encode().indices.to_numpy(), low, high)
        for start, stop in pairwise(
            [
                *np.unique(np.concatenate([find_run_starts(key) for key in keys])),
                len(rows),
            ]
        ):
            is_left = bucket[start:stop] == low[start]
            sides = np.flatnonzero(is_left), np.flatnonzero(
                is_left if low[start] == high[start] else ~is_left
            )
            left, right, jaccard = _find_jaccard_matches(
                shingles[offsets[start] : offsets[stop]],
                counts[start:stop],
                *sides,
                forest.threshold,
            )
            pair_mask = left < right if low[start] == high[start] else slice(None)
            edges.append(
                (left[pair_mask] + start, right[pair_mask] + start, jaccard[pair_mask])
            )
        yield rows, *(np.concatenate(column) for column in zip(*edges))


def _find_jaccard_matches(
    shingles: np.ndarray,
    counts: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, ...]:
    """Find the (left, right) pairs that meet the threshold, using a matrix product over the shared shingles."""
    col_idx = pa.array(shingles).dictionary_encode().indices.to_numpy().astype(np.int64)
    cells = np.sort(col_idx * len(counts) + np.repeat(np.arange(len(counts)), counts))
    col_idx, row_idx = np.divmod(cells[find_run_starts(cells)], len(counts))
    sizes = np.bincount(row_idx, minlength=len(counts))
    is_shared = np.bincount(col_idx) > 1
    col_idx, row_idx = (np.cumsum(is_shared) - 1)[col_idx[is_shared[col_idx]]], row_idx[
        is_shared[col_idx]
    ]
    can_match = np.bincount(row_idx, minlength=len(counts)) >= threshold * sizes - 1e-9
    left = left[can_match[left]]
    right = right[can_match[right]]

    intersections = np.zeros((len(left), len(right)))
    chunk_width = max(_MATRIX_CELLS // len(counts), 1)
    for start, stop in pairwise(
        [*find_run_starts(col_idx // chunk_width), len(col_idx)]
        if intersections.size
        else ()
    ):
        incidence = np.zeros(
            (len(counts), col_idx[stop - 1] - col_idx[start] + 1), np.float32
        )
        incidence[row_idx[start:stop], col_idx[start:stop] - col_idx[start]] = 1
        intersections += incidence[left] @ incidence[right].T
    jaccard = intersections / (sizes[left, None] + sizes[right] - intersections)
    left_idx, right_idx = np.nonzero(jaccard >= threshold)
    return left[left_idx], right[right_idx], jaccard[left_idx, right_idx]


def _aggregate_edges(
    batches: Iterator[pa.RecordBatch], forest: LSHForest
) -> Iterator[pa.RecordBatch]:
    for rows, left, right, _ in _iter_similarity_edges(batches, forest):
        copies = rows["copies"].to_numpy()
        degrees = np.bincount(left, copies[right], len(rows)) + np.bincount(
            right, copies[left], len(rows)
        )
        matched = np.flatnonzero(degrees)
        roots = _union_sets(np.arange(len(rows)), left, right)
        digests = {
            "digest": rows["digest"].take(matched),
            "root": rows["digest"].take(roots[matched]),
        }
        yield pa.record_batch(digests | {"links": degrees[matched].astype(np.int64)})


def _emit_pairs(
    batches: Iterator[pa.RecordBatch], forest: LSHForest
) -> Iterator[pa.RecordBatch]:
    for rows, left, right, jaccard in _iter_similarity_edges(batches, forest):
        ids = rows["copy_of"].take(left), rows["copy_of"].take(right)
        yield pa.record_batch(
            {
                "left_id": pc.min_element_wise(*ids, skip_nulls=False),
                "right_id": pc.max_element_wise(*ids),
                "jaccard": jaccard,
            }
        )
