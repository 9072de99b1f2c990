"""Exact top-k maximum inner product search using M-trees (Ciaccia, Patella and Zezula, 1997).

An extra coordinate maps all vectors of a tree onto a sphere, where a higher inner product with a query
means a smaller Euclidean distance. Routing objects partition the vectors by proximity into trees of bounded
size, and each tree is stored as a set of pages. A page entry holds an object, the covering radius of its
subtree, and its distance to the parent routing object.

Batches of queries traverse a tree best-first. Stored parent distances prune entries by the triangle
inequality before any distance to them is computed, and covering radii prune pages. Each query first searches
its most promising (home) tree, whose k-th score is a lower bound for the result. It is then sent only to the
tree groups (the ``grove`` column) that can reach that bound, and the per-group results are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.llm.frames import expose_package_to_workers, integers
from gaugelake.llm.routing import (
    TOLERANCE,
    RoutingTable,
    lengths,
    find_nearest_balls,
    select_routing_objects,
)
from gaugelake.operators.skew import lookup_join
from gaugelake.runtime import measure, stored

_PAGES_SCHEMA = (
    "tree int, page int, leaf boolean, sphere double, component_bytes int, "
    "targets array<bigint>, objects binary, radii array<double>, parent_distances array<double>"
)
_RESULTS_SCHEMA = "query_id bigint, id bigint, score bigint"
_PLACEMENT_FIELDS = ("ball", "distance", "length")
# Several small balls bound a tree more tightly than one large one.
_BALLS_PER_TREE = 16
_NO_SCORE = np.iinfo(np.int64).min + 1
# Number of queries that traverse a tree together. Bounds the size of the page priority queue.
_QUERY_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Page:
    """An M-tree node. ``targets`` holds vector ids in a leaf and child page numbers in an internal node."""

    leaf: bool
    targets: np.ndarray
    objects: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


@dataclass(frozen=True)
class MTree:
    """An M-tree: its pages, root last, and the squared radius of the sphere its vectors are mapped onto."""

    pages: list[Page]
    sphere: float

    @classmethod
    def load(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = 64, fanout: int = 16
    ) -> MTree:
        """Bulk-load by median splits between two distant pivots, which stay balanced even with duplicate vectors."""
        sq_norms = np.einsum("ij,ij->i", vectors, vectors, dtype=float)
        augmented = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
        pages = []

        def distances_to(indices: np.ndarray, point: np.ndarray) -> np.ndarray:
            return np.linalg.norm(augmented[indices] - point, axis=1)

        def split_at_median(indices: np.ndarray) -> list[np.ndarray]:
            pivot_distances = distances_to(
                indices,
                augmented[
                    indices[distances_to(indices, augmented[indices[0]]).argmax()]
                ],
            )
            return np.array_split(
                indices[
                    np.argsort(
                        pivot_distances
                        - distances_to(
                            indices, augmented[indices[pivot_distances.argmax()]]
                        )
                    )
                ],
                2,
            )

        def build_subtree(indices: np.ndarray, parent: int) -> int:
            if len(indices) <= leaf_size:
                objects, targets, radii = indices, ids[indices], np.zeros(len(indices))
            else:
                parts = [indices]
                while len(parts) < fanout and len(parts[0]) > leaf_size:
                    parts = [half for part in parts for half in split_at_median(part)]
                objects = np.array(
                    [
                        part[distances_to(part, augmented[part].mean(axis=0)).argmin()]
                        for part in parts
                    ]
                )
                radii = np.array(
                    [
                        distances_to(part, augmented[centre]).max()
                        for part, centre in zip(parts, objects)
                    ]
                )
                targets = np.array(
                    [
                        build_subtree(part, centre)
                        for part, centre in zip(parts, objects)
                    ]
                )
            pages.append(
                Page(
                    len(indices) <= leaf_size,
                    targets,
                    vectors[objects],
                    radii,
                    distances_to(objects, augmented[parent]),
                )
            )
            return len(pages) - 1

        build_subtree(np.arange(len(ids)), 0)
        return cls(pages, float(sq_norms.max()))

    @property
    def width(self) -> int:
        return self.pages[0].objects.shape[1]

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None,
        prior_results: Sequence[np.ndarray] = (),
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top-k scores and ids, and the number of inner products computed.

        ``prior_results`` holds scores and ids from other trees, which seed the top-k and allow earlier pruning.
        """
        sq_norm_sums = (
            np.einsum("ij,ij->i", queries, queries, dtype=float) + self.sphere
        )
        slack = TOLERANCE * np.sqrt(sq_norm_sums) + TOLERANCE
        float_queries = queries.astype(float)
        floats_are_exact = sq_norm_sums.max() < 2.0**52
        shape = len(queries), k
        scores, ids = (
            map(np.copy, prior_results)
            if prior_results
            else (np.full(shape, _NO_SCORE), np.zeros(shape, np.int64))
        )
        search_radii = np.full(len(queries), np.inf)
        num_products = 0
        tiebreaker = count()

        def update_search_radii(rows: np.ndarray) -> None:
            full_rows = rows[scores[rows, -1] > _NO_SCORE]
            search_radii[full_rows] = (
                np.sqrt(
                    np.maximum(sq_norm_sums[full_rows] - 2.0 * scores[full_rows, -1], 0)
                )
                + slack[full_rows]
            )

        update_search_radii(np.arange(len(queries)))
        # Each query first descends greedily to a leaf to get an initial bound, then visits pages nearest first.
        queue = [
            (
                False,
                0.0,
                next(tiebreaker),
                len(self.pages) - 1,
                np.arange(len(queries)),
                np.zeros(len(queries)),
                None,
            )
        ]
        while queue:
            is_deferred, _, _, page_id, active, bounds, parent_distances = (
                heapq.heappop(queue)
            )
            page = self.pages[page_id]
            is_candidate = np.repeat(
                (bounds <= search_radii[active])[:, None], len(page.targets), axis=1
            )
            if parent_distances is not None:
                is_candidate &= (
                    np.abs(parent_distances[:, None] - page.parent_distances)
                    - page.radii
                    <= search_radii[active, None]
                )
            active = active[is_candidate.any(axis=1)]
            entries = np.flatnonzero(is_candidate.any(axis=0))
            if not len(active):
                continue
            objects = page.objects[entries]
            targets = page.targets[entries]
            products = float_queries[active] @ objects.T.astype(float)
            num_products += products.size

            if page.leaf:
                is_excluded = (
                    np.zeros(products.shape, bool)
                    if excluded_ids is None
                    else excluded_ids[active, None] == targets
                )
                products = (
                    products.astype(np.int64)
                    if floats_are_exact
                    else _exact_inner_products(queries[active], objects, ~is_excluded)
                )
                products[is_excluded] = _NO_SCORE
                can_improve = (products >= scores[active, -1:]).any(axis=1)
                active = active[can_improve]
                products = products[can_improve]
                merged = np.hstack([scores[active], products]), np.hstack(
                    [ids[active], np.broadcast_to(targets, products.shape)]
                )
                top_indices = np.lexsort((merged[1], -merged[0]))[:, :k]
                scores[active], ids[active] = (
                    np.take_along_axis(values, top_indices, axis=1) for values in merged
                )
                update_search_radii(active)
                continue
            distances = np.sqrt(
                np.maximum(sq_norm_sums[active, None] - 2.0 * products, 0)
            )
            nearest = distances.argmin(axis=1)
            bounds = distances - page.radii[entries]
            for i, child in enumerate(targets):
                in_range = bounds[:, i] <= search_radii[active]
                on_greedy_path = (nearest == i) & (not is_deferred)
                for defer, mask in (
                    (False, in_range & on_greedy_path),
                    (True, in_range & ~on_greedy_path),
                ):
                    if mask.any():
                        entry = (
                            defer,
                            bounds[mask, i].min(),
                            next(tiebreaker),
                            child,
                            active[mask],
                            bounds[mask, i],
                            distances[mask, i],
                        )
                        heapq.heappush(queue, entry)
        return scores, ids, num_products


@dataclass(frozen=True)
class VectorIndex:
    """A DataFrame of the ``pages`` of all trees, and their routing table, which is None for an empty index."""

    pages: DataFrame
    routing: RoutingTable | None


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component x to floor(scale * x). Null if any is null or non-finite; raises on 64-bit overflow."""
    overflow = F.raise_error("a component of a vector is too large for an integer")
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    quantized = F.transform(
        scaled, lambda x: F.when(F.abs(x) < 2.0**63, F.floor(x)).otherwise(overflow)
    )
    return F.when(F.forall(vector, lambda x: F.abs(x) < float("inf")), quantized)


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tree_rows: int = 8192,
    max_routers: int = 1024,
    sample_rows: int = 16_384,
) -> VectorIndex:
    """Build M-trees over integer vectors, with about ``tree_rows`` vectors per tree.

    At most ``max_routers`` routing objects are selected from a sample of ``sample_rows`` vectors. This
    affects pruning efficiency but never search results. Rows with a null id, a null vector or a null
    component are ignored. Shorter vectors are treated as zero-padded.
    """
    spark = vectors.sparkSession
    valid_df = _filter_valid_vectors(vectors, id_col, vector_col)
    expose_package_to_workers(spark)
    num_rows = vectors.count()
    sampled_df = valid_df.filter(
        F.pmod(F.xxhash64("id"), max(num_rows, 1)) < sample_rows
    )
    sample = sampled_df.limit(sample_rows).toArrow() or valid_df.limit(1).toArrow()
    if not sample:
        return VectorIndex(spark.createDataFrame([], _PAGES_SCHEMA), None)
    num_routers = min(_BALLS_PER_TREE * num_rows // tree_rows + 1, max_routers)
    objects = select_routing_objects(
        _to_matrix(sample.sort_by("id")["vector"].combine_chunks()), num_routers
    )
    objects_bc = spark.sparkContext.broadcast(objects)

    def assign_balls(matrix: np.ndarray, _: np.ndarray) -> pa.Array:
        return pa.StructArray.from_arrays(
            [*find_nearest_balls(matrix, objects_bc.value), lengths(matrix)],
            _PLACEMENT_FIELDS,
        )

    assigned_df = stored(
        valid_df.withColumn(
            "place",
            _apply_vector_udf(
                assign_balls, "ball bigint, distance double, length double", "id"
            ),
        )
    )
    agg_exprs = F.count("*"), F.max("place.distance"), F.max("place.length")
    ball_stats = (
        assigned_df.groupBy(F.col("place.ball").alias("ball"))
        .agg(*agg_exprs)
        .toArrow()
        .sort_by("ball")
    )
    balls, sizes, radii, max_norms = (
        column.to_numpy() for column in ball_stats.columns
    )
    ends = np.cumsum(sizes)
    routing = RoutingTable(
        objects[balls],
        radii,
        max_norms,
        (ends - sizes) // tree_rows,
        (ends - 1) // tree_rows,
    )

    def lookup_by_ball(values: np.ndarray) -> Column:
        return F.get(
            integers(map(int, np.bincount(balls, values))),
            F.col("place.ball").cast("int"),
        )

    tree_id = F.floor(
        (
            lookup_by_ball(ends - sizes)
            + F.pmod(F.xxhash64("id", "id"), lookup_by_ball(sizes))
        )
        / tree_rows
    ).cast("int")
    grouped_by_tree = assigned_df.select("id", "vector", tree_id.alias("tree")).groupBy(
        "tree"
    )
    return VectorIndex(
        stored(grouped_by_tree.applyInArrow(_build_tree_pages, _PAGES_SCHEMA)), routing
    )


def top_k(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own: bool = True,
    block_queries: int = 32_768,
    grove_trees: int = 16,
) -> DataFrame:
    """Return up to ``k`` matches per query by inner product, as ``query_id``, ``rank``, ``id_col`` and ``score``.

    Ties are broken by ascending id. With ``skip_own``, indexed rows with the query's id are excluded.
    Queries are filtered and padded as in ``build_index``. Duplicate indexed rows are ranked separately,
    duplicate queries are deduplicated, and different queries with the same id share one ranking.
    Scores are exact for vectors of any length, and only a score that overflows 64 bits raises an error.

    Each task holds about ``block_queries`` queries and at most ``grove_trees`` trees, fewer if cores would
    otherwise be idle. A tree group is shuffled once per block of queries that need it, and skipped if none do.
    """
    spark = index.pages.sparkSession
    candidates_df = spark.createDataFrame([], _RESULTS_SCHEMA)
    if index.routing:
        routing_bc = spark.sparkContext.broadcast(index.routing)
        trees_per_group = max(
            min(
                grove_trees,
                index.routing.trees // spark.sparkContext.defaultParallelism,
            ),
            1,
        )

        def find_tree_groups(matrix: np.ndarray, lower_bounds: np.ndarray) -> pa.Array:
            return pa.array(
                routing_bc.value.groves(matrix, lower_bounds, trees_per_group),
                pa.list_(pa.int64()),
            )

        def search_group(pages: pa.Table, query_block: pa.Table) -> pa.Table:
            thresholds = np.maximum(query_block["floor"].to_numpy() - 1, _NO_SCORE)
            scores, ids = _search_tree_group(
                pages, query_block, thresholds, routing_bc.value, k, skip_own
            )
            is_match = scores > thresholds[:, None]
            query_ids = query_block["id"].to_numpy()[np.nonzero(is_match)[0]]
            return pa.table(
                {"query_id": query_ids, "id": ids[is_match], "score": scores[is_match]}
            )

        bounds_df = compute_score_lower_bounds(
            index,
            _filter_valid_vectors(queries, id_col, vector_col),
            k,
            skip_own,
            block_queries,
        )
        routed_df = bounds_df.withColumn(
            "grove",
            F.explode(_apply_vector_udf(find_tree_groups, "array<bigint>", "floor")),
        )
        candidates_df = _cogroup_pages_and_queries(
            index,
            trees_per_group,
            routed_df,
            block_queries,
            search_group,
            _RESULTS_SCHEMA,
        )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_col), "score"
    ).filter(F.col("rank") <= k)


def compute_score_lower_bounds(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    skip_own: bool = True,
    block_queries: int = 32_768,
) -> DataFrame:
    """Deduplicate the queries and add ``floor``, the k-th score in the home tree and a lower bound on the final one."""
    expose_package_to_workers(queries.sparkSession)
    routing_bc = queries.sparkSession.sparkContext.broadcast(index.routing)

    def search_home_tree(pages: pa.Table, query_block: pa.Table) -> pa.Table:
        scores, _ = _search_tree_group(
            pages,
            query_block,
            np.full(len(query_block), _NO_SCORE),
            routing_bc.value,
            k,
            skip_own,
        )
        return query_block.select(["id", "vector"]).append_column(
            "floor", pa.array(scores[:, -1])
        )

    home_tree = _apply_vector_udf(
        lambda matrix, ids: pa.array(routing_bc.value.home_trees(matrix, ids)),
        "bigint",
        "id",
    )
    routed_df = stored(queries.distinct().withColumn("grove", home_tree))
    return stored(
        _cogroup_pages_and_queries(
            index,
            1,
            routed_df,
            block_queries,
            search_home_tree,
            "id bigint, vector array<bigint>, floor bigint",
        )
    )


def _cogroup_pages_and_queries(
    index: VectorIndex,
    trees_per_group: int,
    routed_df: DataFrame,
    block_queries: int,
    search_fn: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each tree group's pages with each block of queries routed to it, and apply ``search_fn``."""
    query_counts_df = routed_df.groupBy("grove").count()
    block_counts = measure(
        query_counts_df.withColumn("blocks", F.ceil(F.col("count") / block_queries))
    )
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block")
    queries_df = lookup_join(
        routed_df, block_counts, ["grove"], "inner", weight="count"
    ).select(*routed_df.columns, block)
    pages_df = index.pages.withColumn("grove", F.floor(F.col("tree") / trees_per_group))
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    replicated_df = (
        lookup_join(pages_df, block_counts, ["grove"], "inner")
        .withColumn("block", all_blocks)
        .drop("count", "blocks")
    )
    return (
        replicated_df.groupBy("grove", "block")
        .cogroup(queries_df.groupBy("grove", "block"))
        .applyInArrow(search_fn, schema)
    )


def _search_tree_group(
    pages: pa.Table,
    query_block: pa.Table,
    thresholds: np.ndarray,
    routing: RoutingTable,
    k: int,
    skip_own: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top-k scores and ids in a tree group. Unfilled ranks keep the query's threshold score."""
    query_ids = query_block["id"].to_numpy()
    vectors = query_block["vector"].combine_chunks()
    scores = np.repeat(thresholds[:, None], k, axis=1)
    ids = np.zeros((len(query_ids), k), np.int64)
    for tree_id in pages["tree"].unique().to_pylist():
        tree = _read_tree(pages.filter(pc.equal(pages["tree"], tree_id)))
        for batch in _iter_query_slices(len(query_ids)):
            matrix = _to_matrix(vectors[batch], tree.width)
            needs_search = routing.needs_tree(matrix, scores[batch, -1], tree_id)
            if len(rows := batch.start + np.flatnonzero(needs_search)):
                prior_results = scores[rows], ids[rows]
                scores[rows], ids[rows], _ = tree.search(
                    matrix[needs_search],
                    k,
                    query_ids[rows] if skip_own else None,
                    prior_results,
                )
    return scores, ids


def _exact_inner_products(
    queries: np.ndarray, objects: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Compute inner products in int64. Intermediate wraparound is harmless as long as the final sum fits."""
    for row, column in zip(
        *np.nonzero(wanted & (np.outer(lengths(queries), lengths(objects)) >= 2.0**62))
    ):
        if (
            abs(queries[row].astype(object) @ objects[column].astype(object))
            >= -_NO_SCORE
        ):
            raise OverflowError("an inner product is too large for 64 bits")
    return queries @ objects.T.astype(np.int64)


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    id = F.col(id_col).cast("long")
    vector = F.col(vector_col).cast("array<bigint>")
    df = vectors.select(id.alias("id"), vector.alias("vector"))
    return df.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _apply_vector_udf(
    func: Callable[[np.ndarray, np.ndarray], pa.Array], return_type: str, arg_col: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of ``vector``, as a matrix, and the numeric column ``arg_col``."""

    def apply(vectors: pa.Array, arg_values: pa.Array) -> pa.Array:
        batches = _iter_query_slices(len(vectors))
        return pa.concat_arrays(
            [
                func(_to_matrix(vectors[batch]), arg_values[batch].to_numpy())
                for batch in batches
            ]
        )

    return F.arrow_udf(apply, return_type)("vector", arg_col)


def _iter_query_slices(rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, rows, _QUERY_BATCH_SIZE)
    )


def _to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert vectors to a matrix with one row each, zero-padded or truncated to ``width``."""
    dims = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dims.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < dims[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _build_tree_pages(rows: pa.Table) -> pa.Table:
    matrix = _to_matrix(rows["vector"].combine_chunks())
    tree = MTree.load(rows["id"].to_numpy(), matrix)
    min_dtype = np.min_scalar_type(min(matrix.min(), -matrix.max() - 1, -1))
    tree_metadata = {
        "tree": rows["tree"][0].as_py(),
        "sphere": tree.sphere,
        "component_bytes": min_dtype.itemsize,
    }
    pages = [
        vars(page)
        | tree_metadata
        | {"page": page_id, "objects": page.objects.astype(min_dtype).tobytes()}
        for page_id, page in enumerate(tree.pages)
    ]
    fields = dict.fromkeys(("tree", "page", "component_bytes"), pa.int32())
    fields |= {
        "leaf": pa.bool_(),
        "sphere": pa.float64(),
        "objects": pa.binary(),
        "targets": pa.list_(pa.int64()),
    }
    fields |= dict.fromkeys(("radii", "parent_distances"), pa.list_(pa.float64()))
    return pa.Table.from_pylist(pages, pa.schema(fields))


def _read_tree(rows: pa.Table) -> MTree:
    pages = []
    for row in rows.sort_by("page").to_pylist():
        objects = np.frombuffer(row["objects"], f"i{row['component_bytes']}").reshape(
            len(row["targets"]), -1
        )
        pages.append(
            Page(
                row["leaf"],
                np.array(row["targets"]),
                objects,
                np.array(row["radii"]),
                np.array(row["parent_distances"]),
            )
        )
    return MTree(pages, rows["sphere"][0].as_py())
