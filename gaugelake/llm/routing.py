"""Routing layer above the M-trees: assigns vectors to trees and prunes trees for each query.

Each of a bounded number of routing objects defines a ball covering the vectors nearest to it. The balls are
ordered by proximity, and that sequence is split into trees of equal size, so a dense ball spans many trees.
A ball's routing object and radius give an upper bound on the score of any vector in it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gaugelake.llm.batches import concat_ranges

# Bounds are relaxed by this fraction of the vector norm so that rounding never prunes a top-k result or a tie.
TOLERANCE = 1e-6


@dataclass(frozen=True)
class RoutingTable:
    """Per-ball routing object, covering radius, maximum vector norm, and ``first`` and ``last`` tree id."""

    objects: np.ndarray
    radii: np.ndarray
    longest: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @property
    def trees(self) -> int:
        return int(self.last.max(initial=0)) + 1

    def home_trees(self, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return one tree from each query's highest-scoring ball, spreading queries across its trees by id."""
        best_ball = _inner_products(queries, self.objects).argmax(axis=1)
        return self.first[best_ball] + ids % (
            self.last[best_ball] - self.first[best_ball] + 1
        )

    def can_reach(
        self,
        queries: np.ndarray,
        lower_bounds: np.ndarray,
        balls: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Return a query-by-ball mask of the balls that may hold a vector scoring at least the query's lower bound."""
        objects = self.objects[balls]
        max_norms = self.longest[balls]
        query_norms = lengths(queries)[:, None]
        upper_bounds = np.minimum(
            _inner_products(queries, objects) + query_norms * self.radii[balls],
            query_norms * max_norms,
        )
        return (
            upper_bounds + TOLERANCE * query_norms * (max_norms + lengths(objects))
            >= lower_bounds[:, None]
        )

    def needs_tree(
        self, queries: np.ndarray, lower_bounds: np.ndarray, tree_id: int
    ) -> np.ndarray:
        """Return a mask of the queries that must search the given tree."""
        return self.can_reach(
            queries, lower_bounds, (self.first <= tree_id) & (tree_id <= self.last)
        ).any(axis=1)

    def groves(
        self, queries: np.ndarray, lower_bounds: np.ndarray, grove_trees: int
    ) -> list[np.ndarray]:
        """Return the tree groups, of ``grove_trees`` consecutive trees each, that each query must search."""
        first_group = self.first // grove_trees
        group_counts = self.last // grove_trees - first_group + 1
        return [
            np.unique(concat_ranges(first_group[balls], group_counts[balls]))
            for balls in self.can_reach(queries, lower_bounds)
        ]


def select_routing_objects(sample: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` vectors by farthest-first traversal (Gonzalez, 1985) and order them by proximity."""
    sample, selected, min_sq_distances = (
        sample.astype(float),
        [],
        np.full(len(sample), np.inf),
    )
    sq_norms = lengths(sample) ** 2
    while len(selected) < count and min_sq_distances.max() > 0:
        selected.append(farthest := int(min_sq_distances.argmax()))
        min_sq_distances = np.minimum(
            min_sq_distances,
            sq_norms - 2 * (sample @ sample[farthest]) + sq_norms[farthest],
        )
        min_sq_distances[farthest] = 0
    return _order_by_proximity(sample[selected])


def find_nearest_balls(
    vectors: np.ndarray, objects: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest routing object and the distance to it."""
    sq_distances = (
        lengths(vectors)[:, None] ** 2
        - 2 * _inner_products(vectors, objects)
        + lengths(objects) ** 2
    )
    return sq_distances.argmin(axis=1), np.sqrt(np.maximum(sq_distances.min(axis=1), 0))


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=float))


def _inner_products(vectors: np.ndarray, objects: np.ndarray) -> np.ndarray:
    dim = min(vectors.shape[1], objects.shape[1])
    return vectors[:, :dim].astype(float) @ objects[:, :dim].T


def _order_by_proximity(objects: np.ndarray) -> np.ndarray:
    """Order objects by recursive bisection along the axis between two distant pivots."""
    if len(objects) <= 2:
        return objects
    pivot_a = objects[lengths(objects - objects[0]).argmax()]
    pivot_b = objects[lengths(objects - pivot_a).argmax()]
    halves = np.array_split(
        objects[np.argsort(objects @ (pivot_b - pivot_a), kind="stable")], 2
    )
    return np.vstack([_order_by_proximity(half) for half in halves])
