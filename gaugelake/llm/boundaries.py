"""A compressed set of text offsets with rank and select, based on Roaring bitmaps (Lemire et al., 2016).

Offsets are grouped by their high bits, and each group of 65,536 uses the smallest of three container types:
arrays suit line boundaries, bitmaps suit word boundaries, and runs suit character boundaries. To find the k-th
offset, a binary search over the cumulative cardinalities locates its container, which then selects it locally.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from gaugelake.llm.batches import find_run_starts

CONTAINER_SPAN = 1 << 16

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
# Lookup tables indexed by byte value: its popcount and the position of its k-th set bit.
_ONES = _BYTE_TO_BITS.sum(axis=1, dtype=np.int64)
_ONE_AT = np.argsort(1 - _BYTE_TO_BITS, axis=1, kind="stable")


@dataclass(frozen=True)
class ArrayContainer:
    """Container that stores its members as a sorted array."""

    members: np.ndarray

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.members, offsets)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.members[ranks]


@dataclass(frozen=True)
class BitmapContainer:
    """Container that stores one bit per offset."""

    bits: np.ndarray

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        byte_indices, bit_indices = np.divmod(offsets, 8)
        return (
            _prefix_sums(_ONES[self.bits])[byte_indices]
            + _ONES[self.bits[byte_indices] & ((1 << bit_indices) - 1)]
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        byte_indices, local_ranks = _locate_ranks(_prefix_sums(_ONES[self.bits]), ranks)
        return 8 * byte_indices + _ONE_AT[self.bits[byte_indices], local_ranks]


@dataclass(frozen=True)
class RunContainer:
    """Run-length encoded container that stores the first and last member of each run of consecutive offsets."""

    firsts: np.ndarray
    lasts: np.ndarray

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        run_indices = np.searchsorted(self.lasts, offsets)
        return self._before()[run_indices] + np.maximum(
            offsets - np.append(self.firsts, CONTAINER_SPAN)[run_indices], 0
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run_indices, local_ranks = _locate_ranks(self._before(), ranks)
        return self.firsts[run_indices] + local_ranks

    def _before(self) -> np.ndarray:
        return _prefix_sums(self.lasts.astype(np.int64) - self.firsts + 1)


Container = ArrayContainer | BitmapContainer | RunContainer


@dataclass(frozen=True)
class BoundarySet:
    """Set of offsets in which container ``i`` starts at ``keys[i] * CONTAINER_SPAN``, preceded by ``before[i]`` members."""

    keys: np.ndarray
    containers: list[Container]
    before: np.ndarray

    @classmethod
    def of(cls, is_member: np.ndarray) -> BoundarySet:
        """Build the set of offsets where ``is_member`` is true. Empty spans get no container."""
        spans = [
            is_member[start : start + CONTAINER_SPAN]
            for start in range(0, len(is_member), CONTAINER_SPAN)
        ]
        counts = np.array([np.count_nonzero(span) for span in spans], np.int64)
        keys = np.flatnonzero(counts)
        return cls(
            keys,
            [_build_smallest_container(spans[key], counts[key]) for key in keys],
            _prefix_sums(counts[keys]),
        )

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of members less than each offset."""
        keys, low_bits = np.divmod(offsets, CONTAINER_SPAN)
        container_indices = np.searchsorted(self.keys, keys)
        ranks = self.before[container_indices]
        for container_index, query_indices in _group_by_container(
            container_indices, np.append(self.keys, -1)[container_indices] == keys
        ):
            ranks[query_indices] += self.containers[container_index].rank(
                low_bits[query_indices]
            )
        return ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each zero-based rank."""
        container_indices, local_ranks = _locate_ranks(self.before, ranks)
        offsets = self.keys[container_indices] * CONTAINER_SPAN
        for container_index, query_indices in _group_by_container(
            container_indices, np.ones(len(container_indices), bool)
        ):
            offsets[query_indices] += self.containers[container_index].select(
                local_ranks[query_indices]
            )
        return offsets


def _build_smallest_container(is_member: np.ndarray, cardinality: int) -> Container:
    is_edge = np.diff(is_member, prepend=False, append=False)
    array_bytes = 2 * cardinality
    run_bytes = 2 * np.count_nonzero(is_edge)
    bitmap_bytes = CONTAINER_SPAN // 8
    if run_bytes < min(array_bytes, bitmap_bytes):
        edges = np.flatnonzero(is_edge)
        return RunContainer(
            edges[::2].astype(np.uint16), (edges[1::2] - 1).astype(np.uint16)
        )
    if array_bytes <= bitmap_bytes:
        return ArrayContainer(np.flatnonzero(is_member).astype(np.uint16))
    bits = np.packbits(is_member, bitorder="little")
    return BitmapContainer(np.pad(bits, (0, bitmap_bytes - len(bits))))


def _prefix_sums(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


def _locate_ranks(
    prefix_counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each rank's block index and its rank within that block, given the member count before each block."""
    block_indices = np.searchsorted(prefix_counts, ranks, "right") - 1
    return block_indices, ranks - prefix_counts[block_indices]


def _group_by_container(
    container_indices: np.ndarray, wanted: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group the queries selected by the ``wanted`` mask into (container index, query indices) pairs."""
    query_indices = np.flatnonzero(wanted)[
        np.argsort(container_indices[wanted], kind="stable")
    ]
    group_starts = find_run_starts(container_indices[query_indices])
    return zip(
        container_indices[query_indices[group_starts]],
        np.split(query_indices, group_starts[1:]),
    )
