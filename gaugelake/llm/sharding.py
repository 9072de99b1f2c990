"""Partition a corpus into shards that minimize the maximum shard size, using only DataFrame functions.

Documents with identical text form a group that is never split. Groups are put in a seeded order, and
each shard takes a contiguous range of them. A binary search finds the minimum capacity at which greedy
packing fits all groups into the available shards.

The groups' running totals stay in Spark, and the driver holds only a bounded number of them. It packs once
pessimistically, using only known boundaries, and once optimistically, then fetches more totals wherever the
two packings differ. When both need the same capacity, that capacity is exact. If the driver reaches its limit
first, each remaining candidate capacity is tested separately, discarding totals that its packing has passed.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.llm.frames import PassthroughFrame, digest, integers
from gaugelake.runtime import checkpoint

# Running totals are computed per bucket of groups. Each group's rows are salted into lanes for row numbering.
_BUCKETS, _LANES = 8192, 1024
_BALANCING_PASSES = 32


class Boundary(NamedTuple):
    """A split point between two groups, given by the cumulative group count, size and row count before it."""

    groups: int
    size: int
    rows: int


def assign_shards(
    docs: DataFrame,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_overhead: int = 16,
    seed: int = 0,
    max_boundaries: int = 1_000_000,
    order_col: str | None = None,
    size_col: str | None = None,
) -> DataFrame:
    """Add each row's ``size``, ``shard`` and ``slot`` within the shard. Shards and slots are 0-based and contiguous.

    A row's size is the UTF-8 byte length of its text plus ``row_overhead``. Null texts have zero bytes and
    form one group. A group larger than the capacity gets its own shard while the others stay balanced, and
    shards are empty only if there are too few groups. Duplicate rows get consecutive slots, and null ids
    sort first among ties. Texts are never split. The driver holds about ``max_boundaries`` running totals,
    which limits memory use without affecting the result.

    If ``order_col`` (a number from 0 to 1) is set, rows are ordered and grouped by its value instead, with
    null treated as 0. If ``size_col`` is set, sizes are read from it and clamped to a minimum of 1.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    text = F.col(text_col).cast("string")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + row_overhead
    group_key = digest(text)
    bucket = F.pmod(F.xxhash64(F.lit(seed), "group"), _BUCKETS)
    if size_col:
        size = F.greatest(F.col(size_col).cast("long"), F.lit(1))
    if order_col:
        group_key = F.least(
            F.greatest(F.col(order_col).cast("double"), F.lit(0.0)), F.lit(1.0)
        )
        bucket = F.floor(F.col("group") * (_BUCKETS - 1))
    passthrough = PassthroughFrame(
        docs,
        id=F.col(id_col),
        lane=F.pmod(F.xxhash64(F.col(id_col)), _LANES),
        group=group_key,
        size=size,
    )
    totals_df, end = _compute_running_totals(passthrough.frame, bucket)

    def fetch_boundaries(group_offsets: Iterable[int]) -> list[Boundary]:
        offsets_df = docs.sparkSession.range(1, numPartitions=1).select(
            F.explode(integers(group_offsets)).alias("groups")
        )
        matched_df = totals_df.filter("opens").join(
            F.broadcast(offsets_df), "groups", "semi"
        )
        return [
            Boundary(*row)
            for row in matched_df.select(
                "groups", "size_before", "rows_before"
            ).collect()
        ]

    starts = find_minimax_cuts(end, shards, fetch_boundaries, max_boundaries)
    shard = _floor_index([start.groups for start in starts], F.col("groups"))
    first_slot = F.col("rows_before") - F.get(
        integers(start.rows for start in starts), F.col("shard")
    )
    assignments_df = totals_df.withColumn("shard", shard).select(
        "group", "lane", "shard", first_slot.alias("first_slot")
    )
    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("group", "lane").orderBy("id"))
        - 1
    )
    sharded_df = passthrough.frame.join(assignments_df.hint("merge"), ["group", "lane"])
    return passthrough.restore(
        sharded_df, size=F.col("size"), shard=F.col("shard"), slot=slot
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet to a new path, partitioned by shard and sorted by slot."""
    sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def find_minimax_cuts(
    end: Boundary,
    shards: int,
    fetch_boundaries: Callable[[list[int]], list[Boundary]],
    max_boundaries: int,
    probes: int = 8192,
) -> list[Boundary]:
    """Return each shard's start. ``fetch_boundaries`` maps group offsets to boundaries, about ``probes`` per call."""
    index = _BoundaryIndex([Boundary(0, 0, 0), end], shards)
    if not end.groups:
        return index.known[:1]
    gaps = index.open_gaps(0, end.size)
    while gaps:
        total_gap_size = sum(right.size - left.size for left, right in gaps) or 1
        to_fetch = set()
        for left, right in gaps:
            num_groups = right.groups - left.groups
            num_splits = min(
                num_groups,
                2
                + max(probes, 8 * shards) * (right.size - left.size) // total_gap_size,
            )
            to_fetch.update(
                left.groups + num_groups * i // num_splits for i in range(1, num_splits)
            )
        if len(index.known) > 2 and len(index.known) + len(to_fetch) > max_boundaries:
            return _search_min_capacity(
                index, fetch_boundaries, max(max_boundaries // 4, probes, 2)
            ).cuts()
        index = _BoundaryIndex(index.known + fetch_boundaries(sorted(to_fetch)), shards)
        gaps = index.doubtful_gaps()
    return index.cuts()


def _search_min_capacity(
    coarse_index: _BoundaryIndex,
    fetch_boundaries: Callable[[list[int]], list[Boundary]],
    batch_size: int,
) -> _BoundaryIndex:
    """Finish the binary search one capacity at a time and return an index holding the minimum capacity's cuts."""
    (low, high), best_index = (
        coarse_index.smallest_capacity(optimistic) for optimistic in (True, False)
    ), coarse_index
    while low < high:
        if feasible_index := _refine_for_capacity(
            coarse_index, mid := (low + high) // 2, fetch_boundaries, batch_size
        ):
            high, best_index = mid, feasible_index
        else:
            low = mid + 1
    return best_index


def _refine_for_capacity(
    coarse_index: _BoundaryIndex,
    capacity: int,
    fetch_boundaries: Callable[[list[int]], list[Boundary]],
    batch_size: int,
) -> _BoundaryIndex | None:
    """Return an index proving ``capacity`` feasible, or None. Fetches ``batch_size`` boundaries at a time, earliest first."""
    index = coarse_index
    total_size = coarse_index.sizes[-1]
    while (pessimistic_ends := index.walk(capacity, hopeful=False))[-1] < total_size:
        optimistic_ends = index.walk(capacity, hopeful=True)
        if optimistic_ends[-1] < total_size:
            return None
        retained = set(coarse_index.known)
        to_fetch = set()
        scanned_until = 0
        for earliest, latest in zip(pessimistic_ends, optimistic_ends):
            first = max(bisect_right(index.sizes, earliest) - 1, scanned_until)
            last = bisect_right(index.sizes, latest)
            retained.update(index.known[first : last + 1])
            for left, right in pairwise(
                index.known[first : last + 1] if earliest < latest else ()
            ):
                num_groups = right.groups - left.groups
                num_splits = min(num_groups, batch_size - len(to_fetch))
                to_fetch.update(
                    left.groups + num_groups * i // num_splits
                    for i in range(1, num_splits)
                )
            scanned_until = max(scanned_until, last)
        index = _BoundaryIndex(
            [*retained, *fetch_boundaries(sorted(to_fetch))], index.shards
        )
    return index


class _BoundaryIndex:
    """A sparse, sorted index of group boundaries. A gap between two entries is open if it spans multiple groups."""

    def __init__(self, known: list[Boundary], shards: int) -> None:
        self.known, self.shards = sorted(known), shards
        self.sizes = [boundary.size for boundary in self.known]

    def walk(self, capacity: int, hopeful: bool) -> list[int]:
        """Pack shards greedily and return their end offsets. With ``hopeful``, open gaps can be split anywhere."""
        ends, position = [], 0
        while len(ends) < self.shards and position < self.sizes[-1]:
            start_idx, limit_idx = (
                bisect_right(self.sizes, size) - 1
                for size in (position, position + capacity)
            )
            if self.sizes[start_idx + 1] - self.sizes[start_idx] > capacity and (
                hopeful or not self._is_open(start_idx)
            ):
                min_end = self.sizes[start_idx + 1]
            else:
                min_end = position
            position = max(
                min_end,
                (
                    position + capacity
                    if hopeful and self._is_open(limit_idx)
                    else self.sizes[limit_idx]
                ),
            )
            ends.append(position)
        return ends + [position] * (self.shards - len(ends))

    def smallest_capacity(self, hopeful: bool) -> int:
        total_size = self.sizes[-1]
        return bisect_left(
            range(total_size + 1),
            True,
            key=lambda capacity: self.walk(capacity, hopeful)[-1] >= total_size,
        )

    def open_gaps(self, low: int, high: int) -> list[tuple[Boundary, Boundary]]:
        overlapping = range(
            max(bisect_right(self.sizes, low) - 1, 0), bisect_right(self.sizes, high)
        )
        return [
            (self.known[i], self.known[i + 1]) for i in overlapping if self._is_open(i)
        ]

    def doubtful_gaps(self) -> list[tuple[Boundary, Boundary]]:
        """Return the open gaps that may contain an optimal cut, or an empty list once the capacity is exact."""
        low = self.smallest_capacity(hopeful=True)
        high = self.smallest_capacity(hopeful=False)
        if low == high:
            return []
        gaps, scanned_until = set(), 0
        for earliest, latest in zip(
            self.walk(low, hopeful=False), self.walk(high, hopeful=True)
        ):
            gaps.update(self.open_gaps(max(earliest, scanned_until), latest))
            scanned_until = latest
        return sorted(gaps)

    def cuts(self) -> list[Boundary]:
        """Cut greedily, split the largest shards to fill unused ones, then rebalance without raising the maximum."""
        ends = self.walk(self.smallest_capacity(hopeful=False), hopeful=False)
        cuts = sorted(
            {
                0,
                len(self.known) - 1,
                *(bisect_right(self.sizes, end) - 1 for end in ends),
            }
        )
        while len(cuts) <= self.shards and (
            splittable := [
                (start, end) for start, end in pairwise(cuts) if end - start > 1
            ]
        ):
            start, end = max(
                splittable,
                key=lambda shard: self.sizes[shard[1]] - self.sizes[shard[0]],
            )
            cuts.insert(cuts.index(end), self._middle(start, end))
        for _ in range(_BALANCING_PASSES):
            for i in reversed(range(1, len(cuts) - 1)):
                cuts[i] = self._middle(cuts[i - 1], cuts[i + 1])
        return [self.known[cut] for cut in cuts[:-1]]

    def _is_open(self, i: int) -> bool:
        return (
            i + 1 < len(self.known)
            and self.known[i + 1].groups - self.known[i].groups > 1
        )

    def _middle(self, start: int, end: int) -> int:
        twice_midpoint = self.sizes[start] + self.sizes[end]
        upper_idx = bisect_left(
            self.sizes, (twice_midpoint + 1) // 2, start + 1, end - 1
        )
        return min(
            (max(upper_idx - 1, start + 1), upper_idx),
            key=lambda i: abs(2 * self.sizes[i] - twice_midpoint),
        )


def _compute_running_totals(
    df: DataFrame, bucket: Column
) -> tuple[DataFrame, Boundary]:
    """Return the exclusive running totals for each (group, lane) pair, and the boundary after the last group."""
    bucket_window = Window.partitionBy("bucket").orderBy("group", "lane")
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lanes_df = checkpoint(
        df.groupBy("group", "lane")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        .withColumn("bucket", bucket.cast("int"))
        .withColumn(
            "opens", ~F.lag("group").over(bucket_window).eqNullSafe(F.col("group"))
        )
        .withColumns(
            {"groups": F.count_if("opens").over(running_window) - 1}
            | {
                f"{name}_before": F.sum(name).over(running_window) - F.col(name)
                for name in ("size", "rows")
            }
        )
    )
    bucket_totals_df = lanes_df.groupBy("bucket").agg(
        F.count_if("opens"), F.sum("size"), F.sum("rows")
    )
    bucket_totals = {
        bucket_id: totals for bucket_id, *totals in bucket_totals_df.collect()
    }
    offsets = {
        name: list(
            accumulate(
                (
                    bucket_totals.get(bucket_id, (0, 0, 0))[i]
                    for bucket_id in range(_BUCKETS)
                ),
                initial=0,
            )
        )
        for i, name in enumerate(("groups", "size_before", "rows_before"))
    }
    global_totals = {
        name: F.col(name) + F.get(integers(prefix_sums), F.col("bucket"))
        for name, prefix_sums in offsets.items()
    }
    return lanes_df.withColumns(global_totals), Boundary(
        *(prefix_sums[-1] for prefix_sums in offsets.values())
    )


def _floor_index(sorted_values: list[int], value: Column) -> Column:
    """Binary search ``sorted_values`` for the index of the last element that does not exceed ``value``."""
    steps = F.lit(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    )
    values = integers(sorted_values)
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(values, acc + step) <= value, acc + step
        ).otherwise(acc),
    )
