"""Top-k selection for tables too large to sort, where k itself is too large for a single task.

A distributed quickselect finds the k-th key. Each round samples pivots from the remaining candidate keys
and counts exactly how many keys fall below, at and above each, narrowing the search to the range between
two adjacent pivots. Only pivots and counts are collected to the driver, and only selected rows are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.frames import integers
from gaugelake.runtime import stored

Key = tuple[int, ...]

# monotonically_increasing_id() stores the row offset in this many low bits and the partition id above them.
_ROW_BITS = 33


def select_kth_key(
    df: DataFrame,
    sort_cols: Sequence[str],
    k: int,
    pivots: int = 1023,
    seed: int = 0,
    size: int | None = None,
) -> Key:
    """Return the ``k``-th smallest key (1-based, counting duplicates) of the non-null integer columns ``sort_cols``.

    ``size`` is the row count, if known. It only affects pivot sampling, never the result.
    """
    candidates_df = df.select(_key(sort_cols).alias("key"))
    size = df.count() if size is None else size
    for iteration in count():
        pivot_keys = _sample_pivots(
            candidates_df,
            size,
            pivots,
            F.xxhash64(F.lit(seed), F.lit(iteration), "key"),
        )
        partition_sizes = dict(
            candidates_df.groupBy(_partition_index(pivot_keys, F.col("key")))
            .count()
            .collect()
        )
        if not 1 <= k <= sum(partition_sizes.values()):
            raise ValueError(
                f"there is no key number {k} among {sum(partition_sizes.values())}"
            )
        for partition in sorted(partition_sizes):
            if k <= partition_sizes[partition]:
                break
            k -= partition_sizes[partition]
        size, (pivot_index, is_pivot) = partition_sizes[partition], divmod(partition, 2)
        if is_pivot:
            return pivot_keys[pivot_index]
        if pivot_index:
            candidates_df = candidates_df.filter(
                F.col("key") > integers(pivot_keys[pivot_index - 1])
            )
        if pivot_index < len(pivot_keys):
            candidates_df = candidates_df.filter(
                F.col("key") < integers(pivot_keys[pivot_index])
            )


def key_at_most(sort_cols: Sequence[str], key: Key) -> Column:
    """Return a predicate that is true for rows whose sort key is less than or equal to ``key``."""
    return _key(sort_cols) <= integers(key)


def with_global_rank(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Add a 1-based global ``rank`` by a unique key, sorting each range partition locally and adding its offset."""
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    # Range boundaries are sampled, so materialize once to ensure counting and ranking see the same partitions.
    indexed_df = stored(sorted_df.withColumn("rank", F.monotonically_increasing_id()))
    partition_id = F.shiftright("rank", _ROW_BITS).cast("int")
    row_offset = F.col("rank") % (1 << _ROW_BITS)
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    first_ranks = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    return indexed_df.withColumn(
        "rank", F.get(integers(first_ranks), partition_id) + row_offset
    )


def _key(sort_cols: Sequence[str]) -> Column:
    return F.array(*(F.col(name).cast("long") for name in sort_cols))


def _sample_pivots(
    candidates_df: DataFrame, size: int, pivots: int, key_hash: Column
) -> list[Key]:
    """Sample up to ``pivots`` distinct keys from the ``size`` candidates and return them sorted.

    The keys are first downsampled to about twice that many; otherwise every task would send a full set to the
    driver. Duplicate keys hash alike, so low-cardinality input may give an empty sample, in which case one
    pivot is taken from the full input.
    """
    sampled_df = candidates_df.filter(
        F.pmod(key_hash, F.lit(max(size, 1))) < 2 * pivots
    )
    pivot_rows = sampled_df.orderBy(key_hash).take(pivots) or candidates_df.orderBy(
        key_hash
    ).take(1)
    return sorted({tuple(row.key) for row in pivot_rows})


def _partition_index(pivots: list[Key], key: Column) -> Column:
    """Binary search sorted ``pivots`` and return twice the number below ``key``, plus one if ``key`` is a pivot."""
    pivot_array = F.from_json(F.lit(json.dumps(pivots)), "array<array<bigint>>")
    steps = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(max(len(pivots).bit_length(), 1))))
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(pivot_array, acc + step - 1) < key, acc + step
        ).otherwise(acc),
        lambda acc: 2 * acc + F.get(pivot_array, acc).eqNullSafe(key).cast("int"),
    )
