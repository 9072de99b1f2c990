"""Skew-tolerant joins and running aggregates.

A factory-default device id, a central fleet or a big site can account for a third of a table. A window
over such a key runs in one task, and Spark's adaptive skew handling does not split a join whose
other side comes directly from an aggregate. All joins of per-key results back to rows
therefore go through this module.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from gaugelake.runtime import (
    MeasuredFrame,
    get_max_broadcast_bytes,
    checkpoint,
    get_max_group_rows,
    measure,
    stored,
)

# Cap the number of salted keys to bound the size of the broadcast key list. Every other key holds
# less than 1 / MAX_SALTED_KEYS of the rows, and still joins correctly without a salt.
MAX_SALTED_KEYS = 10_000

# Bytes budgeted for one Bloom filter word in a broadcast hash table.
_FILTER_WORD_BYTES = 64

# A task can sort several times this many readings without spilling.
_ROWS_PER_TASK = 400_000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | MeasuredFrame,
    keys: Sequence[str],
    how: str = "left",
    weight: str | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with few rows per key (``inner``, ``left``, ``semi`` or ``anti``).

    The lookup table is materialized once and measured. If it fits the broadcast limit, ``df`` is not
    shuffled. Otherwise, each skewed key is salted across as many tasks as its rows need. ``weight``
    names a lookup column holding each key's row count in ``df``, which avoids recounting.
    """
    lookup = lookup if isinstance(lookup, MeasuredFrame) else measure(lookup)
    spark, keys = df.sparkSession, list(keys)
    if lookup.size <= get_max_broadcast_bytes(spark):
        return df.join(F.broadcast(lookup.frame), keys, how)

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    strategy = (
        "shuffle_hash"
        if lookup.size / num_partitions <= get_max_broadcast_bytes(spark)
        else "merge"
    )
    key_counts = (
        lookup.frame.select(*keys, F.col(weight).alias("count")) if weight else None
    )
    return salted_join(df, lookup.frame, keys, how, key_counts, strategy)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
    strategy: str = "merge",
) -> DataFrame:
    """Join to a large ``lookup`` table, salting skewed keys. ``key_counts`` optionally gives each key's row ``count``."""
    spark = df.sparkSession
    key_counts = df.groupBy(*keys).count() if key_counts is None else key_counts
    skewed_keys = measure(
        key_counts.filter(F.col("count") > get_max_group_rows(spark))
        .orderBy(F.desc("count"))
        .limit(MAX_SALTED_KEYS)
        .select(
            *keys, F.ceil(F.col("count") / get_max_group_rows(spark)).alias("_lanes")
        )
    )
    if not skewed_keys.rows:
        return df.join(lookup.hint(strategy), keys, how)

    # Salt by input partition id, not row content: duplicate rows are spread too, and a retried task gets the same salt.
    salt = F.pmod(F.xxhash64(F.spark_partition_id()), F.col("_lanes"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
    salted_df = (
        _with_salt_counts(df, skewed_keys.frame, keys)
        .withColumn("_lane", salt)
        .drop("_lanes")
    )
    replicated_df = (
        _with_salt_counts(lookup, skewed_keys.frame, keys)
        .withColumn("_lane", all_salts)
        .drop("_lanes")
    )
    return salted_df.join(replicated_df.hint(strategy), [*keys, "_lane"], how).drop(
        "_lane"
    )


def sieve(df: DataFrame, wanted: MeasuredFrame, keys: Sequence[str]) -> DataFrame:
    """Prefilter ``df`` with a broadcast semi join on ``wanted``, or return it unchanged if ``wanted`` is too large.

    When joining a small batch to a large table, this keeps most of the table out of the subsequent shuffle.
    """
    if wanted.size > get_max_broadcast_bytes(df.sparkSession):
        return df
    return df.join(F.broadcast(wanted.frame.select(*keys)), list(keys), "semi")


def split_by_join_candidates(
    df: DataFrame, wanted: MeasuredFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into candidates for a :func:`lookup_join` to ``wanted`` and definite non-matches.

    A table over the broadcast limit is reduced to a blocked Bloom filter that fits: each key sets two
    bits of one word. A more saturated filter yields more false positives, but never a false negative.
    """
    max_bytes = get_max_broadcast_bytes(df.sparkSession)
    if wanted.size <= max_bytes:
        return df, df.limit(0)
    key_hash = F.xxhash64(*keys)
    num_words = max(min(wanted.rows, max_bytes // _FILTER_WORD_BYTES), 1)

    def bit_mask(offset: int) -> Column:
        return F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, offset).bitwiseAND(63).cast("int"),
        )

    bloom_cols = {
        "_word": F.pmod(F.shiftright(key_hash, 12), F.lit(num_words)),
        "_bits": bit_mask(0).bitwiseOR(bit_mask(6)),
    }
    bloom_filter = checkpoint(
        wanted.frame.withColumns(bloom_cols)
        .groupBy("_word")
        .agg(F.bit_or("_bits").alias("_set"))
    )
    probed_df = df.withColumns(bloom_cols).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_match = F.col("_set").bitwiseAND(F.col("_bits")).eqNullSafe(F.col("_bits"))
    return probed_df.filter(may_match).select(*df.columns), probed_df.filter(
        ~may_match
    ).select(*df.columns)


def _with_salt_counts(df: DataFrame, crowded: DataFrame, keys: list[str]) -> DataFrame:
    key_aliases = {key: f"_crowded_{key}" for key in keys}
    join_condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    joined_df = df.join(
        F.broadcast(crowded.withColumnsRenamed(key_aliases)), join_condition, "left"
    )
    return joined_df.drop(*key_aliases.values()).withColumn(
        "_lanes", F.coalesce("_lanes", F.lit(1))
    )


def spread(df: DataFrame, row_count: int, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, sizing the partitions for an estimated ``row_count``. The keys must not be skewed."""
    return df.repartition(
        max(
            row_count // _ROWS_PER_TASK + 1,
            df.sparkSession.sparkContext.defaultParallelism,
        ),
        *keys,
    )


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], fan_out: int = 1
) -> MeasuredFrame:
    """Return the keys whose row count, multiplied by ``fan_out``, exceeds the per-task limit."""
    key_counts = df.groupBy(*keys).count()
    return measure(
        key_counts.filter(
            F.col("count") * fan_out > get_max_group_rows(df.sparkSession)
        ).drop("count")
    )


def split_by_key_skew(
    df: DataFrame, keys: Sequence[str], fan_out: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-skewed rows, partitioned by key, and skewed rows, if any (see :func:`find_skewed_keys`).

    Per-key aggregates and windows need no further shuffle on the first result. The second is not shuffled.
    ``df`` is computed once, and null is treated as a regular key.
    """
    observation = Observation()
    keyed_df = stored(df.observe(observation, F.count("*").alias("rows"))).withColumn(
        "_key", F.struct(*keys)
    )
    skewed_keys = find_skewed_keys(keyed_df, ["_key"], fan_out)
    non_skewed_df = (
        lookup_join(keyed_df, skewed_keys, ["_key"], "anti")
        if skewed_keys.rows
        else keyed_df
    )
    skewed_df = (
        lookup_join(keyed_df, skewed_keys, ["_key"], "semi").drop("_key")
        if skewed_keys.rows
        else None
    )
    return (
        spread(non_skewed_df.drop("_key"), observation.get["rows"] * fan_out, keys),
        skewed_df,
    )


def add_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    prepartitioned: bool = False,
) -> DataFrame:
    """Add ``<column>_so_far``, the sum up to and including each row, and the per-key ``<column>_total``.

    Set ``prepartitioned`` for rows that :func:`split_by_key_skew` has partitioned by key, to sum them without a shuffle.
    """
    return _add_running_aggregate(
        df,
        keys,
        order_by,
        columns,
        F.sum,
        lambda acc, x: F.coalesce(acc, F.lit(0)) + x,
        prepartitioned,
    )


def add_running_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Add ``<column>_so_far``, the largest non-null value up to and including each row."""
    return _add_running_aggregate(df, keys, order_by, [column], F.max, F.greatest).drop(
        f"{column}_total"
    )


def _add_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    prepartitioned: bool = False,
) -> DataFrame:
    """Add a cumulative aggregate per non-null key. ``order_by`` must be unique within a key.

    If any key is skewed, the rows are range-partitioned evenly. Each partition computes a local running
    aggregate and combines it with the aggregate of the preceding partitions, so the per-key window
    only processes one row per partition.
    """

    def build_running_cols(*partition_by: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {f"{name}_so_far": aggregate(name).over(window) for name in columns}

    totals = {
        f"{name}_total": aggregate(name).over(Window.partitionBy(*keys))
        for name in columns
    }
    if prepartitioned:
        return df.withColumns(build_running_cols(*keys) | totals)
    measured = measure(df)
    if (
        measured.rows <= get_max_group_rows(df.sparkSession)
        or not find_skewed_keys(measured.frame, keys).rows
    ):
        return measured.frame.withColumns(build_running_cols(*keys) | totals)

    # Range bounds are sampled, so checkpoint to ensure that both uses below see the same partitions.
    partitioned_df = checkpoint(
        measured.frame.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(*(aggregate(name).alias(name) for name in columns))
        .withColumns(
            {
                f"_before_{name}": aggregate(name).over(preceding_window)
                for name in columns
            }
            | totals
        )
        .drop(*columns)
    )
    local_cols = build_running_cols(*keys, "_slice")
    return (
        partitioned_df.join(offsets_df.hint("merge"), [*keys, "_slice"])
        .withColumns(
            {
                f"{name}_so_far": combine(
                    F.col(f"_before_{name}"), local_cols[f"{name}_so_far"]
                )
                for name in columns
            }
        )
        .drop("_slice", *(f"_before_{name}" for name in columns))
    )
