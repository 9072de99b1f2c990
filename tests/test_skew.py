"""Test that skew handling matches the standard code paths and distributes hot keys across partitions."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugelake.operators.quantiles import compute_quantiles
from gaugelake.operators.skew import lookup_join, add_running_max, add_running_sums
from gaugelake.runtime import BROADCAST_BYTES_CONF, measure, setting
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import frame

SKEWED_ROWS = (
    [("hot", 1)] * 60 + [(None, 2)] * 20 + [("cold", 3), ("cold", 4), ("unmatched", 5)]
)
LOOKUP_ROWS = [("hot", "a"), ("cold", "b"), ("cold", "c"), ("unused", "d"), (None, "e")]


def sides(spark):
    skewed_df = frame(spark, {"key": "string", "n": "int"}, SKEWED_ROWS).repartition(12)
    return skewed_df, frame(spark, {"key": "string", "label": "string"}, LOOKUP_ROWS)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(spark, crowded, how):
    skewed_df, lookup_df = sides(spark)
    assert_same_rows(
        lookup_join(skewed_df, lookup_df, ["key"], how),
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )


def test_salting_spreads_identical_hot_key_rows_across_partitions(spark, crowded):
    joined_df = lookup_join(*sides(spark), ["key"]).select(
        "key", F.spark_partition_id()
    )
    assert (
        len(
            {
                partition_id
                for key, partition_id in collect_rows(joined_df)
                if key == "hot"
            }
        )
        > 1
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, capsys):
    skewed_df, lookup_df = sides(spark)
    size_bytes = measure(lookup_df).size
    for threshold, is_broadcast in ((size_bytes, True), (size_bytes - 1, False)):
        with setting(spark, BROADCAST_BYTES_CONF, str(threshold)):
            lookup_join(skewed_df, lookup_df, ["key"]).explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_measured_size_includes_nested_strings(spark):
    nested_df = spark.range(10).select(
        F.array(F.struct(F.repeat(F.lit("é"), 500).alias("text"))).alias("items")
    )
    assert 10_000 < measure(nested_df).size < 11_000


def test_running_aggregates_carry_across_partitions(spark, crowded):
    rng = random.Random(0)
    values_by_key = {"hot": [rng.randint(0, 9) for _ in range(200)], "cold": [4, 1]}
    rows = [
        (key, position, value, value if value > 7 else None)
        for key, values in values_by_key.items()
        for position, value in enumerate(values)
    ]
    df = frame(
        spark, {"key": "string", "place": "int", "n": "int", "rare": "int"}, rows
    )

    running_sums_df = add_running_sums(df, ["key"], ["place"], ["n"]).select(
        "key", "place", "n_so_far", "n_total"
    )
    assert_same_rows(
        running_sums_df,
        [
            (key, *indexed_sum, sum(values))
            for key, values in values_by_key.items()
            for indexed_sum in enumerate(accumulate(values))
        ],
    )
    running_max_df = add_running_max(df, ["key"], ["place"], "rare").select(
        "key", "place", "rare_so_far"
    )
    expected = [
        (key, position, running_max if running_max > 7 else None)
        for key, values in values_by_key.items()
        for position, running_max in enumerate(accumulate(values, max))
    ]
    assert_same_rows(running_max_df, expected)


def test_quantiles_are_exact_for_hot_keys(spark, crowded):
    rng = random.Random(1)
    probabilities = [0.0, 0.25, 0.5, 1.0]
    values_by_key = {
        "even": [rng.gauss(0, 1) for _ in range(100)],
        "odd, with ties": [float(rng.randint(0, 3)) for _ in range(51)],
        "small": [1.0, 2.0],
    }
    rows = [
        (key, value, None)
        for key, values in values_by_key.items()
        for value in [*values, None]
    ]
    result_df = compute_quantiles(
        frame(spark, {"key": "string", "x": "double", "absent": "double"}, rows),
        ["key"],
        ["x", "absent"],
        probabilities,
    )
    assert_same_rows(
        [
            (key, *quantiles, absent)
            for key, quantiles, absent in collect_rows(result_df)
        ],
        [
            (key, *map(float, np.quantile(values, probabilities)), None)
            for key, values in values_by_key.items()
        ],
    )
