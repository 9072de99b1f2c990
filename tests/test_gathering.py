"""Per-device statistics shuffle the readings only once. All readings are synthetic."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from gaugelake.operators import detectors, health, quantiles, skew
from gaugelake.runtime import GROUP_ROWS_CONF, setting
from tests.comparing import assert_same_rows
from tests.samples import frame, at_minute, readings

parametrize_skew_limit = pytest.mark.parametrize(
    "limit", ["1000", "20"], ids=["none crowded", "one crowded"]
)


def make_temperature_df(spark, values_by_device):
    rows = [
        (at_minute(0), device, value, None, None)
        for device, values in values_by_device.items()
        for value in values
    ]
    return readings(spark, rows)


@pytest.fixture
def shuffle_keys(spark, monkeypatch, capsys):
    """Return a function listing each shuffle's partition keys in the plans captured so far, including checkpoints."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    def get_shuffle_keys():
        shuffles = re.findall(
            r"Exchange \w+partitioning\((.*)\)", capsys.readouterr().out
        )
        return [re.findall(r"(\w+)#", keys) for keys in shuffles]

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    return get_shuffle_keys


def test_split_by_key_skew_isolates_skewed_keys_including_null(spark):
    key_counts = {"busy": 4, None: 4, "quiet": 3, "once": 1}
    df = frame(
        spark,
        {"key": "string"},
        [(key,) for key, count in key_counts.items() for _ in range(count)],
    )
    with setting(spark, GROUP_ROWS_CONF, "9"):
        unskewed_df, skewed_df = skew.split_by_key_skew(
            df.repartition(3), ["key"], fan_out=3
        )
    partition_counts_df = unskewed_df.groupBy("key", F.spark_partition_id()).count()
    assert_same_rows(
        partition_counts_df.select("key", "count"), [("quiet", 3), ("once", 1)]
    )
    assert_same_rows(skewed_df, [("busy",), (None,)] * 4)


def test_drift_shuffles_only_key_counts_and_full_rows(spark, shuffle_keys):
    health.distribution_drift(
        make_temperature_df(spark, {"a": [1.0, 2.0]}),
        make_temperature_df(spark, {"a": [2.0]}),
    )
    assert shuffle_keys() == [["_key"], ["device_id"]]


@parametrize_skew_limit
def test_drift_counts_duplicates_and_skips_non_finite_values(spark, limit):
    history = {
        "a": [-0.0, 1.0, 1.0, 2.0, None, math.nan],
        None: [1.0],
        "retired": [1.0],
        "dead": [1.0],
    }
    incoming = {"a": [0.0, 2.0, math.inf], None: [3.0], "A": [1.0], "dead": [None]}
    with setting(spark, GROUP_ROWS_CONF, limit):
        drift_df = health.distribution_drift(
            make_temperature_df(spark, history), make_temperature_df(spark, incoming)
        )
    assert_same_rows(
        drift_df,
        [("a", "temp_c", 4, 2, 1.0, 1.0, 0.25), (None, "temp_c", 1, 1, 1.0, 3.0, 1.0)],
    )


def test_drift_is_empty_for_empty_input(spark, lake):
    assert health.distribution_drift(
        lake.readings(), make_temperature_df(spark, {"a": [1.0]})
    ).isEmpty()
    assert health.distribution_drift(lake.readings(), lake.readings()).isEmpty()


def test_robust_scores_shuffle_only_key_counts_and_full_rows(spark, shuffle_keys):
    detectors.robust(make_temperature_df(spark, {"a": [1.0, 2.0, 3.0]})).explain()
    assert shuffle_keys() == [["_key"], ["device_id"]]


@parametrize_skew_limit
def test_robust_scores_count_duplicates_and_skip_null_devices_and_values(spark, limit):
    spiked = [1.0, 2.0, 3.0, 90.0]
    values = {
        "a": [*spiked, 4.0, 90.0, None, math.inf],
        "A": spiked,
        None: spiked,
        "frozen": [1.0, 1.0, 9.0],
    }
    with setting(spark, GROUP_ROWS_CONF, limit):
        outliers_df = detectors.robust(make_temperature_df(spark, values)).select(
            "device_id", "value", "median_value", "mad"
        )
    assert_same_rows(
        outliers_df,
        [("a", 90.0, 3.5, 2.0), ("a", 90.0, 3.5, 2.0), ("A", 90.0, 2.5, 1.0)],
    )


@parametrize_skew_limit
def test_median_and_mad_keeps_all_null_groups_and_drops_null_keys(spark, limit):
    df = frame(
        spark,
        {"key": "string", "value": "double"},
        [("dead", None)] * 30 + [("once", 7.0), (None, 1.0)],
    )
    with setting(spark, GROUP_ROWS_CONF, limit):
        stats_by_key = dict(
            quantiles.compute_median_and_mad(df, ["key"], ["value"]).collect()
        )
    assert stats_by_key == {"dead": [None, None], "once": [7.0, 0.0]}


def test_robust_scores_are_empty_for_empty_input(lake):
    assert detectors.robust(lake.readings()).isEmpty()
