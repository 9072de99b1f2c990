"""Tests that the outlier model's quartiles are exact and that only skewed devices use the expensive path."""

from __future__ import annotations

import numpy as np
import pytest

from gaugelake.models import normal
from gaugelake.operators import quantiles
from gaugelake.runtime import GROUP_ROWS_CONF, setting
from tests.comparing import assert_same_rows
from tests.samples import frame, at_minute, readings


@pytest.mark.parametrize(
    "limit", ["1000", "10", "0"], ids=["none crowded", "one crowded", "all crowded"]
)
def test_single_scan_quantiles_are_exact(spark, limit):
    probabilities = [0.0, 0.25, 0.75, 1.0]
    values_by_key = {
        "busy": [float(i * i % 17) for i in range(42)],
        "gaps": [4.0, None, -1.5, 4.0, None, 0.25],
        "once": [7.0],
        "dead": [None, None],
    }
    df = frame(
        spark,
        {"key": "string", "value": "double"},
        ((key, value) for key in values_by_key for value in values_by_key[key]),
    )
    with setting(spark, GROUP_ROWS_CONF, limit):
        actual = dict(
            quantiles.compute_quantiles_single_scan(
                df.repartition(3), ["key"], ["value"], probabilities
            ).collect()
        )
    non_null_by_key = {
        key: [value for value in values if value is not None]
        for key, values in values_by_key.items()
    }
    assert actual == {
        key: np.quantile(values, probabilities).tolist() if values else None
        for key, values in non_null_by_key.items()
    }


def test_value_counts_are_computed_only_for_skewed_devices(spark, monkeypatch):
    row_counts = {"busy": 30, "quiet": 10}
    counted_devices = set()
    original_value_counts = quantiles.value_counts
    rows = [
        (at_minute(i), device, float(i % 5))
        for device, row_count in row_counts.items()
        for i in range(row_count)
    ]
    spikes = [(at_minute(40), device, 90.0) for device in row_counts]

    def spy_value_counts(df, *args):
        counted_devices.update(row.device_id for row in df.collect())
        return original_value_counts(df, *args)

    monkeypatch.setattr(quantiles, "value_counts", spy_value_counts)
    with setting(spark, GROUP_ROWS_CONF, "20"):
        masked_df = normal.mask_outliers(readings(spark, rows + spikes))
    assert counted_devices == {"busy"}
    expected = [(device, value) for _, device, value in rows] + [
        (device, None) for device in row_counts
    ]
    assert_same_rows(masked_df.select("device_id", "temp_c"), expected)
