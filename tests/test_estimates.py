"""Sketches stay within their error bounds, and injected faults match their configured rates."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from gaugelake.operators import faults
from gaugelake.queries import detection
from gaugelake.queries.extracts import history
from gaugelake.schemas import METRICS
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import at_minute, make_edge_case_history, readings


def long_history() -> list[tuple]:
    """Return the edge-case history plus a device with far more values than a sketch retains."""
    rng = random.Random(0)
    return make_edge_case_history() + [
        (at_minute(0), "busy", rng.expovariate(1), rng.gauss(0, 1), None, "Mill")
        for _ in range(20_000)
    ]


def is_approx_quantile(estimate: float, quantile: float, values: list[float]) -> bool:
    min_rank = sum(value < estimate for value in values)
    max_rank = sum(value <= estimate for value in values)
    return (
        estimate in values
        and min_rank / len(values) <= quantile + 0.01
        and max_rank / len(values) >= quantile - 0.01
    )


def is_near_proportion(count: int, total: int, expected_rate: float) -> bool:
    return abs(count / total - expected_rate) <= 5 * math.sqrt(
        expected_rate * (1 - expected_rate) / total
    )


def test_injected_spikes_are_labeled_and_match_expected_rate(spark, medium_folder):
    spiked_df = detection.inject_spikes(spark, medium_folder)
    for metric in METRICS:
        rows = collect_rows(
            spiked_df.select(
                metric.name, f"orig_{metric.suffix}", f"factor_{metric.suffix}"
            )
        )
        assert all(
            (
                value == original
                if factor is None
                else abs(value - original * factor) <= 0.00501
            )
            for value, original, factor in rows
        )
        factor_counts = Counter(factor for _, _, factor in rows if factor is not None)
        assert is_near_proportion(
            factor_counts.total(),
            sum(original is not None for _, original, _ in rows),
            0.03,
        )
        assert all(
            is_near_proportion(factor_counts[factor], factor_counts.total(), 0.25)
            for factor in faults.SPIKE_FACTORS
        )


def test_metrics_are_masked_independently_at_expected_rate(spark, medium_folder):
    masked_df = detection.mask_missing(spark, medium_folder).dropna(
        subset=["orig_t", "orig_h"]
    )
    rows = collect_rows(masked_df.select("temp_c", "orig_t", "humidity_pc"))
    assert all(value in (None, original) for value, original, _ in rows)
    assert is_near_proportion(sum(row[0] is None for row in rows), len(rows), 0.02)
    assert is_near_proportion(
        sum(row[0] is None and row[2] is None for row in rows), len(rows), 0.02**2
    )


def test_seeded_fault_injection_is_deterministic_regardless_of_partitioning(
    spark, odd_folder
):
    history_df = history(spark, odd_folder)
    for inject_faults in (faults.inject_spikes, faults.mask_missing):
        injected_rows = collect_rows(inject_faults(history_df))
        assert len(injected_rows) == len(make_edge_case_history())
        assert_same_rows(
            inject_faults(
                history_df.repartition(7).sortWithinPartitions(F.desc("temp_c"))
            ),
            injected_rows,
        )
        assert Counter(collect_rows(inject_faults(history_df, seed=1))) != Counter(
            injected_rows
        )
