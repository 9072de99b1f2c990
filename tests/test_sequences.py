"""Test iterative and order-dependent operators against brute-force reference implementations."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from gaugelake.operators import alerts, clipping, incidents, scoring, shifts
from gaugelake.operators.components import connected_components
from gaugelake.schemas import READING_COLUMNS
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import (
    frame,
    at_minute,
    make_edge_case_history,
    readings,
    make_series,
)


def shifted_history() -> list[tuple]:
    """Return the edge-case history plus a sparse device whose state must carry across many day boundaries."""
    sparse_rows = [
        (
            at_minute(step * 8 * 60),
            "slow",
            20.0 + 3 * (step >= 12) + step % 3 / 10,
            None,
            None,
            None,
        )
        for step in range(24)
    ]
    return make_edge_case_history() + sparse_rows


@pytest.fixture(params=["whole series", "cut into days"])
def either_way(request):
    if request.param == "cut into days":
        request.getfixturevalue("crowded")


def test_ewma_chart(spark, either_way):
    expected = list(brute_force.ewma(shifted_history()))
    assert len(expected) > 20
    assert_same_rows(shifts.ewma_chart(readings(spark, shifted_history())), expected)


def test_cusum_alarms(spark, either_way):
    expected = list(brute_force.cusum(shifted_history()))
    assert {(row[0], row[3]) for row in expected} >= {("slow", "up"), ("slow", "down")}
    assert_same_rows(shifts.cusum_alarms(readings(spark, shifted_history())), expected)


def test_change_points(spark):
    rng = random.Random(0)
    levels = {
        "steps": [
            level + rng.gauss(0, 0.3) for level in [20] * 9 + [26] * 14 + [18] * 7
        ],
        "tied cuts": [20.0] * 6 + [30.0] * 3 + [20.0] * 6,
        "too short": [20.0] * 5 + [40.0] * 6,
        "too slight": [20.0] * 6 + [23.0] * 6,
    }
    rows = make_edge_case_history() + [
        (
            at_minute(120 * hour + step),
            device,
            level + (50 if step == 2 else 0),
            None,
            None,
            None,
        )
        for device, hourly_levels in levels.items()
        for hour, level in enumerate(hourly_levels)
        for step in range(3)
    ]
    expected = list(brute_force.find_change_points(rows))
    assert [sum(row[0] == device for row in expected) for device in levels] == [
        3,
        2,
        1,
        1,
    ]
    assert_same_rows(shifts.segment_by_change_points(readings(spark, rows)), expected)


def test_sigma_clipping(spark):
    slow_converging_rows = make_series(
        "ladder", [20.0, 20.1] * 15 + [20.0 + 5.0**power for power in range(1, 14)]
    )
    rows = (
        make_edge_case_history()
        + slow_converging_rows
        + make_series("flat after one", [0.1] * 20 + [9.0])
    )
    expected = list(brute_force.sigma_clip(rows))
    assert {row[4] for row in expected} >= {0, 1, 2, 10}
    assert_same_rows(clipping.sigma_clipped_baselines(readings(spark, rows)), expected)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    rng = random.Random(0)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 140)),
        (200, 201),
        (201, 202),
        (202, 200),
        (300, 300),
    ]
    components = brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        frame(spark, {"a": "int", "b": "int"}, edges + edges[:5]), "a", "b"
    )
    assert_same_rows(
        result_df,
        [
            (node, min(nodes))
            for nodes in components
            for node in nodes
            if node != min(nodes)
        ],
    )


def test_incidents_cluster_transitively_by_device_and_location(spark):
    rng = random.Random(0)
    random_rows = [
        (
            at_minute(rng.randint(0, 400)),
            f"dev-{rng.randint(0, 7)}",
            None,
            None,
            None,
            rng.choice([*"abcdefg", "", None, None]),
        )
        for _ in range(220)
    ]
    chained_rows = [
        (
            at_minute(1000 + 5 * step),
            f"runner-{step // 2}",
            None,
            None,
            None,
            f"post-{(step + 1) // 2}",
        )
        for step in range(24)
    ]
    rows = random_rows + chained_rows + random_rows[:10]
    expected = list(brute_force.find_incidents(rows))
    assert (at_minute(1000), "runner-0", at_minute(1115), 24, 12, 13) in expected
    assert_same_rows(
        incidents.cluster_incidents(frame(spark, READING_COLUMNS, rows)), expected
    )


def test_incidents_from_scored_readings(spark):
    result_df = incidents.cluster_incidents(
        scoring.anomalies(readings(spark, make_edge_case_history()))
    )
    assert_same_rows(
        result_df,
        brute_force.find_incidents(
            brute_force.filter_anomalies(make_edge_case_history())
        ),
    )


@pytest.mark.parametrize("lookahead", [2, 200])
def test_throttling_is_exact_for_any_lookahead(spark, lookahead):
    rng = random.Random(0)
    columns = {"bucket": "string", "written_at": "timestamp", "version_id": "bigint"}
    prior_alerts = [
        ("busy", at_minute(-700), 1000),
        ("busy", at_minute(-30), 1001),
        ("silent", at_minute(-5), 1002),
    ]
    rows = [
        (
            rng.choice(["busy"] * 5 + ["calm"]),
            at_minute(rng.randint(0, 70) * 20),
            version,
        )
        for version in range(90)
    ]

    expected = []
    last_sent = {
        bucket: (written_at, version) for bucket, written_at, version in prior_alerts
    }
    for bucket, written_at, version in sorted(rows):
        if bucket not in last_sent or written_at - last_sent[bucket][0] >= timedelta(
            hours=6
        ):
            last_sent[bucket] = written_at, version
        expected.append(
            (
                version,
                "SENT" if last_sent[bucket][1] == version else "SUPPRESSED",
                last_sent[bucket][1],
            )
        )

    decisions_df = alerts.throttle(
        frame(spark, columns, rows),
        frame(spark, columns, prior_alerts),
        lookahead=lookahead,
    )
    assert_same_rows(
        collect_rows(decisions_df.select("version_id", "action", "sent_version_id")),
        expected,
    )
