"""Tests that each query matches its reference SQL implementation, where one exists."""

from __future__ import annotations

import importlib
import importlib.util

import pytest

from gaugelake.queries.registry import named_queries
from tests.comparing import assert_same_table, run_sql


def get_reference_sql(name: str) -> str | None:
    module_name = f"{named_queries()[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in named_queries() if get_reference_sql(name)]

# These queries have their own skew handling, in addition to the lookup shared by all scoring queries.
SPLITTING_QUERIES = [
    "device_zscores",
    "summary_alert_job",
    "robust_zscore_anomalies",
    "location_peer_deviation",
    "distribution_drift",
    "silver_upsert",
]

CORE_QUERIES = ["gold_job", "silver_job", "hourly_run_job", "summary_alert_job"]


def check(spark, name: str, data_dir: str) -> None:
    assert_same_table(
        named_queries()[name](spark, data_dir),
        run_sql(get_reference_sql(name), data_dir),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_cases(spark, odd_folder, name):
    check(spark, name, odd_folder)


@pytest.mark.parametrize("name", SPLITTING_QUERIES)
def test_matches_reference_sql_with_skewed_keys(spark, odd_folder, crowded, name):
    check(spark, name, odd_folder)


@pytest.mark.parametrize("name", CORE_QUERIES)
def test_matches_reference_sql_on_fleet_data(spark, small_folder, name):
    check(spark, name, small_folder)
