"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from gaugelake import Lake, build_session
from gaugelake.runtime import BROADCAST_BYTES_CONF, GROUP_ROWS_CONF, setting
from tests.samples import write_edge_case_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with a large, fractional-hour UTC offset to expose time zone dependencies.

    Failed tasks are retried once, as they would be after an executor loss.
    """
    spark_conf = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The inputs are tiny, so the JVM's optimising compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def small_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_extracts(folder)
    return str(folder)


@pytest.fixture
def crowded(spark: SparkSession) -> Iterator[None]:
    """Simulate production scale by lowering thresholds so nothing is broadcast and ordinary keys are split."""
    overrides = {
        BROADCAST_BYTES_CONF: "0",
        GROUP_ROWS_CONF: "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with ExitStack() as stack:
        for key, value in overrides.items():
            stack.enter_context(setting(spark, key, value))
        yield


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"), by_device=False)


@pytest.fixture
def device_lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
