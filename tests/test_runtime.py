"""Tests for runtime helpers. The scratch directory comes from the session and must be configured on a cluster."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from gaugelake.runtime import (
    new_scratch_path,
    setting,
    get_shared_dir,
    run_actions_concurrently,
)


class FakeSparkContext:
    """Minimal SparkContext stub for resolving the shared directory."""

    def __init__(self, master: str) -> None:
        self.master, self.folder = master, None

    def getCheckpointDir(self) -> str | None:
        return self.folder

    def setCheckpointDir(self, checkpoint_dir: str) -> None:
        self.folder = checkpoint_dir


def session(master: str, **settings: str) -> SimpleNamespace:
    return SimpleNamespace(sparkContext=FakeSparkContext(master), conf=settings)


def test_shared_dir_uses_configured_checkpoint_dir():
    assert (
        get_shared_dir(session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert Path(get_shared_dir(session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session("yarn"))


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path != second_path and first_path.startswith(get_shared_dir(spark))


def test_session_config_is_restored_after_an_error(spark):
    with pytest.raises(ZeroDivisionError), setting(
        spark, "spark.gaugelake.example", "1"
    ):
        raise ZeroDivisionError
    assert spark.conf.get("spark.gaugelake.example", None) is None


def test_concurrent_actions_inherit_the_callers_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "caller")
    try:
        assert run_actions_concurrently(spark.range(2).count, spark.range(3).count) == [
            2,
            3,
        ]
        assert run_actions_concurrently(
            lambda: sc.getLocalProperty("spark.jobGroup.id")
        ) == ["caller"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
