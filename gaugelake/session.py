"""SparkSession setup with default configs tuned for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The legacy INT96 encoding has no statistics, which prevents time filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run many short, repeated plans; these settings cache their generated code and speed up compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming aggregations accept arbitrarily late readings and never evict keys, so state must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one where ``settings`` and ``spark-submit`` override defaults."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    overrides = dict(settings or {}) | ({"spark.master": master} if master else {})
    # Configs from spark-submit and spark-defaults.conf are only available once the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(overrides.items())))
    submitted_conf = SparkConf()
    defaults = {
        key: value
        for key, value in DEFAULT_SPARK_CONF.items()
        if not submitted_conf.contains(key)
    }
    return (
        SparkSession.builder.appName("gaugelake")
        .config(map=defaults | overrides)
        .getOrCreate()
    )
