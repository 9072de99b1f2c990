"""Spark session utilities for the operators: size limits, shared scratch space and checkpoints."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

BROADCAST_BYTES_CONF = "spark.gaugelake.broadcastBytes"
GROUP_ROWS_CONF = "spark.gaugelake.groupRows"
OUTPUT_ROOT_CONF = "spark.gaugelake.outputRoot"

# Readings take about 20x more space in a hash table than in Parquet or shuffle files.
_SMALL_TASK_BYTES = 8 * 1024 * 1024
_TASK_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
# AQE coalesces shuffle partitions but does not split them for aggregations, so the initial count must be high enough.
_FINE_GRAINED_PARTITIONS = 1024
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Keep Spark's default ratio between these settings so each task still reads the same number of small files.
_SCAN_SIZE_OVERRIDES = {
    "spark.sql.files.maxPartitionBytes": _SMALL_TASK_BYTES,
    "spark.sql.files.openCostInBytes": _SMALL_TASK_BYTES // 32,
}

# Per (session, config key): the original value, followed by the value of each active override.
_conf_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_conf_overrides_lock = Lock()


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 * 1024 * 1024)))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task; skewed keys above this limit are split."""
    return int(spark.conf.get(GROUP_ROWS_CONF, "200000"))


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. Overrides from different threads may exit in any order."""
    token = object()
    with _conf_overrides_lock:
        values = _conf_overrides.get((spark, key)) or {None: spark.conf.get(key, None)}
        spark.conf.set(key, value)
        _conf_overrides[spark, key] = values | {token: value}
    try:
        yield
    finally:
        with _conf_overrides_lock:
            values = _conf_overrides.pop((spark, key))
            del values[token]
            if len(values) > 1:
                _conf_overrides[spark, key] = values
            if (latest_value := next(reversed(values.values()))) is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest_value)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Use small scan and shuffle partitions in this context, so more input increases task count, not task size.

    Intended for high-cardinality aggregations, where a task keeps nearly all of its input in memory.
    Session configs that already produce smaller partitions are preserved.
    """
    num_partitions = spark.conf.get(_INITIAL_PARTITIONS_CONF, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    with _cap_size_configs(spark, dict.fromkeys(_TASK_SIZE_CONFS, _SMALL_TASK_BYTES)):
        with setting(
            spark,
            _INITIAL_PARTITIONS_CONF,
            str(max(int(num_partitions), _FINE_GRAINED_PARTITIONS)),
        ):
            yield


def balanced_scan_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Balance file scans across tasks in this context, leaving shuffle settings unchanged.

    Spark bin-packs the largest files first and assigns each an open cost of 4 MiB. Late readings create many
    small files, so the few large files that hold most of the rows would otherwise end up in a single task.
    """
    return _cap_size_configs(spark, _SCAN_SIZE_OVERRIDES)


@contextmanager
def _cap_size_configs(spark: SparkSession, sizes: Mapping[str, int]) -> Iterator[None]:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with ExitStack() as stack:
        for key, max_bytes in sizes.items():
            stack.enter_context(
                setting(
                    spark, key, str(min(parse_bytes(spark.conf.get(key)), max_bytes))
                )
            )
        yield


def run_actions_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run a few independent Spark actions concurrently on the cluster and return their results in order.

    They inherit the caller's job group and scheduler pool, so stopping a stream or cancelling a group cancels them too.
    """
    with_caller_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(actions)) as pool:
        return [
            future.result()
            for future in [
                pool.submit(with_caller_properties(action)) for action in actions
            ]
        ]


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which outlives any executor.

    Only a local session may leave the setting out; it then gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="gaugelake-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path for a query's lake or model under the output root, or a scratch path if no root is set."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    return (
        f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
        if root
        else new_scratch_path(spark, name)
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in the shared directory and truncate its lineage."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet: smaller than ``checkpoint``, with column pruning and predicate pushdown."""
    path = new_scratch_path(frame.sparkSession, "table")
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@dataclass(frozen=True)
class MeasuredFrame:
    """A checkpointed DataFrame with its row count, estimated size in bytes and any additional observed metrics."""

    frame: DataFrame
    rows: int
    size: int
    facts: dict[str, Any]

    def narrowed(self, frame: DataFrame) -> MeasuredFrame:
        """Wrap a filter or projection of this DataFrame, reusing its row count and size as upper bounds."""
        return MeasuredFrame(frame, self.rows, self.size, {})


def measure(frame: DataFrame, **facts: Column) -> MeasuredFrame:
    """Checkpoint ``frame`` and collect its row count, estimated size and the ``facts`` aggregates in the same pass."""
    observation = Observation()
    observed_df = frame.observe(
        observation,
        F.count("*").alias("rows"),
        F.sum(_estimate_row_bytes(frame.schema)).alias("size"),
        *(agg_expr.alias(name) for name, agg_expr in facts.items()),
    )
    checkpointed_df = checkpoint(observed_df)
    metrics = dict(observation.get)
    return MeasuredFrame(
        checkpointed_df, metrics.pop("rows"), metrics.pop("size") or 0, metrics
    )


def _estimate_row_bytes(schema: StructType, parent: Column | None = None) -> Column:
    """Estimate row size as 8 bytes per field and 8 bytes of overhead, plus any variable-length data."""
    size = F.lit(8 * (len(schema) + 1)).cast("long")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType, ArrayType, StructType)):
            value = F.col(field.name) if parent is None else parent[field.name]
            size += _estimate_value_bytes(value, field.dataType)
    return size


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return _estimate_row_bytes(data_type, value)
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, ArrayType):
        zero = F.lit(0).cast("long")
        array_bytes = F.aggregate(
            value,
            zero,
            lambda acc, x: acc + 8 + _estimate_value_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, zero)
    return F.lit(0)
