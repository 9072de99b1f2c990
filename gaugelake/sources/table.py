"""A partitioned file-based table with crash-safe commits.

Spark's append duplicates rows when a job is retried, and its overwrite deletes the old rows before
the new ones are written. Each change is therefore written to a staging directory, recorded in a
write-ahead commit log entry that lists the partitions it replaces, and published with renames. A change
without a log entry is uncommitted; one with an entry is rolled forward by the next writer. Replaced
partitions are moved to the journal and never deleted. Tables that share a commit log can be updated in
one transaction, and support one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import cached_property, partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.runtime import setting, run_actions_concurrently
from gaugelake.schemas import Columns, to_ddl
from gaugelake.sources.storage import (
    Storage,
    map_concurrently,
    limit_listing_parallelism,
)

ROOT_PARTITION = ""

# Opening a file has a fixed cost regardless of its size, so small partitions should still use every core.
_MIN_PARTITION_SIZE_CONF = (
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    "1b",
)
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class IncompleteCommitError(RuntimeError):
    """A writer was interrupted mid-commit, leaving the table's partitions inconsistent."""


class ConcurrentWriteError(RuntimeError):
    """Another writer modified the table after this one read it, so the staged change is stale."""


class StagedChange(NamedTuple):
    """Staged files and the partitions they replace, which are moved to the journal or ``into`` another table."""

    table: Table
    name: str
    replaces: Sequence[str]
    into: str | None = None

    @property
    def path(self) -> str:
        return f"{self.table.journal}/staged/{self.name}"

    def has_files(self) -> bool:
        return bool(self.table.storage.names(self.path))

    def read(self) -> DataFrame:
        """Read the staged rows. Only valid before the change is committed."""
        return self.table.scan(self.path, [self.path])


@dataclass(frozen=True)
class Table:
    """A table stored as files under ``root/name``.

    ``folders_by`` lists the time-based partition columns; their partitions are the unit of replacement.
    ``split_by`` adds subpartition columns, and ``sort_by`` sets the sort order within each file.
    ``commits_with`` names the table whose commit log and idempotency keys (``receipts``) this one shares.
    """

    spark: SparkSession
    root: str
    name: str
    columns: Columns
    folders_by: Sequence[str] = ()
    split_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(
        default_factory=lambda: {"compression": "snappy"}
    )
    commits_with: str | None = None

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    @property
    def journal(self) -> str:
        return f"{self.root}/_journal/{self.name}"

    @property
    def notes(self) -> str:
        return f"{self.root}/_journal/{self.commits_with or self.name}"

    @property
    def partitions(self) -> list[str]:
        return [*self.folders_by, *self.split_by]

    @cached_property
    def storage(self) -> Storage:
        return Storage(self.spark, self.root)

    def read(self, partition_dirs: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing others. Missing paths read as empty."""
        return self.scan(
            self.path,
            self.paths([ROOT_PARTITION] if partition_dirs is None else partition_dirs),
        )

    def paths(self, partition_dirs: Iterable[str]) -> list[str]:
        """Return the full paths of the given partitions that exist. Raises if a commit is incomplete."""
        self.check_finished()
        return [
            _join_path(self.path, partition)
            for partition in self.existing(partition_dirs)
        ]

    def check_finished(self) -> None:
        """Raise :class:`IncompleteCommitError` if a commit is still pending."""
        if self.storage.names(f"{self.notes}/pending"):
            raise IncompleteCommitError(
                f"{self.path} has an unfinished change; rerun its job or call recover()"
            )

    def existing(self, partition_dirs: Iterable[str]) -> list[str]:
        """Return the subset of ``partition_dirs`` that exist."""
        if not self.storage.exists(self.path):
            return []
        partition_dirs = list(partition_dirs)
        exists_flags = map_concurrently(
            lambda partition: self.storage.exists(_join_path(self.path, partition)),
            partition_dirs,
        )
        return [
            partition
            for partition, exists in zip(partition_dirs, exists_flags)
            if exists
        ]

    def scan(self, base_path: str, paths: list[str]) -> DataFrame:
        """Read ``paths`` with the declared schema, since inference would parse device ID ``007`` as the number 7."""
        if not paths:
            return self.empty()
        reader = (
            self.spark.read.format(self.format)
            .options(**self.options)
            .schema(to_ddl(self.columns))
        )
        with limit_listing_parallelism(self.spark):
            return (
                reader.option("basePath", base_path).load(paths).select(*self.columns)
            )

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        )
        return self.spark.range(1).selectExpr(*null_exprs).limit(0)

    def folders(self) -> list[str]:
        """List the existing partition directories, relative to the table path."""
        return self.storage.partition_folders(self.path, len(self.folders_by))

    def folder(self, *values: object) -> str:
        """Build the partition directory for the given values of the leading ``folders_by`` columns."""
        return "/".join(
            f"{name}={value}" for name, value in zip(self.folders_by, values)
        )

    def row_folder(self) -> Column:
        """Return a column expression for each row's partition directory."""
        values = (
            F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION))
            for name in self.folders_by
        )
        return F.concat_ws(
            "/",
            *(
                F.concat(F.lit(f"{name}="), value)
                for name, value in zip(self.folders_by, values)
            ),
        )

    @staticmethod
    def folder_values(partition_dir: str) -> list[str]:
        """Parse the partition values from a partition directory."""
        return [part.partition("=")[2] for part in partition_dir.split("/")]

    def folders_of(self, df: DataFrame) -> list[str]:
        """Collect the partition directories for ``df``. Their count grows with the time range, not the data volume."""
        return sorted(
            self.folder(*values)
            for values in df.select(*self.folders_by).distinct().collect()
        )

    def files(self) -> DataFrame:
        """Return one row per non-empty data file, with its partition columns, ``rows`` and ``bytes``."""
        splits_df = self.read().select(
            *self.partitions,
            F.input_file_name().alias("file"),
            F.input_file_block_start().alias("start"),
            F.input_file_block_length().alias("bytes"),
        )
        grouped_by_file = (
            splits_df.groupBy(*splits_df.columns)
            .count()
            .groupBy(*self.partitions, "file")
        )
        return grouped_by_file.agg(
            F.sum("count").alias("rows"), F.sum("bytes").alias("bytes")
        )

    def append(self, df: DataFrame, receipts: Sequence[str] = ()) -> None:
        """Append ``df``. After the commit, :meth:`has` is true for each idempotency key in ``receipts``."""
        self.replace(df, [], receipts)

    def append_once(self, df: DataFrame, idempotency_key: str) -> None:
        """Append ``df`` unless a change with this idempotency key was already committed."""
        if not self.has(idempotency_key):
            self.append(df, [idempotency_key])

    def overwrite(self, df: DataFrame, receipts: Sequence[str] = ()) -> None:
        """Overwrite the whole table, removing partitions that have no rows in ``df``."""
        self.replace(df, [ROOT_PARTITION], receipts)

    def replace(
        self,
        df: DataFrame,
        partition_dirs: Iterable[str] | None = None,
        receipts: Sequence[str] = (),
        expected_rows: int | None = None,
        file_number: Column | None = None,
        based_on: str | None = None,
    ) -> None:
        """Overwrite ``partition_dirs`` with ``df``, defaulting to the partitions present in ``df``.

        If ``expected_rows`` is set, commit only if the staged row count matches it exactly.
        If ``based_on`` is set, commit only if it is still the table's :meth:`version`.
        """
        self.recover()
        change = self.stage(df, partition_dirs or (), file_number)
        if (
            expected_rows is not None
            and (written_rows := change.read().count()) != expected_rows
        ):
            raise RuntimeError(
                f"{self.path} is unchanged: expected {expected_rows} new rows but wrote {written_rows}"
            )
        if partition_dirs is None:
            change = change._replace(
                replaces=self.storage.partition_folders(
                    change.path, len(self.folders_by)
                )
            )
        commit(change, receipts=receipts, based_on=based_on)

    def stage(
        self,
        df: DataFrame,
        replaces: Iterable[str] = (),
        file_number: Column | None = None,
    ) -> StagedChange:
        """Stage ``df`` for :func:`commit`. It may be derived from this table; missing columns are read back as null.

        A rebalance hint coalesces each partition into few files and splits oversized ones. If
        ``file_number`` is set, each partition instead gets at most one file per distinct value.
        """
        change = StagedChange(self, unique_name(), list(replaces))
        input_columns = set(df.columns)
        cast_exprs = [
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.columns.items()
            if name in input_columns
        ]
        if file_number is not None:
            df = df.withColumn("_file", file_number).repartition(
                *self.partitions, "_file"
            )
        output_df = df.selectExpr(*cast_exprs)
        if self.partitions and file_number is None:
            output_df = output_df.hint("rebalance", *self.partitions)
        if self.partitions or self.sort_by:
            output_df = output_df.sortWithinPartitions(*self.partitions, *self.sort_by)
        writer = (
            output_df.write.format(self.format)
            .options(**self.options)
            .partitionBy(*self.partitions)
        )
        if self.partitions:
            with setting(df.sparkSession, *_MIN_PARTITION_SIZE_CONF):
                writer.save(change.path)
        else:
            writer.save(change.path)
        return change

    def move_to(self, target: Table, partition_dirs: Sequence[str]) -> None:
        """Move partitions to a table with the same lake and layout by renaming them, without copying data."""
        self.recover()
        target.recover()
        commit(StagedChange(self, unique_name(), partition_dirs, into=target.name))

    def version(self) -> str:
        """Return a version token that changes on every commit. For writers: recovers any pending commit first."""
        self.recover()
        days = self.storage.names(finished_dir := f"{self.notes}/finished")[-2:]
        # Include the count to handle clock skew: a lagging writer's commit does not change the maximum name.
        recent_commits = [
            name for day in days for name in self.storage.names(f"{finished_dir}/{day}")
        ]
        return f"{max(recent_commits)}-{len(recent_commits)}" if recent_commits else ""

    def check_version(self, expected_version: str) -> None:
        """Raise :class:`ConcurrentWriteError` if :meth:`version` no longer matches ``expected_version``."""
        if self.version() != expected_version:
            raise ConcurrentWriteError(
                f"another job changed {self.path} while this one worked from it"
            )

    def receipts(self) -> list[str]:
        """List the idempotency keys of all committed changes."""
        return self.storage.names(f"{self.notes}/receipts")

    def has(self, idempotency_key: str) -> bool:
        """Return whether a change with this key was committed. For writers: recovers any pending commit first."""
        self.recover()
        return self.storage.exists(f"{self.notes}/receipts/{idempotency_key}")

    def recover(self) -> None:
        """Roll forward any pending commit in the commit log. Every step is idempotent."""
        for name in self.storage.names(f"{self.notes}/pending"):
            log_entry = json.loads(
                self.storage.read_text(f"{self.notes}/pending/{name}")
            )
            for step in log_entry["steps"]:
                self._put_in_place(**step)
            map_concurrently(
                lambda key: self.storage.mark(f"{self.notes}/receipts/{key}"),
                log_entry["receipts"],
            )
            self.storage.move(
                f"{self.notes}/pending/{name}",
                f"{self.notes}/finished/day-{name[:8]}/{name}",
            )

    def _put_in_place(
        self, table: str, change: str, replaces: list[str], into: str | None
    ) -> None:
        table_path = f"{self.root}/{table}"
        journal_path = f"{self.root}/_journal/{table}"

        def remove_partition(partition_dir: str) -> None:
            source_path = _join_path(table_path, partition_dir)
            backup_path = _join_path(f"{journal_path}/replaced/{change}", partition_dir)
            if into and self.storage.exists(source_path):
                self.storage.merge(
                    source_path, _join_path(f"{self.root}/{into}", partition_dir)
                )
            if self.storage.exists(source_path) and not self.storage.exists(
                backup_path
            ):
                self.storage.move(source_path, backup_path)

        map_concurrently(remove_partition, replaces)
        if self.storage.exists(staging_path := f"{journal_path}/staged/{change}"):
            self.storage.merge(staging_path, table_path)


TableWrite = tuple[Table, DataFrame, Sequence[str]]


def stage_all(*writes: TableWrite) -> list[StagedChange]:
    """Run :meth:`Table.stage` for several tables concurrently, so small writes do not wait for large ones."""
    if not writes:
        return []
    with setting(writes[0][1].sparkSession, *_MIN_PARTITION_SIZE_CONF):
        return run_actions_concurrently(
            *(partial(Table.stage, *write) for write in writes)
        )


def commit(
    *changes: StagedChange, receipts: Sequence[str] = (), based_on: str | None = None
) -> None:
    """Atomically commit staged changes in the given order. Callers must recover the tables before staging.

    For changes derived from the tables' own rows, pass the version that was read as ``based_on``.
    """
    table = changes[0].table
    if any(change.table.notes != table.notes for change in changes):
        raise ValueError("only tables that share their notes can change together")
    steps: list[dict[str, Any]] = [
        {
            "table": changed_table.name,
            "change": name,
            "replaces": changed_table.existing(replaces),
            "into": into,
        }
        for changed_table, name, replaces, into in changes
    ]
    log_entry = json.dumps({"steps": steps, "receipts": list(receipts)})
    if based_on is not None:
        table.check_version(based_on)
    table.storage.write_text(f"{table.notes}/pending/{unique_name()}", log_entry)
    table.recover()


def unique_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}-{uuid.uuid4().hex}"


def _join_path(base_path: str, partition_dir: str) -> str:
    return f"{base_path}/{partition_dir}" if partition_dir else base_path
