"""Directory operations on any Hadoop file system available to Spark. Nothing in this module deletes data."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.runtime import setting
from gaugelake.sources.files import list_files

T, R = TypeVar("T"), TypeVar("R")

# Each rename or listing is a round trip to storage, and on an object store a rename is a copy.
MAX_CONCURRENT_CALLS = 16
# The driver lists partitions down to the day level at most; executors list everything below.
_DRIVER_LISTING_DEPTH = 3


def map_concurrently(func: Callable[[T], R], items: Sequence[T]) -> list[R]:
    """Run an independent file system call for each item, using a thread pool when there are enough items."""
    if len(items) < MAX_CONCURRENT_CALLS:
        return [func(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, items))


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit partition discovery to one task per core. The overhead of a task per path exceeds the listing cost."""
    cores = str(spark.sparkContext.defaultParallelism)
    return setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
    )


def list_data_files(spark: SparkSession, table_path: str, depth: int) -> DataFrame:
    """List the ``partition``, ``file`` name and ``size`` of each file Spark would read, given ``depth`` partition levels."""
    storage = Storage(spark, table_path)
    prefixes = storage.partition_folders(
        table_path, min(depth - 1, _DRIVER_LISTING_DEPTH)
    )
    files = list_files(spark, storage.qualified(table_path), prefixes).filter(
        ~F.col("path").rlike(r"(^|/)[._]")
    )
    partition = F.regexp_extract("path", "(?s)(.*)/", 1)
    file_name = F.substring_index("path", "/", -1)
    return files.select(partition.alias("partition"), file_name.alias("file"), "size")


class Storage:
    """Wrapper around the Hadoop file system for ``root``. Used only for metadata operations and small control files."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List a directory's direct children, excluding hidden and marker files. Empty if the directory is missing."""
        if not self.exists(folder):
            return []
        names = map(
            posixpath.basename,
            self._paths_of(self._system.listStatus(self._path(folder))),
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def partition_folders(self, base_path: str, depth: int) -> list[str]:
        """List the ``name=value`` directories ``depth`` levels below ``base_path``, as relative paths."""
        if not depth:
            return [""]
        paths = self._paths_of(
            self._system.globStatus(self._path(base_path + "/[!._]*=*" * depth))
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        destination = self._path(target)
        if self._system.exists(destination):
            raise FileExistsError(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def merge(self, source: str, target: str) -> None:
        """Merge a tree of uniquely named files into ``target``, breadth-first. Each new subtree takes a single rename."""

        def move_or_list_children(subpath: str) -> list[str]:
            if not self.exists(target + subpath):
                self.move(source + subpath, target + subpath)
                return []
            if not self._system.getFileStatus(
                self._path(source + subpath)
            ).isDirectory():
                raise FileExistsError(target + subpath)
            return [f"{subpath}/{name}" for name in self.names(source + subpath)]

        pending = [""]
        while pending:
            pending = [
                subpath
                for children in map_concurrently(move_or_list_children, pending)
                for subpath in children
            ]

    def mark(self, path: str) -> None:
        """Create an empty marker file if it does not exist."""
        self._system.createNewFile(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = posixpath.join(posixpath.dirname(path), f"_{uuid.uuid4().hex}")
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _paths_of(self, statuses: Any) -> list[str]:
        """Return the paths of ``statuses``, concatenated in the JVM to avoid a Py4J call per entry."""
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )
