"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The exact operators define a word as any run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class PassthroughFrame:
    """Wrap a DataFrame, giving its columns positional aliases to avoid name collisions with working columns."""

    def __init__(self, df: DataFrame, **working_cols: Column) -> None:
        self._names = {f"_carried_{i}": name for i, name in enumerate(df.columns)}
        self.frame = df.select("*", *working_cols.values()).toDF(
            *self._names, *working_cols
        )

    def without(self, name: str) -> DataFrame:
        """Return the DataFrame without an original column that an output will replace."""
        return self.frame.drop(
            *(
                alias
                for alias, original in self._names.items()
                if original.lower() == name.lower()
            )
        )

    def restore(self, df: DataFrame, **outputs: Column) -> DataFrame:
        """Restore the names of the original columns left in the derived ``df``, and append ``outputs``."""
        replaced = {name.lower() for name in outputs}
        present = set(df.columns)
        names = {alias: name for alias, name in self._names.items() if alias in present}
        original_cols = [
            F.col(alias).alias(name)
            for alias, name in names.items()
            if name.lower() not in replaced
        ]
        return df.select(
            *original_cols, *(value.alias(name) for name, value in outputs.items())
        )


def sanitize_utf8(col_name: str) -> Column:
    """Cast a column to string and replace malformed UTF-8, which Arrow rejects, with U+FFFD."""
    return F.make_valid_utf8(F.col(col_name).cast("string"))


def digest(value: Column) -> Column:
    """Return the first 16 bytes of a value's SHA-256 as a compact shuffle key. Null maps to an empty digest."""
    return F.coalesce(
        F.unhex(F.substring(F.sha2(value.cast("binary"), 256), 1, 32)), F.lit(b"")
    )


def seeded_random_ints(seed: int, row_id: Column, count: int) -> list[Column]:
    """Derive up to eight unsigned 32-bit integers from the SHA-256 of ``<seed>:<row_id>``. A null id counts as empty."""
    hashed = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.coalesce(row_id.cast("string"), F.lit(""))), 256
    )
    return [
        F.conv(F.substring(hashed, 8 * i + 1, 8), 16, 10).cast("long")
        for i in range(count)
    ]


def integers(values: Iterable[int]) -> Column:
    """Build a constant integer array of any length without a separate JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def expose_package_to_workers(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH``, in case it is neither installed nor in ``--py-files``."""
    environment = spark.sparkContext.environment
    package_root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if package_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, package_root])
