"""Deterministic random draws based on a seed and row content, independent of partitioning and task retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 53


def uniform(seed: int, salt: str, row_key: Column) -> Column:
    """Return a uniform value in [0, 1). Draws with different salts are independent."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{seed}/{salt}"), row_key), 64 - _BITS
    )
    return bits / float(2**_BITS)


def choice(options: Sequence[float], draw: Column) -> Column:
    """Select one of ``options``, each with equal probability given a uniform ``draw``."""
    return F.get(
        F.array(*map(F.lit, options)), F.floor(draw * len(options)).cast("int")
    )
