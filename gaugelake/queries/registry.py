"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugelake.queries import (
    alerts,
    detection,
    gold,
    health,
    learning,
    loading,
    maintenance,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            loading,
            gold,
            alerts,
            detection,
            health,
            maintenance,
            streams,
            learning,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
