"""Register the lake's layers as external tables that analysts can query by name."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from functools import partial, reduce
from itertools import islice
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.runtime import checkpoint, measure, run_actions_concurrently
from gaugelake.schemas import SILVER_COLUMNS, SUMMARY_COLUMNS, Columns, to_ddl
from gaugelake.sources.lake import Lake
from gaugelake.sources.storage import list_data_files
from gaugelake.sources.table import Table

log = logging.getLogger(__name__)

DEFAULT_DATABASE = "telemetry"
SILVER_EVENTS = "silver_events"
GOLD_ANOMALIES = "gold_anomalies"
GOLD_SUMMARY = "gold_summary"

_PARTITIONS_PER_STATEMENT = 5_000
# Maps each partition change type to its ALTER TABLE action and clause separator.
_ALTERATIONS = {
    "dropped": ("DROP IF EXISTS", ", "),
    "added": ("ADD IF NOT EXISTS", " "),
}
# Table property prefix. Followed by a day's path, it keys the checksum of that day's registered partitions.
_REGISTERED = "gaugelake.registered."
# Above this many changed days, one full SHOW PARTITIONS is cheaper than one query per day.
_DAYS_ASKED_SINGLY = 64


def table_name(database: str, name: str) -> str:
    """Return the quoted, fully qualified table name."""
    return f"{_quote_identifier(database)}.{_quote_identifier(name)}"


def register_tables(
    lake: Lake, database: str = DEFAULT_DATABASE, changes_only: bool = False
) -> None:
    """Create the silver, gold and summary tables and register their partitions. Idempotent.

    Silver and gold expose only the ten silver columns; lineage and scores remain in the files.
    With ``changes_only``, use :func:`register_changes` instead of a full :func:`repair_partitions`.
    """
    layers = [
        (lake.silver, database, SILVER_EVENTS, SILVER_COLUMNS),
        (lake.gold, database, GOLD_ANOMALIES, SILVER_COLUMNS),
        (lake.summary, database, GOLD_SUMMARY, SUMMARY_COLUMNS),
    ]
    run_actions_concurrently(
        *(partial(declare_table, *layer, changes_only) for layer in layers)
    )


def declare_table(
    table: Table, database: str, name: str, columns: Columns, changes_only: bool = False
) -> str:
    """Create an external table and its database if missing, register its partitions and return its qualified name.

    Raises ``ValueError`` if the table already exists at another location, since queries would read the wrong lake.
    """
    table.check_finished()
    spark = table.spark
    qualified = table_name(database, name)
    location = table.storage.qualified(table.path)
    warehouse = table.storage.qualified(f"{table.root}/_warehouse/{database}")
    table.storage.make_folder(location)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(warehouse)}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified} ({to_ddl(columns)}) USING {table.format} "
        f"PARTITIONED BY ({', '.join(map(_quote_identifier, table.partitions))}) LOCATION {_quote_literal(location)}"
    )
    catalog_location = _describe_table(spark, qualified)["location"]
    if table.storage.qualified(catalog_location) != location:
        raise ValueError(
            f"{qualified} is already declared over {catalog_location}, not over {location}"
        )
    sync_partitions = register_changes if changes_only else repair_partitions
    sync_partitions(spark, qualified)
    return qualified


def repair_partitions(spark: SparkSession, qualified: str) -> DataFrame:
    """Add partitions that have data files to the catalog and drop those that have none. No files are modified.

    The table is listed on the executors and joined with a single catalog query. Only the differences
    are fetched to the driver and applied, thousands per statement. The result marks each
    ``partition``, a map from column name to string value, as ``added``, ``dropped`` or ``kept``.
    """
    described = _describe_table(spark, qualified)
    _update_checksums(spark, qualified, dict.fromkeys(_get_checksums(described)))
    return _reconcile(
        qualified,
        spark.sql(f"SHOW PARTITIONS {qualified}"),
        _find_nonempty_partitions(spark, described),
    )


def register_changes(spark: SparkSession, qualified: str) -> list[str]:
    """Repair only the days whose partitions changed since the last call, and return those days.

    Catalog results pass through the driver, and a year of data from a large fleet is millions of
    partitions. A checksum of each day's partitions is therefore stored in the table properties, and the
    catalog is only queried for days whose listing no longer matches. Checksums are invalidated while their
    days are updated, so the next call recovers from an interrupted run. Partitions altered manually in an
    otherwise unchanged day require :func:`repair_partitions`.
    """
    described = _describe_table(spark, qualified)
    day = F.substring_index(
        "partition", "/", described["partition_columns"].index("hour")
    )
    present = checkpoint(_find_nonempty_partitions(spark, described))
    stored_checksums = _get_checksums(described)
    checksums = dict(
        present.groupBy(day).agg(F.hex(F.bit_xor(F.xxhash64("partition")))).collect()
    )
    changed_days = sorted(
        folder
        for folder in checksums | stored_checksums
        if checksums.get(folder) != stored_checksums.get(folder)
    )
    if stored_checksums and not changed_days:
        spark.catalog.refreshTable(qualified)
        return changed_days

    queries = [f"SHOW PARTITIONS {qualified}"]
    if stored_checksums:
        _update_checksums(spark, qualified, dict.fromkeys(changed_days, "unknown"))
        present = present.filter(day.isin(changed_days))
        if len(changed_days) <= _DAYS_ASKED_SINGLY:
            queries = [
                f"SHOW PARTITIONS {qualified} {_partition_spec(folder)}"
                for folder in changed_days
            ]
    registered = reduce(DataFrame.union, map(spark.sql, queries))
    _reconcile(
        qualified,
        registered.filter(day.isin(changed_days)) if stored_checksums else registered,
        present,
    )
    _update_checksums(
        spark, qualified, {folder: checksums.get(folder) for folder in changed_days}
    )
    return changed_days


def _find_nonempty_partitions(
    spark: SparkSession, described: Mapping[str, Any]
) -> DataFrame:
    """Return each ``partition`` that contains at least one data file."""
    columns = described["partition_columns"]
    partitions = (
        list_data_files(spark, described["location"], len(columns))
        .select("partition")
        .distinct()
    )
    return partitions.filter(
        F.regexp_replace("partition", "=[^/]+", "") == "/".join(columns)
    )


def _get_checksums(described: Mapping[str, Any]) -> dict[str, str]:
    properties = described.get("table_properties", {}).items()
    return {
        key.removeprefix(_REGISTERED): value
        for key, value in properties
        if key.startswith(_REGISTERED)
    }


def _update_checksums(
    spark: SparkSession, qualified: str, days: Mapping[str, str | None]
) -> None:
    """Set each day's checksum property, or unset it if the day has no checksum."""
    properties = {
        _quote_literal(_REGISTERED + day): checksum for day, checksum in days.items()
    }
    if to_set := [
        f"{key} = {_quote_literal(checksum)}"
        for key, checksum in properties.items()
        if checksum
    ]:
        spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ({', '.join(to_set)})")
    if to_unset := [key for key, checksum in properties.items() if not checksum]:
        spark.sql(
            f"ALTER TABLE {qualified} UNSET TBLPROPERTIES IF EXISTS ({', '.join(to_unset)})"
        )


def _reconcile(qualified: str, registered: DataFrame, present: DataFrame) -> DataFrame:
    """Add partitions found only in storage (``present``) and drop those found only in the catalog (``registered``)."""
    spark = present.sparkSession
    in_catalog = registered.withColumn("before", F.lit(True))
    joined = in_catalog.join(
        present.withColumn("after", F.lit(True)), "partition", "full"
    )
    change = (
        F.when(F.col("before") & F.col("after"), "kept")
        .when(F.col("after"), "added")
        .otherwise("dropped")
    )
    diff = measure(
        joined.select("partition", change.alias("change")),
        changes=F.collect_set("change"),
    )

    for change_type in sorted(_ALTERATIONS.keys() & set(diff.facts["changes"])):
        action, separator = _ALTERATIONS[change_type]
        pending = diff.frame.filter(F.col("change") == change_type).toLocalIterator()
        while clauses := [
            _partition_spec(row.partition)
            for row in islice(pending, _PARTITIONS_PER_STATEMENT)
        ]:
            spark.sql(f"ALTER TABLE {qualified} {action} {separator.join(clauses)}")
            log.info(
                "catalog: %s %d partitions of %s", change_type, len(clauses), qualified
            )
    spark.catalog.refreshTable(qualified)
    return diff.frame.withColumn(
        "partition", F.str_to_map("partition", F.lit("/"), F.lit("="))
    )


def _describe_table(spark: SparkSession, qualified: str) -> dict[str, Any]:
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {qualified} AS JSON").collect()[0][0]
    )


def _partition_spec(folder: str) -> str:
    pairs = (segment.split("=", 1) for segment in folder.split("/"))
    return f"PARTITION ({', '.join(f'{_quote_identifier(name)} = {_quote_literal(unquote(value))}' for name, value in pairs)})"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    """Return a SQL string literal. The brace in ``${name}`` is escaped to prevent Spark's variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )
