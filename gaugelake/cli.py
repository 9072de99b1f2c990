"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from gaugelake.functions.times import format_utc_timestamp
from gaugelake.operators.scoring import DEFAULT_ZSCORE_THRESHOLD
from gaugelake.plans import (
    audit,
    corrections,
    dashboards,
    gold,
    hourly,
    loading,
    maintenance,
    manifest,
)
from gaugelake.queries.registry import named_queries
from gaugelake.schemas import BRONZE_COLUMNS, to_ddl
from gaugelake.session import build_session
from gaugelake.sources import bronze, catalog
from gaugelake.sources.lake import BatchHour, Lake
from gaugelake.streaming.silver import clean_new_files, follow_notices

_BATCH_HOUR = {"type": BatchHour.parse, "metavar": "yyyy-MM-ddTHH"}

ARGUMENTS = {
    "root": {"help": "the lake's folder or URI"},
    "raw": {"help": "Parquet with the six raw text columns, dt and hour"},
    "devices": {"nargs": "+", "help": "device ids, compared exactly"},
    "hours": _BATCH_HOUR
    | {"nargs": "*", "help": "the batch hours to look at; all by default"},
    "before": _BATCH_HOUR | {"help": "the first batch hour that is not sealed"},
    "name": {"choices": sorted(named_queries()), "metavar": "name"},
    "folder": {"help": "a folder of Parquet extracts"},
    "--batch-hour": _BATCH_HOUR
    | {"help": "raw is a CSV file, or a folder of them, for this batch hour"},
    "--append-run": {
        "type": int,
        "help": "keep gold as a log, and append this run's anomalies to it",
    },
    "--no-device-folders": {
        "action": "store_true",
        "help": "file a new lake's readings by event hour only",
    },
    "--loaded-only": {
        "action": "store_true",
        "help": "leave out silver's rows that name no file",
    },
    "--threshold": {
        "type": float,
        "default": DEFAULT_ZSCORE_THRESHOLD,
        "help": "deviations beyond which a value is flagged",
    },
    "--database": {"default": catalog.DEFAULT_DATABASE},
    "--every": {
        "help": 'keep running and look again at this interval, such as "1 minute"'
    },
    "--landed-only": {
        "action": "store_true",
        "help": "follow the log of landed files instead of listing bronze",
    },
    "--keep-days": {"type": int, "required": True},
    "--today": {
        "type": date.fromisoformat,
        "help": "count back from this date, not from silver's newest",
    },
    "--output": {
        "help": "a new folder for the result as Parquet; without it a few rows are shown"
    },
}
LAKE_ARGUMENTS = ("root", "--no-device-folders")

CommandHandler = Callable[[Namespace], None]
COMMANDS: dict[str, tuple[CommandHandler, Sequence[str]]] = {}


def command(*argument_names: str) -> Callable[[CommandHandler], CommandHandler]:
    """Register a `<name>_command` function as subcommand `<name>`, using its docstring as the help text."""

    def register(handler: CommandHandler) -> CommandHandler:
        COMMANDS[handler.__name__.removesuffix("_command")] = handler, argument_names
        return handler

    return register


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="gaugelake", description="Sensor telemetry jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, argument_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for argument_name in argument_names:
            subparser.add_argument(argument_name, **ARGUMENTS[argument_name])
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gaugelake").setLevel(logging.INFO)
    options.action(options)


def _build_lake(options: Namespace) -> Lake:
    return Lake(
        build_session(),
        options.root,
        by_device=False if options.no_device_folders else None,
    )


def _raw(options: Namespace) -> DataFrame:
    return build_session().read.schema(to_ddl(BRONZE_COLUMNS)).parquet(options.raw)


def _files(options: Namespace) -> DataFrame:
    return bronze.load_csv_files(build_session(), [options.raw], options.batch_hour)


@command(*LAKE_ARGUMENTS, "raw", "--batch-hour", "--database", "--threshold")
def run_command(options: Namespace) -> None:
    """Run the full hourly pipeline on raw readings or CSV files and print the result."""
    run_pipeline, read_source = (
        (hourly.run_uploads, _files)
        if options.batch_hour
        else (hourly.run_hourly, _raw)
    )
    result = run_pipeline(
        _build_lake(options), read_source(options), options.database, options.threshold
    )
    print(result.status, result.anomalies)


@command(*LAKE_ARGUMENTS, "raw", "--batch-hour")
def land_command(options: Namespace) -> None:
    """Write raw readings to bronze as CSV, or copy existing CSV files to bronze."""
    land, read_source = (
        (bronze.land_files, _files) if options.batch_hour else (loading.land, _raw)
    )
    land(_build_lake(options), read_source(options))


@command(*LAKE_ARGUMENTS, "hours")
def silver_command(options: Namespace) -> None:
    """Incrementally load new or changed data from bronze batch hours into silver."""
    loading.run_silver(_build_lake(options), options.hours or None)


@command(*LAKE_ARGUMENTS, "--every", "--landed-only")
def follow_command(options: Namespace) -> None:
    """Clean bronze files added or replaced since the last run and stream them into silver."""
    follow = follow_notices if options.landed_only else clean_new_files
    follow(_build_lake(options), every=options.every).awaitTermination()


@command(*LAKE_ARGUMENTS, "--threshold", "--append-run")
def gold_command(options: Namespace) -> None:
    """Score silver readings, overwrite or append to gold, and overwrite the summary."""
    if options.append_run is None:
        gold.run_gold(_build_lake(options), options.threshold)
    else:
        gold.append_gold(_build_lake(options), options.append_run, options.threshold)


@command(*LAKE_ARGUMENTS, "--database")
def catalog_command(options: Namespace) -> None:
    """Register the SQL tables in the catalog and print the five latest summary rows."""
    lake = _build_lake(options)
    catalog.register_tables(lake, options.database)
    for row in hourly.validate_summary(lake.spark, options.database):
        print(*row)


@command(*LAKE_ARGUMENTS, "--threshold")
def dashboards_command(options: Namespace) -> None:
    """Rebuild the four dashboard datasets."""
    lake = _build_lake(options)
    dashboards.refresh_dashboards(lake, lake.readings(), options.threshold)


@command(*LAKE_ARGUMENTS, "raw")
def quarantine_command(options: Namespace) -> None:
    """Quarantine the raw rows rejected during cleaning."""
    loading.quarantine(_build_lake(options), _raw(options))


@command(*LAKE_ARGUMENTS, "raw")
def upsert_command(options: Namespace) -> None:
    """Upsert resent and corrected readings into silver."""
    corrections.upsert(_build_lake(options), _raw(options))


@command(*LAKE_ARGUMENTS)
def deduplicate_command(options: Namespace) -> None:
    """Remove duplicate readings from silver."""
    maintenance.deduplicate(_build_lake(options))


@command(*LAKE_ARGUMENTS)
def compact_command(options: Namespace) -> None:
    """Compact small files in silver."""
    maintenance.compact(_build_lake(options))


@command(*LAKE_ARGUMENTS, "--keep-days", "--today")
def archive_command(options: Namespace) -> None:
    """Move silver partitions older than the retention period to the archive."""
    maintenance.archive_old_days(_build_lake(options), options.keep_days, options.today)


@command(*LAKE_ARGUMENTS, "before")
def seal_command(options: Namespace) -> None:
    """Seal batch hours before the cutoff so their loaded readings are retained when the bronze files expire."""
    loading.seal_bronze(_build_lake(options), options.before)


@command(*LAKE_ARGUMENTS)
def manifest_command(options: Namespace) -> None:
    """Restore missing manifest entries from the stored readings and print the number restored."""
    print(manifest.repair_manifest(_build_lake(options)))


@command(*LAKE_ARGUMENTS, "devices")
def purge_command(options: Namespace) -> None:
    """Purge devices from silver, the archive and gold, update the summary, and block them from future loads."""
    maintenance.purge_devices(_build_lake(options), options.devices)


@command(*LAKE_ARGUMENTS, "--threshold", "--loaded-only")
def audit_command(options: Namespace) -> None:
    """Reconcile each layer with its upstream layer, print hours with missing or surplus rows, and fail if any exist."""
    audit_df = audit.audit(_build_lake(options), options.threshold, options.loaded_only)
    discrepancies = sorted(
        audit_df.withColumn("hour_start", format_utc_timestamp("hour_start")).collect()
    )
    for layer, hour, missing, surplus in discrepancies:
        print(f"{layer} {hour}: {missing} missing, {surplus} surplus")
    if discrepancies:
        raise SystemExit(1)


@command(*LAKE_ARGUMENTS)
def columns_command(options: Namespace) -> None:
    """Print the columns that uploads added to silver and the number of values in each."""
    for column_name, value_count in loading.count_added_columns(
        _build_lake(options)
    ).items():
        print(column_name, value_count)


@command()
def queries_command(options: Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


@command("name", "folder", "--output")
def query_command(options: Namespace) -> None:
    """Run a named query on a folder of Parquet extracts."""
    result_df = named_queries()[options.name](build_session(), options.folder)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)
