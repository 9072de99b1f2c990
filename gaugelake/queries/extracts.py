"""Helpers for reading the Parquet input extracts and creating scratch lakes for query output."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gaugelake.plans.loading import import_history
from gaugelake.runtime import new_output_path
from gaugelake.schemas import (
    BRONZE_COLUMNS,
    DOCUMENT_COLUMNS,
    NOTIFICATION_COLUMNS,
    READING_COLUMNS,
    SILVER_COLUMNS,
    to_ddl,
)
from gaugelake.sources.lake import Lake

DEVICE_PARTITIONS_CONF = "spark.gaugelake.deviceFolders"

EXTRACT_SCHEMAS = {
    "silver_history": SILVER_COLUMNS,
    "bronze_readings": BRONZE_COLUMNS,
    "bronze_files": {
        "upload_id": "bigint",
        "object_key": "string",
        "landed_at": "timestamp",
        "body": "string",
    },
    "summary_files": DOCUMENT_COLUMNS,
    "storage_notices": NOTIFICATION_COLUMNS,
    "reviewed_readings": {"review_id": "bigint"}
    | READING_COLUMNS
    | {"is_fault": "boolean"},
}


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` in ``folder`` with its declared schema."""
    return spark.read.schema(to_ddl(EXTRACT_SCHEMAS[name])).parquet(
        f"{folder}/{name}.parquet"
    )


def history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the typed historical readings from the silver extract."""
    return read_extract(spark, folder, "silver_history")


def read_raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw readings pending ingestion, with their batch hours."""
    return read_extract(spark, folder, "bronze_readings")


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake. Device partitioning is opt-in via session config, as it yields one file per 40 rows."""
    return Lake(
        spark,
        new_output_path(spark, "lake"),
        by_device=spark.conf.get(DEVICE_PARTITIONS_CONF, "false") == "true",
    )


def create_lake_with_history(spark: SparkSession, folder: str) -> Lake:
    """Create a scratch lake and load the history into its silver layer."""
    lake = create_scratch_lake(spark)
    import_history(lake, history(spark, folder))
    return lake


def generate_scratch_database_name() -> str:
    """Generate a unique database name."""
    return f"telemetry_{uuid.uuid4().hex}"
