"""Publish the dashboard datasets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.times import utc_date
from gaugelake.operators import reports
from gaugelake.operators.scoring import DEFAULT_ZSCORE_THRESHOLD, flag_anomalies
from gaugelake.schemas import METRIC_NAMES
from gaugelake.sources.lake import Lake
from gaugelake.sources.table import Table

_STATISTICS_SCHEMA = {"value_count": "bigint"} | dict.fromkeys(
    ("mean_value", "std_value", "min_value", "max_value"), "double"
)
LOCATION_MEANS_SCHEMA = {"location": "string", "reading_count": "bigint"} | {
    f"avg_{name}": "double" for name in METRIC_NAMES
}

DATASET_SCHEMAS = {
    "anomalies_over_time": {
        "grain": "string",
        "period_start": "timestamp",
        "reading_count": "bigint",
        "anomaly_count": "bigint",
    },
    "anomalies_by_device": {"device_id": "string", "anomaly_count": "bigint"},
    "metric_means_by_location": LOCATION_MEANS_SCHEMA,
    "summary_statistics": {"metric": "string"} | _STATISTICS_SCHEMA,
}
ROLLUP_SCHEMA = {
    "device_id": "string",
    "hour_start": "timestamp",
    "metric": "string",
    **_STATISTICS_SCHEMA,
    "first_value": "double",
    "last_value": "double",
    "event_date": "date",
}


def dataset(lake: Lake, name: str) -> Table:
    """Return the table for one of the four dashboard datasets."""
    return lake.table(f"dashboards/{name}", DATASET_SCHEMAS[name])


def refresh_dashboards(
    lake: Lake, readings: DataFrame, threshold: float = DEFAULT_ZSCORE_THRESHOLD
) -> None:
    """Overwrite all four datasets using two scans, one for the baselines and one for everything else."""
    for name, df in reports.build_dashboard_datasets(
        flag_anomalies(readings, threshold)
    ).items():
        dataset(lake, name).overwrite(df)


def describe_dashboards(lake: Lake) -> DataFrame:
    """Return each stored dataset's ``row_count`` and the number of anomalies, readings or values ``covered``."""
    coverage_cols = {
        "anomalies_over_time": F.when(F.col("grain") == "hour", F.col("anomaly_count")),
        "anomalies_by_device": F.col("anomaly_count"),
        "metric_means_by_location": F.col("reading_count"),
        "summary_statistics": F.col("value_count"),
    }

    def describe_dataset(name: str) -> DataFrame:
        total = F.coalesce(F.sum(coverage_cols[name]), F.lit(0)).alias("covered")
        return (
            dataset(lake, name)
            .read()
            .agg(F.lit(name).alias("dataset"), F.count("*").alias("row_count"), total)
        )

    return reduce(DataFrame.unionByName, map(describe_dataset, DATASET_SCHEMAS))


def hourly_rollup_table(lake: Lake) -> Table:
    """Return the table of hourly statistics per device and metric."""
    return lake.table(
        "device_hourly",
        ROLLUP_SCHEMA,
        ["event_date"],
        sort_by=("device_id", "hour_start"),
    )


def write_hourly_rollup(lake: Lake, readings: DataFrame) -> None:
    """Write the hourly rollup for complete days of readings, overwriting only those date partitions."""
    hourly_rollup_table(lake).replace(
        reports.build_device_hourly_rollup(readings).withColumn(
            "event_date", utc_date("hour_start")
        )
    )
