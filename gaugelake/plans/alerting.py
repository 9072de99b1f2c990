"""Jobs over multi-fleet summary documents: process notifications and upsert the fleet summary table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.times import utc_date
from gaugelake.operators.alerts import (
    with_alert_status,
    deduplicate_notifications,
    resolve_notification_versions,
)
from gaugelake.operators.skew import lookup_join
from gaugelake.operators.summaries import (
    find_invalid_versions,
    extract_hourly_counts,
    get_latest_counts,
    compute_document_totals,
)
from gaugelake.runtime import MeasuredFrame, checkpoint, measure
from gaugelake.schemas import BATCH_COLUMNS, VERDICT_COLUMNS, VERSION_COLUMNS
from gaugelake.sources.lake import Lake
from gaugelake.sources.table import Table

log = logging.getLogger(__name__)

NOTICE_VERDICT_SCHEMA = {
    "notice_id": "bigint",
    "bucket": "string",
    "object_key": "string",
    "version_id": "bigint",
    **VERDICT_COLUMNS,
    "sent_date": "date",
}
FLEET_SUMMARY_SCHEMA = {
    "bucket": "string",
    "proc_date": "string",
    "proc_hour": "string",
    "anomaly_count": "bigint",
    "version_id": "bigint",
    "written_at": "timestamp",
    **BATCH_COLUMNS,
}


def notice_verdicts(lake: Lake) -> Table:
    """Return the table of processed notifications, including failed ones."""
    return lake.table("notice_verdicts", NOTICE_VERDICT_SCHEMA, ["sent_date"])


def notice_alerts_table(lake: Lake) -> Table:
    """Return the table of notifications that raised an alert, for downstream message delivery."""
    return lake.table("alerts", NOTICE_VERDICT_SCHEMA, ["sent_date"])


def fleet_summary(lake: Lake) -> Table:
    """Return the table of latest counts per fleet and hour. Timestamps keep microseconds for last-write-wins ordering."""
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return lake.table(
        "fleet_summary",
        FLEET_SUMMARY_SCHEMA,
        BATCH_COLUMNS,
        format="json",
        options=options,
    )


def invalid_documents(lake: Lake) -> Table:
    """Return the table of document versions that a job failed to parse. Their totals of 0 may hide anomalies."""
    return lake.table("invalid_documents", VERSION_COLUMNS | {"date": "date"}, ["date"])


def broken_summaries(lake: Lake) -> Table:
    """Return the table holding the latest report of malformed summary documents."""
    return lake.table(
        "broken_summaries",
        VERSION_COLUMNS | {"problem": "string", "mended_by": "bigint"},
    )


def record_invalid_documents(lake: Lake, parsed_df: DataFrame) -> MeasuredFrame:
    """Checkpoint parsed documents, and append those with invalid JSON to :func:`invalid_documents` unless already recorded."""
    invalid_dates = F.collect_set(
        F.when(F.col("invalid"), utc_date("written_at").cast("string"))
    )
    measured = measure(parsed_df, invalid=F.count_if("invalid"), dates=invalid_dates)
    table = invalid_documents(lake)
    if measured.facts["invalid"]:
        log.warning(
            "%d documents are not valid JSON; %s names them all",
            measured.facts["invalid"],
            table.path,
        )
        table.recover()
        existing_ids = table.read(map(table.folder, measured.facts["dates"])).select(
            "version_id"
        )
        invalid_df = measured.frame.filter("invalid").withColumn(
            "date", utc_date("written_at")
        )
        table.append(invalid_df.join(existing_ids, "version_id", "anti"))
    return measured


def write_broken_summaries(lake: Lake, documents: DataFrame) -> None:
    """Overwrite :func:`broken_summaries` with every malformed version in ``documents``."""
    broken_summaries(lake).overwrite(find_invalid_versions(documents))


def process_notices(lake: Lake, notifications: DataFrame, documents: DataFrame) -> None:
    """Record a verdict for each unprocessed notification, and an alert for each ``ALERT`` verdict."""
    deduplicated = measure(deduplicate_notifications(notifications))
    object_keys = deduplicated.narrowed(
        deduplicated.frame.select("bucket", "object_key").distinct()
    )
    document_totals = record_invalid_documents(
        lake,
        compute_document_totals(
            lookup_join(documents, object_keys, ["bucket", "object_key"], "semi")
        ),
    )
    verdicts_df = with_alert_status(
        resolve_notification_versions(deduplicated.frame, document_totals.frame)
    ).withColumn("sent_date", utc_date("sent_at"))
    measured = measure(verdicts_df, failed=F.count_if(F.col("status") == "FAILED"))
    if measured.facts["failed"]:
        log.warning(
            "%d notices name a document that did not exist when they were sent",
            measured.facts["failed"],
        )

    # A redelivered notification keeps its send time, so only these date partitions can hold an earlier verdict.
    partitions = notice_verdicts(lake).folders_of(measured.frame)
    alerts_df = measured.frame.filter(F.col("status") == "ALERT")
    for table, df in (
        (notice_alerts_table(lake), alerts_df),
        (notice_verdicts(lake), measured.frame),
    ):
        table.recover()
        table.append(
            df.join(table.read(partitions).select("notice_id"), "notice_id", "anti")
        )


def upsert_summaries(lake: Lake, documents: DataFrame) -> None:
    """Upsert documents into the fleet summary, rewriting only the affected hours. Each version must appear only once."""
    table = fleet_summary(lake)
    partition_cols = {"dt": F.col("proc_date"), "hour": F.col("proc_hour")}
    table.recover()
    updates_df = checkpoint(
        get_latest_counts(extract_hourly_counts(documents)).withColumns(partition_cols)
    )
    partitions = table.folders_of(updates_df)
    table.replace(
        get_latest_counts(table.read(partitions).unionByName(updates_df)).withColumns(
            partition_cols
        ),
        partitions,
    )
