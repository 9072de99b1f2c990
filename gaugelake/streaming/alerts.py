"""Streaming jobs over summary documents and their event notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugelake.functions.times import add_seconds, utc_date
from gaugelake.operators.alerts import (
    NOTIFICATION_WINDOW_SECONDS,
    COOLDOWN_SECONDS,
    with_alert_status,
    deduplicate_notifications,
    notice_slots,
    throttle,
    unannounced,
)
from gaugelake.operators.summaries import compute_document_totals
from gaugelake.plans.alerting import record_invalid_documents
from gaugelake.runtime import checkpoint, measure
from gaugelake.schemas import VERDICT_COLUMNS, VERSION_COLUMNS
from gaugelake.sources.lake import Lake
from gaugelake.sources.table import Table
from gaugelake.streaming.runner import start_stream

DATE_COLUMNS = {"date": "date"}
DECISION_COLUMNS = (
    VERSION_COLUMNS
    | VERDICT_COLUMNS
    | {"action": "string", "sent_version_id": "bigint"}
    | DATE_COLUMNS
)
NOTIFICATION_SLOT_COLUMNS = {
    "bucket": "string",
    "object_key": "string",
    "slot": "bigint",
    "first_sent": "timestamp",
    "last_sent": "timestamp",
    **DATE_COLUMNS,
}


def document_verdicts_table(lake: Lake) -> Table:
    """Return the table of alert statuses per document version, with an ``invalid`` flag for invalid JSON."""
    return lake.table(
        "document_alerts",
        VERSION_COLUMNS | VERDICT_COLUMNS | {"invalid": "boolean"} | DATE_COLUMNS,
        DATE_COLUMNS,
    )


def throttle_decisions(lake: Lake) -> Table:
    """Return the table of all documents that triggered an alert, whether sent or suppressed."""
    return lake.table("throttle_decisions", DECISION_COLUMNS, DATE_COLUMNS)


def sent_alerts(lake: Lake) -> Table:
    """Return the table of alerts that were not suppressed by throttling."""
    return lake.table("sent_alerts", DECISION_COLUMNS, DATE_COLUMNS)


def unnotified_documents_table(lake: Lake) -> Table:
    """Return the table of documents with no matching notification so far."""
    return lake.table("unannounced", VERSION_COLUMNS | DATE_COLUMNS, DATE_COLUMNS)


def judge_documents(
    lake: Lake, documents: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each document's alert status to :func:`document_verdicts_table`."""
    table = document_verdicts_table(lake)

    def process_batch(batch: DataFrame, idempotency_key: str) -> None:
        if not table.has(idempotency_key):
            verdicts_df = with_alert_status(
                record_invalid_documents(lake, compute_document_totals(batch)).frame
            )
            table.append(
                verdicts_df.withColumn("date", utc_date("written_at")),
                [idempotency_key],
            )

    return start_stream(lake, "judge_documents", documents, process_batch, every)


def throttle_alerts(
    lake: Lake,
    documents: DataFrame,
    quiet: int = COOLDOWN_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Send at most one alert per fleet every ``quiet`` seconds. Documents must arrive in write order.

    The sent alerts table holds the throttle state, and only the dates overlapping the cooldown period
    are read. It is committed last, so a replayed batch sees the same state.
    """
    decisions_table = throttle_decisions(lake)
    sent_table = sent_alerts(lake)

    def process_batch(batch: DataFrame, idempotency_key: str) -> None:
        if sent_table.has(idempotency_key):
            return
        alerts_df = (
            with_alert_status(compute_document_totals(batch))
            .filter(F.col("status") == "ALERT")
            .withColumn("date", utc_date("written_at"))
        )
        alerts = measure(
            alerts_df, since=F.min(utc_date(add_seconds("written_at", -quiet)))
        )
        if alerts.rows:
            decisions_df = throttle(
                alerts.frame,
                sent_table.read().filter(F.col("date") >= alerts.facts["since"]),
                quiet,
            )
            decisions_table.append_once(decisions_df, idempotency_key)
            sent_table.append(
                decisions_df.filter(F.col("action") == "SENT"), [idempotency_key]
            )

    return start_stream(lake, "throttle_alerts", documents, process_batch, every)


def match_notices(
    lake: Lake,
    documents: DataFrame,
    notifications: DataFrame,
    window_seconds: int = NOTIFICATION_WINDOW_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Track documents with no notification within ``window_seconds`` of writing in :func:`unnotified_documents_table`.

    The window must not exceed one day. Either side can be arbitrarily late, so a stream-stream join could
    never evict its state or emit unmatched rows. Unmatched documents and aggregated notifications are
    stored in date-partitioned tables instead, and each batch reprocesses only the dates it can affect.
    """
    unmatched_table = unnotified_documents_table(lake)
    slots_table = lake.table("notice_slots", NOTIFICATION_SLOT_COLUMNS, DATE_COLUMNS)

    def process_batch(batch: DataFrame, idempotency_key: str) -> None:
        if unmatched_table.has(idempotency_key):
            return
        new_documents_df = batch.filter("is_document").select(
            *VERSION_COLUMNS, utc_date("written_at").alias("date")
        )
        slots_df = checkpoint(
            notice_slots(
                deduplicate_notifications(batch.filter("NOT is_document")),
                window_seconds,
            )
        )
        slots_table.append_once(
            slots_df.withColumn("date", utc_date("first_sent")), idempotency_key
        )

        window_dates = F.explode(
            F.array(
                utc_date(add_seconds("first_sent", -window_seconds)),
                utc_date("last_sent"),
            )
        ).alias("date")
        affected_dates_df = checkpoint(
            new_documents_df.select("date")
            .union(slots_df.select(window_dates))
            .distinct()
        )
        partitions = unmatched_table.folders_of(affected_dates_df)
        adjacent_dates = F.explode(
            F.sequence(F.date_sub("date", 1), F.date_add("date", 1))
        ).alias("date")
        slot_partitions = slots_table.folders_of(
            affected_dates_df.select(adjacent_dates)
        )
        unmatched_df = unannounced(
            unmatched_table.read(partitions).unionByName(new_documents_df),
            slots_table.read(slot_partitions),
            window_seconds,
        )
        unmatched_table.replace(unmatched_df, partitions, [idempotency_key])

    combined_df = documents.select(
        *VERSION_COLUMNS, F.lit(True).alias("is_document")
    ).unionByName(
        notifications.withColumn("is_document", F.lit(False)), allowMissingColumns=True
    )
    return start_stream(lake, "match_notices", combined_df, process_batch, every)
