"""Alerting logic: status evaluation, matching notifications to documents, and throttling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.moments import zscore
from gaugelake.functions.times import HOUR, MINUTE, add_seconds, time_bucket, slot_start
from gaugelake.operators.cleaning import clean
from gaugelake.operators.detectors import score_by_batch
from gaugelake.operators.scoring import (
    DEFAULT_ZSCORE_THRESHOLD,
    compute_device_moments,
    is_anomalous,
)
from gaugelake.operators.skew import lookup_join, add_running_max
from gaugelake.runtime import checkpoint, measure
from gaugelake.schemas import BATCH_COLUMNS

ALERT_SUBJECT = "Sensor anomaly alert"
COOLDOWN_SECONDS = 6 * HOUR
NOTIFICATION_WINDOW_SECONDS = 10 * MINUTE


def status(anomaly_count: Column) -> Column:
    """Return ``ALERT`` for a positive count, ``FAILED`` for a null count, and ``OK`` otherwise."""
    return (
        F.when(anomaly_count > 0, "ALERT")
        .when(anomaly_count <= 0, "OK")
        .otherwise("FAILED")
    )


def with_alert_status(totals_df: DataFrame) -> DataFrame:
    """Add a ``status`` based on each document's ``anomalies``, plus a ``subject`` and ``message`` for alerts only."""
    is_alert = F.col("anomalies") > 0
    message = F.format_string(
        "%d anomalies detected in %s/%s", "anomalies", "bucket", "object_key"
    )
    return totals_df.withColumns(
        {
            "status": status(F.col("anomalies")),
            "subject": F.when(is_alert, ALERT_SUBJECT),
            "message": F.when(is_alert, message),
        }
    )


def evaluate_batch_alerts(
    raw: DataFrame, history: DataFrame, threshold: float = DEFAULT_ZSCORE_THRESHOLD
) -> DataFrame:
    """Compute each hourly batch's alert status from its own rows, scored as that hour's run would have scored them."""
    scored_df = score_by_batch(
        clean(raw), compute_device_moments(history), own_batch=True
    )
    flagged_df = scored_df.select(
        *BATCH_COLUMNS, is_anomalous(threshold).alias("is_anomaly")
    )
    # Union the raw batch keys so that a batch whose rows were all dropped still gets a status.
    padded_df = flagged_df.unionByName(
        raw.select(*BATCH_COLUMNS), allowMissingColumns=True
    )
    counts_df = padded_df.groupBy(*BATCH_COLUMNS).agg(
        F.count("is_anomaly").alias("kept_rows"),
        F.count_if("is_anomaly").alias("anomalies"),
    )
    return counts_df.withColumn("status", status(F.col("anomalies")))


def detect_surges(
    flagged_df: DataFrame,
    trailing_hours: int = 24,
    threshold: float = DEFAULT_ZSCORE_THRESHOLD,
) -> DataFrame:
    """Flag event hours whose anomaly rate is significantly above that of the trailing window.

    A large fleet has anomalies every hour, so alerting on any anomaly would only be noise. ``surge_score``
    is the binomial z-score relative to ``expected_count``, or 0 if the trailing window has no readings.
    The trailing rate is smoothed with a pseudocount of 0.5, so a window with no anomalies has non-zero variance.
    """
    hourly_df = flagged_df.groupBy(
        slot_start("event_time", HOUR).alias("hour_start")
    ).agg(F.count("*").alias("readings"), F.count_if("is_anomaly").alias("anomalies"))
    is_current_hour = F.col("ahead") == 0
    trailing_sums = [
        F.sum(F.when(~is_current_hour, F.col(name)))
        for name in ("anomalies", "readings")
    ]
    rates_df = (
        hourly_df.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(trailing_hours)))
        )
        .groupBy(add_seconds("hour_start", F.col("ahead") * HOUR).alias("hour_start"))
        .agg(
            F.sum(F.when(is_current_hour, F.col("readings"))).alias("reading_count"),
            F.sum(F.when(is_current_hour, F.col("anomalies"))).alias("anomaly_count"),
            ((trailing_sums[0] + 0.5) / (trailing_sums[1] + 1)).alias("rate"),
        )
        .dropna(subset=["reading_count"])
    )
    expected_count = F.col("reading_count") * F.col("rate")
    surge_score = zscore(
        F.col("anomaly_count"),
        expected_count,
        F.sqrt(expected_count * (1 - F.col("rate"))),
    )
    surge_status = F.when(surge_score > threshold, "ALERT").otherwise("OK")
    return rates_df.withColumns(
        {
            "expected_count": expected_count,
            "surge_score": surge_score,
            "status": surge_status,
        }
    ).drop("rate")


def deduplicate_notifications(notifications: DataFrame) -> DataFrame:
    """Deduplicate redelivered notifications and extract the document key from each one's first record."""
    first_record = F.get("records", 0)
    document_columns = (
        first_record["bucket"].alias("bucket"),
        first_record["object_key"].alias("object_key"),
    )
    return notifications.select("notice_id", "sent_at", *document_columns).distinct()


def resolve_notification_versions(
    notifications: DataFrame, totals_df: DataFrame
) -> DataFrame:
    """As-of join :func:`deduplicate_notifications` output to each document's ``version_id`` and ``anomalies`` at send time.

    Versions and notifications are unioned into one timeline per key and the latest version is forward-filled,
    which avoids a many-to-many join on hot keys with frequent writes and notifications.
    """
    document_key = F.struct("bucket", "object_key").alias("document")
    write_events = totals_df.select(
        document_key,
        F.col("written_at").alias("at"),
        F.lit(False).alias("is_notice"),
        F.col("version_id").alias("id"),
        F.struct("written_at", "version_id", "anomalies").alias("version"),
    )
    notification_events = notifications.select(
        document_key,
        F.col("sent_at").alias("at"),
        F.lit(True).alias("is_notice"),
        F.col("notice_id").alias("id"),
    )
    timeline_df = write_events.unionByName(
        notification_events, allowMissingColumns=True
    )
    resolved_df = add_running_max(
        timeline_df, ["document"], ["at", "is_notice", "id"], "version"
    ).filter("is_notice")
    return resolved_df.select(
        F.col("id").alias("notice_id"),
        F.col("at").alias("sent_at"),
        "document.*",
        "version_so_far.version_id",
        "version_so_far.anomalies",
    )


def notice_slots(
    notifications: DataFrame, window_seconds: int = NOTIFICATION_WINDOW_SECONDS
) -> DataFrame:
    """Aggregate the first and last send time per document and time slot, which is all :func:`unannounced` needs."""
    valid_df = notifications.dropna(subset=["bucket", "object_key"])
    return valid_df.groupBy(
        "bucket", "object_key", time_bucket("sent_at", window_seconds).alias("slot")
    ).agg(F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent"))


def unannounced(
    documents: DataFrame,
    slots_df: DataFrame,
    window_seconds: int = NOTIFICATION_WINDOW_SECONDS,
) -> DataFrame:
    """Return documents with no notification between ``written_at`` and ``window_seconds`` later, inclusive.

    The window covers the rest of the document's time slot and the start of the next, so it is enough to
    check the last notification of the current slot and the first notification of the next slot.
    """
    join_keys = ["bucket", "object_key", "slot"]
    current_slot_df = slots_df.select(*join_keys, "last_sent")
    next_slot_df = slots_df.withColumn("slot", F.col("slot") - 1).select(
        *join_keys, "first_sent"
    )
    boundaries_df = (
        current_slot_df.unionByName(next_slot_df, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(
            F.max("last_sent").alias("last_sent"),
            F.min("first_sent").alias("next_sent"),
        )
    )
    has_notification = (F.col("last_sent") >= F.col("written_at")) | (
        F.col("next_sent") <= add_seconds("written_at", window_seconds)
    )
    joined_df = lookup_join(
        documents.withColumn("slot", time_bucket("written_at", window_seconds)),
        boundaries_df,
        join_keys,
    )
    return joined_df.filter(~F.coalesce(has_notification, F.lit(False))).select(
        *documents.columns
    )


def throttle(
    alerts: DataFrame,
    previously_sent: DataFrame,
    cooldown_seconds: int = COOLDOWN_SECONDS,
    lookahead: int = 200,
) -> DataFrame:
    """Mark each alert ``SENT`` or ``SUPPRESSED`` so that a fleet's sent alerts are at least ``cooldown_seconds`` apart.

    ``sent_version_id`` identifies the alert itself or the sent alert that suppressed it. ``previously_sent``
    holds alerts sent earlier. Each decision depends on the last sent alert, so each fleet is scanned in
    order, limited to the first ``lookahead`` alerts per cooldown period. If a fleet's next eligible alert
    is beyond that limit, the scan resumes in another pass, so the result is exact for any ``lookahead``.
    """
    version = F.struct("written_at", "version_id")
    sent_df = previously_sent.groupBy("bucket").agg(F.max(version).alias("version"))
    while True:
        last_sent_df = sent_df.groupBy("bucket").agg(
            F.max("version.written_at").alias("last_sent")
        )
        is_eligible = F.col("last_sent").isNull() | (
            F.col("written_at") >= add_seconds("last_sent", cooldown_seconds)
        )
        eligible_df = lookup_join(alerts, last_sent_df, ["bucket"]).filter(is_eligible)
        scan_result = measure(
            _select_sent_alerts(eligible_df, cooldown_seconds, lookahead),
            paused=F.count_if("paused"),
        )
        sent_df = sent_df.unionByName(
            scan_result.frame.select("bucket", F.explode("sent").alias("version"))
        )
        if not scan_result.facts["paused"]:
            break
        sent_df = checkpoint(sent_df)

    # A fleet sends at most one alert per cooldown period, so the time range bounds the size of these arrays.
    history_df = sent_df.groupBy("bucket").agg(
        F.sort_array(F.collect_list("version")).alias("sent")
    )
    earlier_versions = F.filter("sent", lambda sent_version: sent_version <= version)
    sent_version_id = F.coalesce(
        F.try_element_at(earlier_versions, F.lit(-1)), F.col("sent")[0]
    )["version_id"]
    resolved_df = (
        lookup_join(alerts, history_df, ["bucket"])
        .withColumn("sent_version_id", sent_version_id)
        .drop("sent")
    )
    is_sent = F.col("sent_version_id") == F.col("version_id")
    return resolved_df.withColumn(
        "action", F.when(is_sent, "SENT").otherwise("SUPPRESSED")
    )


def _select_sent_alerts(
    eligible_df: DataFrame, cooldown_seconds: int, lookahead: int
) -> DataFrame:
    """Return each fleet's ``sent`` alerts, starting at its first eligible one, and whether the scan ``paused`` early."""
    starts_df = eligible_df.groupBy("bucket").agg(
        F.min("written_at").alias("start"), F.count("*").alias("alerts")
    )
    period = F.floor(
        (F.unix_micros("written_at") - F.unix_micros("start"))
        / (cooldown_seconds * 1_000_000)
    )
    period_window = Window.partitionBy("bucket", "period").orderBy(
        "written_at", "version_id"
    )
    candidates_df = (
        lookup_join(eligible_df, starts_df, ["bucket"], weight="alerts")
        .withColumn("period", period)
        .withColumn("rank", F.row_number().over(period_window))
        .filter(F.col("rank") <= lookahead)
        .groupBy("bucket")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("written_at", "version_id", "period", "rank"))
            ).alias("candidates")
        )
    )

    def update_state(state: Column, alert: Column) -> Column:
        last_sent = F.element_at(state["sent"], -1)
        is_eligible = alert["written_at"] >= add_seconds(
            last_sent["written_at"], cooldown_seconds
        )
        # Pause if the period reaches the lookahead limit with no eligible alert, as a truncated one may be eligible.
        is_lookahead_exhausted = (alert["rank"] == lookahead) & (
            alert["period"] > last_sent["period"]
        )
        return (
            F.when(state["paused"], state)
            .when(
                is_eligible,
                state.withField("sent", F.array_append(state["sent"], alert)),
            )
            .otherwise(state.withField("paused", is_lookahead_exhausted))
        )

    initial_state = F.struct(
        F.slice("candidates", 1, 1).alias("sent"), F.lit(False).alias("paused")
    )
    scanned_df = candidates_df.select(
        "bucket", F.aggregate("candidates", initial_state, update_state).alias("walk")
    )
    sent_alerts = F.transform(
        "walk.sent", lambda alert: alert.dropFields("period", "rank")
    )
    return scanned_df.select("bucket", sent_alerts.alias("sent"), "walk.paused")
