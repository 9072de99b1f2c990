"""DuckDB reference SQL for the expected output of each streaming job once all input is processed."""

from gaugelake.queries.common_sql import (
    BATCH_START_SQL,
    CALENDAR_COLUMNS_SQL,
    HISTORY_CTE,
    KEPT,
    ALERT_MESSAGE_SQL,
    NOTICES_CTE,
    PEAK_SCORE_SQL,
    READING_COLUMNS_SQL,
    ZSCORES_SQL,
    TOTALS_CTE,
    UPLOADED_CTE,
    baseline_columns_sql,
    render_per_metric,
    scored_sql,
    utc_timestamp_sql,
)

_SCORE_COLUMNS_SQL = render_per_metric("{m.score}")

INCREMENTAL_SILVER = f"""
WITH {KEPT} SELECT {READING_COLUMNS_SQL}, {CALENDAR_COLUMNS_SQL} FROM (SELECT * REPLACE (nullif(location, '') AS location) FROM kept)
"""

STREAM_DEDUPLICATE = f"WITH {KEPT} SELECT DISTINCT {READING_COLUMNS_SQL} FROM kept"

STREAM_HOURLY_LOCATION_METRICS = f"""
WITH {KEPT}
SELECT location, date_trunc('hour', event_time) AS hour_start, count(*) AS reading_count,
       {render_per_metric('avg({m.name}) AS avg_{m.name}')}
FROM kept GROUP BY ALL
"""

STREAM_DEVICE_STATUS = f"""
WITH {KEPT}, batched AS (SELECT *, {BATCH_START_SQL} AS batch FROM kept)
SELECT device_id, event_time AS last_event_time, {render_per_metric('{m.name}')}, count(*) OVER w AS reading_count,
       max(batch) OVER w AS last_batch, max(batch) OVER w + INTERVAL 24 HOUR < max(batch) OVER () AS silent
FROM batched WINDOW w AS (PARTITION BY device_id)
QUALIFY row_number()
        OVER (PARTITION BY device_id ORDER BY event_time DESC, {render_per_metric('{m.name} DESC NULLS LAST')}) = 1
"""

STREAM_BASELINE_SCORING = f"""
WITH {HISTORY_CTE}, {KEPT}, baselines AS (SELECT device_id, {baseline_columns_sql()} FROM history GROUP BY device_id)
SELECT {READING_COLUMNS_SQL}, {_SCORE_COLUMNS_SQL} FROM (SELECT *, {ZSCORES_SQL} FROM kept LEFT JOIN baselines USING (device_id)) WHERE {PEAK_SCORE_SQL} > 3
"""

STREAM_RUNNING_ZSCORE = f"""
WITH {KEPT},
based AS (
    SELECT *, {baseline_columns_sql('OVER w')}, {render_per_metric('count({m.name}) OVER w AS n_{m.suffix}')}
    FROM kept WINDOW w AS (PARTITION BY device_id ORDER BY epoch_us({BATCH_START_SQL})
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
enough AS (SELECT * REPLACE ({render_per_metric('CASE WHEN n_{m.suffix} >= 10 THEN {m.std} END AS {m.std}')}) FROM based)
SELECT {READING_COLUMNS_SQL}, dt, hour, {_SCORE_COLUMNS_SQL} FROM (SELECT *, {ZSCORES_SQL} FROM enough) WHERE {PEAK_SCORE_SQL} > 3
"""

STREAM_GOLD_REFRESH = f"WITH {KEPT} SELECT {READING_COLUMNS_SQL}, {_SCORE_COLUMNS_SQL} FROM ({scored_sql('kept')}) WHERE is_anomaly"

ALERT_ON_ARRIVAL = f"""
WITH {TOTALS_CTE}
SELECT version_id, bucket, object_key, CASE WHEN anomalies > 0 THEN 'ALERT' ELSE 'OK' END AS status, anomalies,
       {ALERT_MESSAGE_SQL} AS message
FROM totals
"""

STREAM_ALERT_THROTTLE = f"""
WITH RECURSIVE {TOTALS_CTE},
queue AS (
    SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY written_at, version_id) AS place
    FROM totals WHERE anomalies > 0
),
sent AS (
    SELECT bucket, place, written_at, version_id FROM queue WHERE place = 1
    UNION ALL
    SELECT q.bucket, min(q.place), min(q.written_at), arg_min(q.version_id, q.place)
    FROM sent s JOIN queue q ON q.bucket = s.bucket AND q.written_at >= s.written_at + INTERVAL 6 HOUR GROUP BY q.bucket
)
SELECT q.version_id, q.bucket, q.written_at, q.anomalies,
       CASE WHEN q.place = s.place THEN 'SENT' ELSE 'SUPPRESSED' END AS action,
       s.version_id AS sent_version_id
FROM queue q ASOF JOIN sent s ON q.bucket = s.bucket AND q.place >= s.place
"""

STREAM_UNANNOUNCED_SUMMARIES = f"""
WITH {NOTICES_CTE}, written AS (SELECT version_id, bucket, object_key, {utc_timestamp_sql('written_at')} AS written_at FROM summary_files)
SELECT * FROM written w
WHERE NOT EXISTS (
    SELECT 1 FROM notices n WHERE n.bucket = w.bucket AND n.object_key = w.object_key
    AND sent_at BETWEEN written_at AND written_at + INTERVAL 10 MINUTE
)
"""

STREAM_UPLOAD_JOB = f"""
WITH {UPLOADED_CTE}, current AS (SELECT object_key, max(upload_id) AS upload_id FROM bronze_files GROUP BY object_key)
SELECT object_key, {READING_COLUMNS_SQL} FROM uploaded JOIN current USING (upload_id)
"""

STREAM_WITH_UPKEEP = f"SELECT {READING_COLUMNS_SQL}, count(*) AS copies FROM ({STREAM_UPLOAD_JOB}) GROUP BY ALL"
