"""DuckDB SQL equivalents of the scoring queries and gold-layer jobs."""

from gaugelake.queries.common_sql import (
    COMBINED_CTE,
    HISTORY_CTE,
    KEPT,
    READING_COLUMNS_SQL,
    SCORED_CTE,
    UPLOADED_CTE,
    baseline_columns_sql,
    render_per_metric,
    scored_sql,
    utc_timestamp_sql,
)

_SCORE_COLUMNS_SQL = render_per_metric("{m.score}")
_PROC_DATE_HOUR_SQL = "strftime(event_time, '%Y-%m-%d') AS proc_date, strftime(event_time, '%H') AS proc_hour"

GOLD_ANOMALIES = f"""
WITH {SCORED_CTE}
SELECT {READING_COLUMNS_SQL}, year, month, day, hour, {render_per_metric('{m.mean}, {m.std}')}, {_SCORE_COLUMNS_SQL} FROM scored WHERE is_anomaly
"""

GOLD_JOB = GOLD_ANOMALIES

DEVICE_BASELINES = f"""
WITH {HISTORY_CTE} SELECT device_id, count(*) AS readings, {baseline_columns_sql()} FROM history GROUP BY device_id
"""

DEVICE_ZSCORES = f"WITH {SCORED_CTE} SELECT {READING_COLUMNS_SQL}, {_SCORE_COLUMNS_SQL}, is_anomaly FROM scored"

GOLD_REFRESH = f"""
WITH {COMBINED_CTE},
before AS (SELECT {READING_COLUMNS_SQL}, is_new, is_anomaly AS was FROM ({scored_sql('combined', 'device_id, is_new')})),
after AS ({scored_sql('before')})
SELECT {READING_COLUMNS_SQL},
       CASE WHEN is_new THEN 'new' WHEN was AND is_anomaly THEN 'kept' WHEN was THEN 'withdrawn'
               ELSE 'promoted' END AS change
FROM after WHERE is_anomaly OR (was AND NOT is_new)
"""

HOURLY_ANOMALY_SUMMARY = f"""
WITH {SCORED_CTE} SELECT year, month, day, hour, count(*) AS anomaly_count FROM scored WHERE is_anomaly GROUP BY ALL
"""

CATALOG_SETUP_JOB = f"""
WITH {SCORED_CTE},
hours AS (SELECT {_PROC_DATE_HOUR_SQL}, count(*) AS readings, count(*) FILTER (is_anomaly) AS anomalies FROM scored GROUP BY ALL)
SELECT 'silver_events' AS table_name, proc_date AS dt, proc_hour AS hour, readings AS row_count,
       NULL::INT AS anomaly_count
FROM hours
UNION ALL SELECT 'gold_anomalies', proc_date, proc_hour, anomalies, NULL FROM hours WHERE anomalies > 0
UNION ALL SELECT 'gold_summary', proc_date, proc_hour, 1, anomalies::INT FROM hours WHERE anomalies > 0
"""

SUMMARY_VALIDATION_JOB = f"""
WITH {SCORED_CTE}
SELECT {_PROC_DATE_HOUR_SQL}, count(*)::INT AS anomaly_count FROM scored WHERE is_anomaly
GROUP BY ALL ORDER BY proc_date DESC, proc_hour DESC LIMIT 5
"""

HOURLY_RUN_JOB = f"""
WITH {COMBINED_CTE}, hours AS (
    SELECT {_PROC_DATE_HOUR_SQL}, count(*) AS anomaly_count FROM ({scored_sql('combined')}) WHERE is_anomaly GROUP BY ALL
)
SELECT *, (sum(anomaly_count) OVER ())::BIGINT AS anomalies, 'ALERT' AS status FROM hours
"""

GOLD_APPEND_JOB = f"""
WITH {HISTORY_CTE}, {KEPT},
arrived AS (
    SELECT {READING_COLUMNS_SQL}, 1 AS first_run FROM history
    UNION ALL SELECT {READING_COLUMNS_SQL}, CASE WHEN dt < '2024-03-03' THEN 2 ELSE 3 END FROM kept
),
runs AS MATERIALIZED (SELECT *, unnest(range(first_run, 4))::INT AS run_no FROM arrived)
SELECT run_no, {READING_COLUMNS_SQL}, {_SCORE_COLUMNS_SQL} FROM ({scored_sql('runs', 'run_no, device_id')}) WHERE is_anomaly
"""

UPLOAD_CATCH_UP_JOB = f"""
WITH {UPLOADED_CTE},
seen AS (
    SELECT run_no, max(upload_id) AS upload_id
    FROM bronze_files
    JOIN (VALUES (1, '2024-03-04 04:05'), (2, '2024-03-04 08:05'), (3, 'infinity')) AS runs (run_no, time)
    ON {utc_timestamp_sql('landed_at')} < time::TIMESTAMP GROUP BY run_no, object_key
),
silver AS MATERIALIZED (SELECT * FROM uploaded JOIN seen USING (upload_id)),
hours AS (
    SELECT run_no, date_trunc('hour', event_time) AS hour_start, count(*) AS silver_rows,
           count(*) FILTER (is_anomaly) AS anomaly_count
    FROM ({scored_sql('silver', 'run_no, device_id')}) GROUP BY ALL
)
SELECT *, CASE WHEN sum(anomaly_count) OVER (PARTITION BY run_no) > 0 THEN 'ALERT' ELSE 'OK' END AS status FROM hours
"""
