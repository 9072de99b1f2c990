"""DuckDB reference SQL for the expected results of the maintenance queries."""

from gaugelake.queries.common_sql import (
    COMBINED_CTE,
    KEPT,
    READING_COLUMNS_SQL,
    SCORED_CTE,
    STORED_CTE,
    UPLOADED_CTE,
    deviation,
    render_per_metric,
)

SILVER_DEDUPLICATE = f"WITH {STORED_CTE} SELECT {READING_COLUMNS_SQL}, count(*) AS copies FROM stored GROUP BY ALL"

SILVER_UPSERT = f"""
WITH {STORED_CTE}, {KEPT},
latest AS (
    SELECT DISTINCT {READING_COLUMNS_SQL}
    FROM kept QUALIFY rank() OVER (PARTITION BY device_id, event_time ORDER BY dt DESC, hour DESC) = 1
)
SELECT {READING_COLUMNS_SQL}, 'history' AS origin FROM stored ANTI JOIN latest USING (device_id, event_time)
UNION ALL SELECT {READING_COLUMNS_SQL}, 'updated' FROM latest SEMI JOIN stored USING (device_id, event_time)
UNION ALL SELECT {READING_COLUMNS_SQL}, 'inserted' FROM latest ANTI JOIN stored USING (device_id, event_time)
"""

SILVER_BACKFILL_RELANDED = f"""
WITH {UPLOADED_CTE},
counted AS (
    SELECT object_key, upload_id, count(device_id) AS kept
    FROM bronze_files LEFT JOIN uploaded USING (upload_id) GROUP BY ALL
)
SELECT object_key, max(upload_id) AS upload_id, count(*) AS uploads,
       arg_min(kept, upload_id) AS first_rows, arg_max(kept, upload_id) AS silver_rows
FROM counted GROUP BY object_key
"""

SILVER_RETENTION = f"""
WITH {STORED_CTE},
days AS (
    SELECT event_time::DATE AS event_date, count(*) AS row_count, count(DISTINCT device_id) AS device_count
    FROM stored GROUP BY ALL
)
SELECT event_date, CASE WHEN max(event_date) OVER () - event_date < 3 THEN 'silver' ELSE 'archive' END AS tier,
       row_count, device_count
FROM days
"""

SILVER_TIME_RANGE_READ = f"""
WITH {STORED_CTE}
SELECT {READING_COLUMNS_SQL}, year, month, day, hour FROM stored
WHERE event_time >= TIMESTAMP '2024-02-29 21:30:00' AND event_time < TIMESTAMP '2024-03-01 02:30:00'
"""

_ALL_METRIC_VALUES_SQL = render_per_metric(
    "SELECT device_id, '{m.name}' AS metric, {m.name} AS value FROM combined",
    " UNION ALL ",
)
BASELINE_INCREMENTAL_UPDATE = f"""
WITH {COMBINED_CTE}
SELECT device_id, metric, count(value) AS value_count, avg(value) AS mean_value, {deviation('value')} AS std_value
FROM ({_ALL_METRIC_VALUES_SQL}) GROUP BY device_id, metric
"""

DEVICE_PURGE_JOB = f"""
WITH {SCORED_CTE}, marked AS (SELECT *, device_id IN ('dev-000', 'dev-029', '0007') AS erased FROM scored)
SELECT date_trunc('hour', event_time) AS hour_start, count(*) FILTER (erased) AS removed_rows,
       count(*) FILTER (NOT erased) AS silver_rows, count(*) FILTER (is_anomaly AND NOT erased) AS gold_rows,
       gold_rows AS summary_count
FROM marked GROUP BY hour_start
"""
