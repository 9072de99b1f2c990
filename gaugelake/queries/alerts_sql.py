"""DuckDB reference SQL for the summary and alert queries."""

from gaugelake.queries.common_sql import (
    ELEMENTS_CTE,
    HISTORY_CTE,
    KEPT,
    ALERT_MESSAGE_SQL,
    NOTICES_CTE,
    PEAK_SCORE_SQL,
    READING_COLUMNS_SQL,
    SCORED_CTE,
    ZSCORES_SQL,
    TOTALS_CTE,
    baseline_columns_sql,
    number,
)

SUMMARY_ALERT_JOB = f"""
WITH {TOTALS_CTE}, {NOTICES_CTE},
matched AS (
    SELECT notice_id, n.bucket, n.object_key, version_id, anomalies
    FROM notices n LEFT JOIN totals t ON n.bucket = t.bucket AND n.object_key = t.object_key AND written_at <= sent_at
    QUALIFY row_number() OVER (PARTITION BY notice_id ORDER BY written_at DESC, version_id DESC) = 1
)
SELECT notice_id, bucket, object_key, version_id,
       CASE WHEN version_id IS NULL THEN 'FAILED' WHEN anomalies > 0 THEN 'ALERT' ELSE 'OK' END AS status,
       anomalies, {ALERT_MESSAGE_SQL} AS message
FROM matched
"""

SUMMARY_JSON_SCAN = f"WITH {ELEMENTS_CTE} SELECT * FROM elements"

SUMMARY_FETCH_HOUR = """
WITH wanted AS (
    SELECT bucket, printf('%02d', unnest(range(24))) AS proc_hour FROM (SELECT DISTINCT bucket FROM summary_files)
)
SELECT w.bucket, proc_hour, version_id IS NOT NULL AS found, version_id, body
FROM wanted w LEFT JOIN summary_files f
  ON f.bucket = w.bucket AND object_key = 'gold_summary/dt=2024-02-29/hour=' || proc_hour || '/summary.json'
QUALIFY row_number() OVER (PARTITION BY w.bucket, proc_hour ORDER BY written_at DESC, version_id DESC) = 1
"""

SUMMARY_TABLE_UPSERT = f"""
WITH {ELEMENTS_CTE},
listed AS (
    SELECT bucket, printf('%04d-%02d-%02d', year, month, day) AS proc_date, printf('%02d', hour) AS proc_hour,
           sum(anomaly_count)::BIGINT AS anomaly_count, version_id, written_at
    FROM elements JOIN documents USING (version_id) WHERE year BETWEEN 1 AND 9999 AND hour BETWEEN 0 AND 23 GROUP BY ALL
)
SELECT * EXCLUDE (written_at) FROM listed WHERE try_strptime(proc_date, '%Y-%m-%d') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bucket, proc_date, proc_hour ORDER BY written_at DESC, version_id DESC) = 1
"""

BATCH_SCOPED_ALERTS = f"""
WITH {HISTORY_CTE}, {KEPT},
both_sides AS (SELECT {READING_COLUMNS_SQL}, '' AS dt, '' AS hour FROM history UNION ALL SELECT {READING_COLUMNS_SQL}, dt, hour FROM kept),
based AS (
    SELECT *, {baseline_columns_sql('OVER w')} FROM both_sides WINDOW w AS (PARTITION BY device_id ORDER BY dt, hour)
),
judged AS (SELECT dt, hour, {PEAK_SCORE_SQL} > 3 AS is_anomaly FROM (SELECT *, {ZSCORES_SQL} FROM based))
SELECT dt, hour, count(is_anomaly) AS kept_rows, count(*) FILTER (is_anomaly) AS anomalies,
       CASE WHEN anomalies > 0 THEN 'ALERT' ELSE 'OK' END AS status
FROM (SELECT DISTINCT dt, hour FROM bronze_readings) LEFT JOIN judged USING (dt, hour) GROUP BY dt, hour
"""

ANOMALY_SURGE_ALERTS = f"""
WITH {SCORED_CTE},
hours AS (
    SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS reading_count,
           count(*) FILTER (is_anomaly) AS anomaly_count
    FROM scored GROUP BY ALL
),
rated AS (
    SELECT *, (sum(anomaly_count) OVER w + 0.5) / (sum(reading_count) OVER w + 1) AS rate FROM hours
    WINDOW w AS (ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
)
SELECT * EXCLUDE (rate), reading_count * rate AS expected_count,
       coalesce((anomaly_count - expected_count) / nullif(sqrt(expected_count * (1 - rate)), 0), 0) AS surge_score,
       CASE WHEN surge_score > 3 THEN 'ALERT' ELSE 'OK' END AS status
FROM rated
"""

_COUNT_JSON_ARGS = "item, '$.anomaly_count'"
BROKEN_SUMMARY_REPORT = rf"""
WITH {ELEMENTS_CTE},
judged AS (
    SELECT version_id, bucket, object_key, written_at,
           CASE WHEN regexp_full_match(original, '[ \t\r\n]*') THEN 'blank'
                WHEN NOT valid THEN 'invalid_json'
                WHEN items IS NULL OR len([1 FOR item IN items IF json_type(item) IS DISTINCT FROM 'OBJECT']) > 0
                THEN 'bad_shape'
                WHEN len([1 FOR item IN items IF json_type({_COUNT_JSON_ARGS}) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                          AND {number(f'json_extract_string({_COUNT_JSON_ARGS})')} IS NULL]) > 0 THEN 'bad_count' END AS problem
    FROM items
)
SELECT *, first_value(CASE WHEN problem IS NULL THEN version_id END IGNORE NULLS) OVER later AS mended_by FROM judged
WINDOW later AS (PARTITION BY bucket, object_key ORDER BY written_at, version_id
                 ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
QUALIFY problem IS NOT NULL
"""
