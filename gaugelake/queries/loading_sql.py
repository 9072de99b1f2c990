"""DuckDB reference SQL for the expected results of the loading queries."""

from gaugelake.queries.common_sql import (
    BATCH_START_SQL,
    CALENDAR_COLUMNS_SQL,
    COMBINED_CTE,
    HISTORY_CTE,
    KEPT,
    NUMERIC_METRICS_SQL,
    READING_COLUMNS_SQL,
    TIME_PATTERN,
    UPLOAD_LINES_CTE,
    UPLOADED_CTE,
    render_per_metric,
    number,
    scored_sql,
    strict_timestamp_sql,
    utc_timestamp_sql,
)

BRONZE_LANDING_JOB = f"""
SELECT {', '.join(f"nullif({name}, '') AS {name}" for name in READING_COLUMNS_SQL.split(', '))}, dt, hour FROM bronze_readings
"""

UPLOAD_LANDING_JOB = """
SELECT object_key, object_key[11:20] AS dt, object_key[27:28] AS hour, object_key[30:] AS file_name,
       strlen(arg_max(body, upload_id)) AS size_bytes, sha256(arg_max(body, upload_id)) AS sha256
FROM bronze_files GROUP BY object_key
"""

SILVER_JOB = f"""
WITH {UPLOADED_CTE}
SELECT {READING_COLUMNS_SQL}, {CALENDAR_COLUMNS_SQL} FROM uploaded
WHERE upload_id IN (SELECT max(upload_id) FROM bronze_files GROUP BY object_key)
"""

SILVER_CLEAN = (
    f"WITH {KEPT} SELECT {READING_COLUMNS_SQL}, {CALENDAR_COLUMNS_SQL} FROM kept"
)

PREVIEW_READINGS = (
    f"WITH {KEPT} SELECT event_time, device_id FROM kept ORDER BY ALL LIMIT 5"
)

STAGE_ROW_COUNTS = f"""
WITH {COMBINED_CTE}, scored AS ({scored_sql('combined')})
SELECT 'raw' AS stage, count(*) AS row_count FROM bronze_readings
UNION ALL SELECT 'cleaned', count(*) FROM kept
UNION ALL SELECT 'partitioned', count(hour(event_time)) FROM kept
UNION ALL SELECT 'silver', count(*) FROM scored
UNION ALL SELECT 'anomalies', count(*) FROM scored WHERE is_anomaly
"""

BATCH_COORDINATES = f"""
SELECT upload_id, date_trunc('hour', {utc_timestamp_sql('landed_at')}) AS batch_time,
       strftime(batch_time, '%Y-%m-%d') AS proc_date, strftime(batch_time, '%H') AS proc_hour,
       strftime(batch_time, '%Y%m%dT%H%M%SZ') AS stamp,
       'bronze/dt=' || proc_date || '/hour=' || proc_hour || '/' AS folder,
       NOT starts_with(object_key, folder) AS missed
FROM bronze_files
"""

BRONZE_FILE_AUDIT = f"""
WITH {UPLOAD_LINES_CTE},
shapes AS (
    SELECT upload_id, count(*) AS lines, count(*) FILTER (len(fields) < len(names)) AS short,
           count(*) FILTER (len(fields) > len(names)) AS long
    FROM data_lines GROUP BY upload_id
)
SELECT upload_id, object_key,
       CASE WHEN names IS NULL THEN 'empty'
            WHEN names = {READING_COLUMNS_SQL.split(', ')} THEN 'exact'
            WHEN list_has_all(names, {READING_COLUMNS_SQL.split(', ')}) THEN 'compatible'
            WHEN list_has_all(names, ['event_time', 'device_id']) THEN 'partial'
            ELSE 'unusable' END AS header_status,
       coalesce(lines, 0) AS data_lines, coalesce(short, 0) AS short_lines, coalesce(long, 0) AS long_lines,
       upload_id < max(upload_id) OVER (PARTITION BY object_key) AS superseded
FROM bronze_files LEFT JOIN headers USING (upload_id) LEFT JOIN shapes USING (upload_id)
"""

REJECTED_READINGS_QUARANTINE = f"""
SELECT {READING_COLUMNS_SQL}, dt, hour,
       CASE WHEN coalesce(event_time, '') = '' THEN 'missing_time'
            WHEN {strict_timestamp_sql('event_time')} IS NULL THEN 'bad_time'
            WHEN coalesce(device_id, '') = '' THEN 'missing_device' END AS reason
FROM bronze_readings WHERE reason IS NOT NULL
"""

_RAW_METRIC_VALUES_SQL = render_per_metric(
    "SELECT dt, hour, '{m.name}' AS metric, {m.name} AS text FROM bronze_readings",
    " UNION ALL ",
)
BATCH_QUALITY_PROFILE = f"""
SELECT dt, hour, metric, count(value) AS valid_count, count(*) FILTER (coalesce(text, '') = '') AS missing_count,
       count(*) FILTER (text <> '' AND value IS NULL) AS invalid_count, min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, {number('text')} AS value FROM ({_RAW_METRIC_VALUES_SQL})) GROUP BY ALL
"""

ZONED_TIME_RECOVERY = rf"""
WITH parts AS (
    SELECT *, {strict_timestamp_sql('event_time[:19]')} AS local_time,
           regexp_extract(event_time, '\.(\d+)', 1) AS fraction,
           regexp_extract(event_time[20:], '([+-])(\d\d):(\d\d)', ['sign', 'hours', 'minutes']) AS zone
    FROM bronze_readings
    WHERE device_id <> '' AND length(event_time) > 19
      AND regexp_full_match(event_time, '{TIME_PATTERN}(\.\d{{1,6}})?(Z|[+-]\d\d:[0-5]\d)?')
),
shifted AS (
    SELECT *, coalesce(try_cast(zone.sign || '1' AS INT) * (60 * try_cast(zone.hours AS INT)
            + try_cast(zone.minutes AS INT)), 0) AS east
    FROM parts
),
typed AS (
    SELECT event_time AS raw_time, device_id, {NUMERIC_METRICS_SQL}, location,
           local_time + to_microseconds(rpad(fraction, 6, '0')::INT) - to_minutes(east) AS event_time
    FROM shifted WHERE local_time IS NOT NULL AND abs(east) <= 18 * 60
)
SELECT raw_time, {READING_COLUMNS_SQL}, {CALENDAR_COLUMNS_SQL} FROM typed
"""

LATE_ARRIVAL_REPORT = f"""
WITH {KEPT}
SELECT dt, hour, count(*) FILTER (delay BETWEEN 0 AND 3600) AS on_time_rows,
       count(*) FILTER (delay > 3600) AS late_rows,
       count(*) FILTER (delay < 0) AS future_rows, max(delay) AS max_delay_s,
       count(DISTINCT date_trunc('hour', event_time)) AS event_hours
FROM (SELECT *, date_diff('second', event_time, {BATCH_START_SQL}) AS delay FROM kept) GROUP BY dt, hour
"""

_KEY_JOIN_CONDITION = "h.device_id = k.device_id AND h.event_time = k.event_time"
BRONZE_SILVER_RECONCILIATION = f"""
WITH {HISTORY_CTE}, {KEPT},
compared AS (
    SELECT dt, k.hour, EXISTS (SELECT 1 FROM history h WHERE {_KEY_JOIN_CONDITION}) AS known,
           EXISTS (SELECT 1 FROM history h WHERE {_KEY_JOIN_CONDITION}
                   AND {render_per_metric('h.{m.name} IS NOT DISTINCT FROM k.{m.name}', ' AND ')}) AS equal
    FROM kept k
)
SELECT dt, hour, count(*) FILTER (NOT known) AS new_rows, count(*) FILTER (equal) AS resent_rows,
       count(*) FILTER (known AND NOT equal) AS conflicting_rows
FROM compared GROUP BY ALL
"""

DEVICE_CLOCK_FAULTS = f"""
WITH {KEPT}
SELECT device_id, count(*) AS reading_count, count(*) FILTER (ahead > 0) AS ahead_rows,
       count(*) FILTER (ahead < -30 * 86400) AS reset_rows, greatest(max(ahead), 0) AS max_ahead_s
FROM (SELECT *, date_diff('second', {BATCH_START_SQL}, event_time) AS ahead FROM kept)
GROUP BY device_id HAVING ahead_rows + reset_rows > 0
"""

SILVER_SCHEMA_EVOLUTION = f"""
WITH {UPLOAD_LINES_CTE},
named AS (
    SELECT fields[list_position(names, 'event_time')] AS time, fields[list_position(names, 'device_id')] AS device_id,
           fields[list_position(names, 'location')] AS location,
           [pair FOR pair IN list_zip(names, fields)
            IF pair[2] IS NOT NULL AND NOT list_contains(string_split('{READING_COLUMNS_SQL}', ', '), pair[1])] AS added
    FROM data_lines WHERE upload_id IN (SELECT max(upload_id) FROM bronze_files GROUP BY object_key)
),
listed AS (SELECT *, unnest(CASE WHEN len(added) > 0 THEN added ELSE [NULL] END) AS pair FROM named)
SELECT {strict_timestamp_sql('time')} AS event_time, device_id, location, pair[1] AS column_name, pair[2] AS value
FROM listed WHERE event_time IS NOT NULL AND device_id <> ''
"""
