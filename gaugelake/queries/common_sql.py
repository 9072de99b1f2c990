"""Common table expressions shared by the DuckDB queries. All timestamps are timezone-naive UTC."""

from __future__ import annotations

from gaugelake.schemas import METRIC_NAMES, METRICS

READING_COLUMNS_SQL = (
    "event_time, device_id, temp_c, humidity_pc, vibration_g, location"
)
CALENDAR_COLUMNS_SQL = (
    "year(event_time)::INT AS year, month(event_time)::INT AS month, "
    "day(event_time)::INT AS day, hour(event_time)::INT AS hour"
)
TIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def render_per_metric(template: str, separator: str = ", ") -> str:
    """Render ``template`` for each metric, substituting ``{m.name}``, ``{m.mean}``, etc., and join the results."""
    return separator.join(template.format(m=metric) for metric in METRICS)


def utc_timestamp_sql(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def number(text: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    value = f"try_cast(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def strict_timestamp_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{TIME_PATTERN}') THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%S') END"


def deviation(value: str, over: str = "") -> str:
    """Return SQL for the sample standard deviation, forced to exactly zero when all values are equal."""
    return (
        f"CASE WHEN count({value}) {over} < 2 THEN NULL WHEN min({value}) {over} = max({value}) {over} THEN 0 "
        f"ELSE stddev_samp({value}) {over} END"
    )


NUMERIC_METRICS_SQL = ", ".join(f"{number(name)} AS {name}" for name in METRIC_NAMES)
FINITE_METRICS_SQL = render_per_metric(
    "CASE WHEN isfinite({m.name}) THEN {m.name} END AS {m.name}"
)
ZSCORES_SQL = render_per_metric(
    "coalesce(({m.name} - {m.mean}) / nullif({m.std}, 0), 0) AS {m.score}"
)
PEAK_SCORE_SQL = f"greatest({render_per_metric('abs({m.score})')})"


def baseline_columns_sql(over: str = "") -> str:
    return ", ".join(
        f"avg({m.name}) {over} AS {m.mean}, {deviation(m.name, over)} AS {m.std}"
        for m in METRICS
    )


def cleaned(source: str) -> str:
    """Return SQL that parses raw string readings and drops invalid rows. Other columns pass through unchanged."""
    typed_sql = f"SELECT * REPLACE ({strict_timestamp_sql('event_time')} AS event_time, {NUMERIC_METRICS_SQL}) FROM {source}"
    return (
        f"SELECT * FROM ({typed_sql}) WHERE event_time IS NOT NULL AND device_id <> ''"
    )


def scored_sql(source: str, partition_by: str = "device_id") -> str:
    """Return SQL that adds baselines, z-scores, ``peak`` (max absolute z-score) and ``is_anomaly`` to ``source``."""
    baselines_sql = f"SELECT *, {baseline_columns_sql('OVER w')} FROM {source} WINDOW w AS (PARTITION BY {partition_by})"
    return f"SELECT *, {PEAK_SCORE_SQL} AS peak, {PEAK_SCORE_SQL} > 3 AS is_anomaly FROM (SELECT *, {ZSCORES_SQL} FROM ({baselines_sql}))"


def unpivot_metrics_sql(source: str, id_columns: str) -> str:
    """Return SQL that unpivots the metric columns into one row per non-null value."""
    return render_per_metric(
        f"SELECT {id_columns}, '{{m.name}}' AS metric, {{m.name}} AS value FROM {source} WHERE {{m.name}} IS NOT NULL",
        " UNION ALL ",
    )


# Materialised because DuckDB 2.0 can crash when a window function reads dictionary-encoded Parquet directly.
STORED_CTE = f"stored AS MATERIALIZED (SELECT * REPLACE ({utc_timestamp_sql('event_time')} AS event_time) FROM silver_history)"
HISTORY_CTE = (
    f"{STORED_CTE}, history AS (SELECT * REPLACE ({FINITE_METRICS_SQL}) FROM stored)"
)
SCORED_CTE = f"{HISTORY_CTE}, scored AS ({scored_sql('history')})"
METRIC_VALUES_CTE = f"{HISTORY_CTE}, vals AS ({unpivot_metrics_sql('history', 'device_id, event_time, location')})"
KEPT = f"kept AS ({cleaned('bronze_readings')})"
BATCH_START_SQL = "dt::TIMESTAMP + to_hours(hour::INT)"
COMBINED_CTE = f"""{HISTORY_CTE}, {KEPT}, combined AS (
    SELECT {READING_COLUMNS_SQL}, false AS is_new FROM history UNION ALL SELECT {READING_COLUMNS_SQL}, true FROM kept
)"""

_CSV_FIELDS_SQL = r"""list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, ''))"""
UPLOAD_LINES_CTE = rf"""
numbered AS (
    SELECT upload_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT upload_id, list_filter(string_split_regex(ltrim(body, chr(65279)), '\r?\n'), lambda l: l <> '')
                 AS lines FROM bronze_files)
),
split AS (SELECT upload_id, line_no, {_CSV_FIELDS_SQL} AS fields FROM numbered),
headers AS (SELECT upload_id, fields AS names FROM split WHERE line_no = 1),
data_lines AS (SELECT upload_id, names, fields FROM split JOIN headers USING (upload_id) WHERE line_no > 1)"""
_MAPPED_COLUMNS_SQL = ", ".join(
    f"fields[list_position(names, '{name}')] AS {name}"
    for name in READING_COLUMNS_SQL.split(", ")
)
UPLOADED_CTE = f"{UPLOAD_LINES_CTE}, bound AS (SELECT upload_id, {_MAPPED_COLUMNS_SQL} FROM data_lines), uploaded AS ({cleaned('bound')})"


def _json_integer_sql(name: str) -> str:
    field = f"element, '$.{name}'"
    is_integer = f"json_type({field}) IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(json_extract({field}) AS INT) END AS {name}"


_ANOMALY_COUNT_SQL = number("json_extract_string(element, '$.anomaly_count')")
# DuckDB accepts trailing commas, which are invalid in standard JSON.
_HAS_TRAILING_COMMA_SQL = r"""regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '0', 'g'), ',\s*[\]}]')"""
ELEMENTS_CTE = f"""
documents AS (
    SELECT version_id, bucket, object_key, {utc_timestamp_sql('written_at')} AS written_at, body AS original,
           json_valid(body) AND NOT {_HAS_TRAILING_COMMA_SQL} AS valid, CASE WHEN valid THEN body ELSE 'null' END AS body
    FROM summary_files
),
items AS (
    SELECT *, CASE json_type(body) WHEN 'ARRAY' THEN json_extract(body, '$[*]')
            WHEN 'OBJECT' THEN [body::JSON] END AS items
    FROM documents
),
elements AS (
    SELECT version_id, element_no::INT AS element_no, {', '.join(map(_json_integer_sql, ('year', 'month', 'day', 'hour')))},
           coalesce(trunc({_ANOMALY_COUNT_SQL})::BIGINT, 0) AS anomaly_count
    FROM (SELECT version_id, unnest(items) AS element, generate_subscripts(items, 1) AS element_no FROM items)
)"""
TOTALS_CTE = f"""{ELEMENTS_CTE},
totals AS (
    SELECT version_id, bucket, object_key, written_at, coalesce(sum(anomaly_count), 0)::BIGINT AS anomalies
    FROM documents LEFT JOIN elements USING (version_id) GROUP BY ALL
)"""
NOTICES_CTE = f"""notices AS (
    SELECT DISTINCT notice_id, {utc_timestamp_sql('sent_at')} AS sent_at, records[1].bucket AS bucket,
           records[1].object_key AS object_key
    FROM storage_notices
)"""
ALERT_MESSAGE_SQL = "CASE WHEN anomalies > 0 THEN anomalies || ' anomalies detected in ' || bucket || '/' || object_key END"
