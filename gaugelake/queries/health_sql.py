"""DuckDB SQL equivalents of the device health queries."""

from gaugelake.queries.common_sql import (
    HISTORY_CTE,
    KEPT,
    METRIC_VALUES_CTE,
    deviation,
    render_per_metric,
    unpivot_metrics_sql,
)

REPORTING_GAPS = f"""
WITH {HISTORY_CTE},
pairs AS (
    SELECT device_id, event_time AS gap_start,
           lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS gap_end,
           max(event_time) OVER () AS newest
    FROM (SELECT DISTINCT device_id, event_time FROM history)
)
SELECT device_id, gap_start, gap_end, date_diff('second', gap_start, coalesce(gap_end, newest)) AS gap_seconds
FROM pairs WHERE gap_seconds > 3600
"""

STUCK_SENSOR_RUNS = f"""
WITH {METRIC_VALUES_CTE},
points AS (
    SELECT device_id, metric, event_time, CASE WHEN min(value) = max(value) THEN min(value) END AS value
    FROM vals GROUP BY 1, 2, 3
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY device_id, metric ORDER BY event_time)
              - row_number() OVER (PARTITION BY device_id, metric, value ORDER BY event_time) AS island
    FROM points
)
SELECT device_id, metric, min(event_time) AS run_start, max(event_time) AS run_end, value, count(*) AS instants
FROM islands WHERE value IS NOT NULL GROUP BY device_id, metric, value, island HAVING instants >= 10
"""

DEVICE_LOCATION_HISTORY = f"""
WITH {HISTORY_CTE},
points AS (
    SELECT device_id, event_time, min(lower(trim(location, ' '))) AS place
    FROM history WHERE trim(location, ' ') <> '' GROUP BY ALL
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_time)
              - row_number() OVER (PARTITION BY device_id, place ORDER BY event_time) AS island
    FROM points
),
stays AS (
    SELECT device_id, min(event_time) AS valid_from, place, count(*) AS instants
    FROM islands GROUP BY device_id, place, island
)
SELECT device_id, valid_from, lead(valid_from) OVER (PARTITION BY device_id ORDER BY valid_from) AS valid_to,
       place AS location, instants
FROM stays
"""

RESAMPLE_AND_FILL = f"""
WITH {METRIC_VALUES_CTE},
minutes AS (
    SELECT device_id, metric, date_trunc('minute', event_time) AS minute_start, avg(value) AS value
    FROM vals GROUP BY ALL
),
pairs AS (
    SELECT *, lead(value) OVER w AS next_value, date_diff('minute', minute_start, lead(minute_start) OVER w) AS span
    FROM minutes WINDOW w AS (PARTITION BY device_id, metric ORDER BY minute_start)
)
SELECT *, false AS filled FROM minutes
UNION ALL
SELECT device_id, metric, minute_start + to_minutes(step), value + (next_value - value) * step / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM pairs WHERE span <= 30)
"""

DISTRIBUTION_DRIFT = f"""
WITH {METRIC_VALUES_CTE}, {KEPT},
sides AS (
    SELECT device_id, metric, value, false AS is_new FROM vals
    UNION ALL SELECT device_id, metric, value, true FROM ({unpivot_metrics_sql('kept', 'device_id')})
),
shares AS (
    SELECT *, count(*) FILTER (is_new) OVER upto / count(*) FILTER (is_new) OVER whole
              - count(*) FILTER (NOT is_new) OVER upto / count(*) FILTER (NOT is_new) OVER whole AS gap
    FROM sides WINDOW whole AS (PARTITION BY device_id, metric), upto AS (PARTITION BY device_id, metric ORDER BY value)
)
SELECT device_id, metric, count(*) FILTER (NOT is_new) AS history_count, count(*) FILTER (is_new) AS new_count,
       avg(value) FILTER (NOT is_new) AS history_mean, avg(value) FILTER (is_new) AS new_mean, max(abs(gap)) AS distance
FROM shares GROUP BY device_id, metric HAVING history_count > 0 AND new_count > 0
"""

DEVICE_DRIFT_TRENDS = f"""
WITH {METRIC_VALUES_CTE},
based AS (
    SELECT *, (value - avg(value) OVER w) / nullif({deviation('value', 'OVER w')}, 0) AS score
    FROM vals WINDOW w AS (PARTITION BY device_id, metric)
),
normal AS (
    SELECT *, date_diff('second', max(event_time) OVER (PARTITION BY device_id, metric), event_time) / 86400 AS days
    FROM based WHERE coalesce(abs(score), 0) <= 3
)
SELECT device_id, metric, count(*) AS value_count,
       CASE WHEN min(value) < max(value) THEN regr_slope(value, days) ELSE 0 END AS slope_per_day,
       regr_intercept(value, days) AS end_value,
       CASE WHEN min(value) < max(value) THEN regr_r2(value, days) END AS r_squared
FROM normal GROUP BY device_id, metric HAVING min(days) < 0
"""

_METRIC_PRESENCE_SQL = render_per_metric(
    "SELECT device_id, '{m.name}' AS metric, event_time, count({m.name}) = 0 AS missing FROM history GROUP BY ALL",
    " UNION ALL ",
)
SENSOR_OUTAGES = f"""
WITH {HISTORY_CTE},
islands AS (
    SELECT *, count(*) FILTER (NOT missing) OVER w AS island, lead(event_time) OVER w AS next_time
    FROM ({_METRIC_PRESENCE_SQL}) WINDOW w AS (PARTITION BY device_id, metric ORDER BY event_time)
)
SELECT device_id, metric, min(event_time) AS outage_start, max(event_time) AS outage_end, count(*) AS instants,
       last(next_time ORDER BY event_time) AS recovered_at
FROM islands WHERE missing GROUP BY device_id, metric, island HAVING instants >= 10
"""

SHARED_DEVICE_IDS = f"""
WITH {HISTORY_CTE},
minutes AS (
    SELECT device_id, count(DISTINCT lower(trim(location, ' '))) AS places
    FROM history WHERE trim(location, ' ') <> '' GROUP BY device_id, date_trunc('minute', event_time)
)
SELECT device_id, count(*) AS active_minutes, count(*) FILTER (places > 1) AS shared_minutes, max(places) AS most_places
FROM minutes GROUP BY device_id HAVING shared_minutes > 0
"""
