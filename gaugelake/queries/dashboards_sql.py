"""DuckDB SQL equivalents of the dashboard queries."""

from gaugelake.queries.common_sql import (
    HISTORY_CTE,
    SCORED_CTE,
    METRIC_VALUES_CTE,
    deviation,
    render_per_metric,
)

_COUNTS_SQL = "count(*) AS reading_count, count(*) FILTER (is_anomaly) AS anomaly_count"
_STATISTICS_SQL = (
    f"count(value) AS value_count, avg(value) AS mean_value, {deviation('value')} AS std_value, "
    "min(value) AS min_value, max(value) AS max_value"
)

DASHBOARD_REFRESH_JOB = f"""
WITH {SCORED_CTE}
SELECT 'anomalies_over_time' AS dataset,
       count(DISTINCT date_trunc('hour', event_time)) + count(DISTINCT event_time::DATE) AS row_count,
       count(*) FILTER (is_anomaly) AS covered
FROM scored
UNION ALL SELECT 'anomalies_by_device', count(DISTINCT device_id), count(*) FROM scored WHERE is_anomaly
UNION ALL SELECT 'metric_means_by_location', count(DISTINCT [location]), count(*) FROM history
UNION ALL SELECT 'summary_statistics', 3, {render_per_metric('count({m.name})', ' + ')} FROM history
"""

ANOMALIES_OVER_TIME = f"""
WITH {SCORED_CTE}
SELECT 'hour' AS grain, date_trunc('hour', event_time) AS period_start, {_COUNTS_SQL} FROM scored GROUP BY ALL
UNION ALL SELECT 'day', date_trunc('day', event_time)::TIMESTAMP, {_COUNTS_SQL} FROM scored GROUP BY ALL
"""

ANOMALIES_BY_DEVICE = f"""
WITH {SCORED_CTE} SELECT device_id, count(*) AS anomaly_count FROM scored WHERE is_anomaly GROUP BY ALL
"""

METRIC_MEANS_BY_LOCATION = f"""
WITH {HISTORY_CTE}
SELECT location, count(*) AS reading_count, {render_per_metric('avg({m.name}) AS avg_{m.name}')}
FROM history GROUP BY location
"""

SUMMARY_STATISTICS = f"""
WITH {METRIC_VALUES_CTE}, metrics AS (SELECT unnest([{render_per_metric("'{m.name}'")}]) AS metric)
SELECT metric, {_STATISTICS_SQL} FROM metrics LEFT JOIN vals USING (metric) GROUP BY metric
"""

TOP_DEVICES_PER_DAY = f"""
WITH {SCORED_CTE}, daily AS (SELECT event_time::DATE AS event_date, device_id, {_COUNTS_SQL} FROM scored GROUP BY ALL)
SELECT event_date, (row_number() OVER (PARTITION BY event_date ORDER BY anomaly_count DESC, device_id))::INT AS place,
       device_id, anomaly_count, reading_count, anomaly_count / reading_count AS anomaly_rate
FROM daily WHERE anomaly_count > 0 QUALIFY place <= 10
"""

ANOMALY_BREAKDOWN_ROLLUP = f"""
WITH {SCORED_CTE}, dated AS (SELECT *, event_time::DATE AS event_date FROM scored)
SELECT CASE grouping(location, event_date) WHEN 0 THEN 'location_day' WHEN 1 THEN 'location' WHEN 2 THEN 'day'
       ELSE 'total' END AS level,
       location, event_date, {_COUNTS_SQL}, count(*) FILTER (is_anomaly) / count(*) AS anomaly_rate,
       {render_per_metric('count(*) FILTER (abs({m.score}) > 3) AS {m.label}_count')},
       count(*) FILTER ({render_per_metric('(abs({m.score}) > 3)::INT', ' + ')} > 1) AS multi_count
FROM dated GROUP BY CUBE (location, event_date) HAVING count(*) > 0
"""

DEVICE_HOURLY_ROLLUP = f"""
WITH {METRIC_VALUES_CTE}
SELECT device_id, date_trunc('hour', event_time) AS hour_start, metric, {_STATISTICS_SQL},
       first(value ORDER BY event_time, value) AS first_value, last(value ORDER BY event_time, value) AS last_value
FROM vals GROUP BY device_id, hour_start, metric
"""
