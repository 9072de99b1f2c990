"""DuckDB SQL equivalents of the detection and tuning queries."""

from gaugelake.queries.common_sql import (
    FINITE_METRICS_SQL,
    HISTORY_CTE,
    PEAK_SCORE_SQL,
    READING_COLUMNS_SQL,
    SCORED_CTE,
    ZSCORES_SQL,
    METRIC_VALUES_CTE,
    baseline_columns_sql,
    deviation,
    render_per_metric,
    scored_sql,
)

_THRESHOLDS_CTE = (
    "thresholds AS (SELECT unnest([2, 2.5, 3, 3.5, 4, 5])::DOUBLE AS threshold)"
)
_BASELINE_STATS_SQL = f"count(value) OVER w AS base_count, avg(value) OVER w AS base_mean, {deviation('value', 'OVER w')} AS base_std"
_OUTLIERS_SQL = """
SELECT device_id, event_time, metric, value, base_count, base_mean, base_std,
       (value - base_mean) / nullif(base_std, 0) AS score
FROM based WHERE abs(score) > 3"""

LEAVE_ONE_OUT_ANOMALIES = f"""
WITH {METRIC_VALUES_CTE},
based AS (
    SELECT *, {_BASELINE_STATS_SQL} FROM vals
    WINDOW w AS (PARTITION BY device_id, metric ORDER BY value
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
{_OUTLIERS_SQL}
"""

YOUNG_DEVICE_ANOMALIES = f"""
WITH {METRIC_VALUES_CTE},
aged AS (SELECT *, count(*) OVER (PARTITION BY device_id, metric) < 11 AS is_young FROM vals),
sites AS (
    SELECT location, metric, count(*) AS base_count, avg(value) AS base_mean, {deviation('value')} AS base_std
    FROM aged WHERE NOT is_young GROUP BY location, metric
),
based AS (SELECT * FROM aged JOIN sites USING (location, metric) WHERE is_young)
{_OUTLIERS_SQL}
"""

ROLLING_ZSCORE_ANOMALIES = f"""
WITH {METRIC_VALUES_CTE},
based AS (
    SELECT *, {_BASELINE_STATS_SQL} FROM vals
    WINDOW w AS (PARTITION BY device_id, metric ORDER BY epoch_us(event_time)
            RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING)
)
{_OUTLIERS_SQL} AND base_count >= 10
"""


def _median(value: str) -> str:
    """Return SQL for the median as the mean of the two middle values, using one formula for odd and even counts."""
    return f"(quantile_disc({value}, 0.5) - quantile_disc(-({value}), 0.5)) / 2"


ROBUST_ZSCORE_ANOMALIES = f"""
WITH {METRIC_VALUES_CTE},
centres AS (SELECT device_id, metric, {_median('value')} AS median_value FROM vals GROUP BY device_id, metric),
centred AS (SELECT * FROM vals JOIN centres USING (device_id, metric)),
spreads AS (
    SELECT device_id, metric, {_median('abs(value - median_value)')} AS mad FROM centred GROUP BY device_id, metric
)
SELECT device_id, event_time, metric, value, median_value, mad,
       0.6745 * (value - median_value) / nullif(mad, 0) AS score
FROM centred JOIN spreads USING (device_id, metric) WHERE abs(score) > 3.5
"""

SEASONAL_ZSCORE_ANOMALIES = f"""
WITH {HISTORY_CTE}
SELECT {READING_COLUMNS_SQL}, hour(event_time)::INT AS hour_of_day, {render_per_metric('{m.score}')}
FROM ({scored_sql('history', 'device_id, hour(event_time)')}) WHERE is_anomaly
"""

LOCATION_PEER_DEVIATION = f"""
WITH {METRIC_VALUES_CTE},
devices AS (
    SELECT location, date_trunc('hour', event_time) AS hour_start, metric, device_id, median(value) AS device_median
    FROM vals WHERE location IS NOT NULL GROUP BY ALL
),
peers AS (
    SELECT location, hour_start, metric, count(*) AS device_count, median(device_median) AS peer_median
    FROM devices GROUP BY ALL
)
SELECT location, hour_start, metric, device_id, device_count, device_median, peer_median,
       device_median - peer_median AS deviation
FROM devices JOIN peers USING (location, hour_start, metric) WHERE device_count >= 3
"""

MULTIVARIATE_ANOMALIES = f"""
WITH {HISTORY_CTE},
complete AS (SELECT * FROM history WHERE {render_per_metric('{m.name} IS NOT NULL', ' AND ')}),
devices AS (
    SELECT device_id, {baseline_columns_sql()}, corr(temp_c, humidity_pc) AS th, corr(temp_c, vibration_g) AS tv,
           corr(humidity_pc, vibration_g) AS hv
    FROM complete GROUP BY device_id HAVING count(*) >= 4 AND {render_per_metric('min({m.name}) < max({m.name})', ' AND ')}
),
-- A Cholesky factor of the correlation matrix turns the three scores into independent ones.
factored AS (
    SELECT *, sqrt(greatest(1 - th * th, 1e-300)) AS hh, (hv - th * tv) / hh AS vh, 1 - tv * tv - vh * vh AS vv
    FROM devices
),
whitened AS (
    SELECT *, {ZSCORES_SQL}, (z_hum - th * z_temp) / hh AS second, z_vib - tv * z_temp - vh * second AS third
    FROM complete JOIN factored USING (device_id) WHERE hh * hh * vv >= 1e-9
)
SELECT {READING_COLUMNS_SQL}, z_temp * z_temp + second * second + third * third / vv AS distance_sq
FROM whitened WHERE distance_sq > 14.16
"""

ANOMALY_EPISODES = f"""
WITH {SCORED_CTE},
instants AS (SELECT device_id, event_time, count(*) AS n, max(peak) AS peak FROM scored WHERE is_anomaly GROUP BY ALL),
marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time)
            + INTERVAL 600 SECOND, true) AS opens
    FROM instants
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY device_id ORDER BY event_time) AS episode FROM marked)
SELECT device_id, min(event_time) AS episode_start, max(event_time) AS episode_end, sum(n)::BIGINT AS anomaly_count,
       max(peak) AS peak_score
FROM numbered GROUP BY device_id, episode
"""

ANOMALY_CONTEXT = f"""
WITH {SCORED_CTE}, timed AS (SELECT *, epoch_us(event_time) AS micros, NOT is_anomaly AS normal FROM scored),
seen AS (
    SELECT device_id, event_time, is_anomaly,
           max(event_time) FILTER (normal) OVER (w
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_normal_time,
           min(event_time) FILTER (normal) OVER (w
                   RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_normal_time,
           count(*) FILTER (normal) OVER near AS normal_count,
           {render_per_metric('avg({m.name}) FILTER (normal) OVER near AS avg_{m.name}')}
    FROM timed
    WINDOW w AS (PARTITION BY device_id ORDER BY micros),
           near AS (PARTITION BY device_id ORDER BY micros RANGE BETWEEN 600000000 PRECEDING AND 600000000 FOLLOWING)
)
SELECT DISTINCT ON (device_id, event_time) * EXCLUDE (is_anomaly) FROM seen WHERE is_anomaly
"""

SITE_WIDE_INCIDENTS = f"""
WITH {SCORED_CTE}
SELECT location, time_bucket(INTERVAL 10 MINUTE, event_time) AS slot_start,
       count(DISTINCT device_id) AS reporting_devices,
       count(DISTINCT device_id) FILTER (is_anomaly) AS anomalous_devices, count(*) FILTER (is_anomaly) AS anomaly_count
FROM scored WHERE location IS NOT NULL
GROUP BY ALL HAVING anomalous_devices >= 2 AND 2 * anomalous_devices > reporting_devices
"""

THRESHOLD_SWEEP = f"""
WITH {SCORED_CTE}, {_THRESHOLDS_CTE}
SELECT threshold, count(peak) AS anomaly_count,
       {render_per_metric('count(*) FILTER (abs({m.score}) > threshold) AS {m.label}_count')},
       count(DISTINCT device_id) AS device_count, count(DISTINCT date_trunc('hour', event_time)) AS hour_count
FROM thresholds LEFT JOIN scored ON peak > threshold GROUP BY threshold
"""

SPIKE_DETECTABILITY = f"""
WITH {METRIC_VALUES_CTE},
based AS (SELECT *, {_BASELINE_STATS_SQL} FROM vals WINDOW w AS (PARTITION BY device_id, metric)),
normal AS (
    SELECT *, unnest([0.2, 0.3, 3.0, 3.5])::DOUBLE AS factor FROM based
    WHERE coalesce(abs((value - base_mean) / nullif(base_std, 0)), 0) <= 3
)
SELECT device_id, metric, factor, count(*) AS normal_values,
       count(*) FILTER (abs((value * factor - base_mean) / nullif(base_std, 0)) > 3) AS caught,
       caught / normal_values AS caught_share
FROM normal GROUP BY device_id, metric, factor
"""

DETECTOR_EVALUATION = f"""
WITH {HISTORY_CTE}, {_THRESHOLDS_CTE},
baselines AS (SELECT device_id, {baseline_columns_sql()} FROM history GROUP BY device_id),
reviews AS (SELECT device_id, is_fault, {FINITE_METRICS_SQL} FROM reviewed_readings WHERE is_fault IS NOT NULL),
judged AS (SELECT is_fault, {PEAK_SCORE_SQL} AS peak FROM (SELECT *, {ZSCORES_SQL} FROM reviews LEFT JOIN baselines USING (device_id)))
SELECT threshold, count(*) FILTER (peak > threshold AND is_fault) AS true_pos,
       count(*) FILTER (peak > threshold AND NOT is_fault) AS false_pos,
       count(*) FILTER (peak <= threshold AND is_fault) AS false_neg,
       count(*) FILTER (peak <= threshold AND NOT is_fault) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
       true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM thresholds LEFT JOIN judged ON true GROUP BY threshold
"""
