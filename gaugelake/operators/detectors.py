"""Alternative outlier detectors, each addressing a limitation of the full-history z-score baseline."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import combinations
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.moments import (
    deviation,
    merge,
    moments,
    pack_moments,
    pool_moments,
    constant_moments,
    zscore,
)
from gaugelake.functions.parsing import finite_or_null
from gaugelake.functions.times import DAY, HOUR, time_bucket, slot_start, utc_hour
from gaugelake.operators.quantiles import medians, compute_median_and_mad
from gaugelake.operators.reshape import (
    with_columns_evaluated_once,
    nullify_non_finite_metrics,
    melt,
    per_metric,
)
from gaugelake.operators.scoring import (
    DEFAULT_ZSCORE_THRESHOLD,
    moments_to_baselines,
    is_anomalous,
    score,
)
from gaugelake.operators.series import cumulative_window
from gaugelake.operators.skew import lookup_join, spread
from gaugelake.runtime import checkpoint, get_max_group_rows, measure, small_tasks
from gaugelake.schemas import (
    BATCH_COLUMNS,
    READING_KEY,
    METRIC_NAMES,
    METRICS,
    READING_COLUMNS,
    SCORE_COLUMNS,
    Metric,
)

# Upper quartile of the standard normal distribution, used to convert a MAD to a standard deviation.
MAD_SCALE = 0.6745

# Chi-squared quantile (3 degrees of freedom) with the same tail probability as a 3-sigma threshold.
DISTANCE_LIMIT = 14.16


def _select_finite_metrics(readings: DataFrame) -> DataFrame:
    return nullify_non_finite_metrics(readings).select(*READING_KEY, *METRIC_NAMES)


def _find_outliers(
    values: DataFrame, baseline_fn: Callable[[Metric], Column], threshold: float
) -> DataFrame:
    """Return one row per value whose absolute z-score against ``baseline_fn(metric)`` exceeds ``threshold``."""
    long_df = melt(
        values,
        READING_KEY,
        lambda metric: {"value": F.col(metric.name), "base": baseline_fn(metric)},
    )
    baseline = F.col("base")
    return long_df.select(
        *READING_KEY,
        "metric",
        "value",
        baseline["n"].alias("base_count"),
        baseline["mean"].alias("base_mean"),
        deviation(baseline).alias("base_std"),
        zscore(F.col("value"), baseline["mean"], deviation(baseline)).alias("score"),
    ).filter(F.abs("score") > threshold)


def detect_leave_one_out_outliers(
    readings: DataFrame, threshold: float = DEFAULT_ZSCORE_THRESHOLD
) -> DataFrame:
    """Detect outliers with leave-one-out z-scores per device, so an outlier cannot inflate its own baseline.

    Each value is subtracted from its device's moments. For the minimum and maximum this risks catastrophic
    cancellation, so their baselines are built by merging the moments of the remaining values instead.
    """

    def leave_one_out_moments(metric: Metric) -> Column:
        value = F.col(metric.name)
        all_moments = F.col(f"{metric.name}_all")
        remaining_count = all_moments["n"] - 1
        delta = value - all_moments["mean"]
        mean_shift = F.try_divide(delta, remaining_count)
        return (
            F.when(
                value == F.col(f"{metric.name}_low.mean"),
                F.col(f"{metric.name}_but_low"),
            )
            .when(
                value == F.col(f"{metric.name}_high.mean"),
                F.col(f"{metric.name}_but_high"),
            )
            .otherwise(
                pack_moments(
                    remaining_count,
                    all_moments["mean"] - mean_shift,
                    all_moments["m2"] - delta * mean_shift * all_moments["n"],
                )
            )
        )

    values = _select_finite_metrics(readings)
    device_moments = _with_trimmed_moments(_split_moments_at_extremes(values))
    return _find_outliers(
        lookup_join(values, device_moments, ["device_id"], weight="readings"),
        leave_one_out_moments,
        threshold,
    )


def _split_moments_at_extremes(values: DataFrame) -> DataFrame:
    """Compute separate moments per device and metric for values at the minimum, at the maximum and in between."""
    count = F.count("*").alias("readings")
    bounds = [
        F.array(F.min(name), F.max(name)).alias(f"{name}_ends") for name in METRIC_NAMES
    ]
    moment_aggs = []
    for name in METRIC_NAMES:
        value = F.col(name)
        low = F.col(f"{name}_ends")[0]
        high = F.col(f"{name}_ends")[1]
        moment_aggs += [
            constant_moments(F.min(value), F.count_if(value == low)).alias(
                f"{name}_low"
            ),
            moments(F.when((value > low) & (value < high), value)).alias(
                f"{name}_inner"
            ),
            constant_moments(
                F.max(value), F.count_if((value == high) & (low < high))
            ).alias(f"{name}_high"),
        ]
    with_bounds = lookup_join(
        values,
        values.groupBy("device_id").agg(count, *bounds),
        ["device_id"],
        weight="readings",
    )
    return with_bounds.groupBy("device_id").agg(count, *moment_aggs)


def _with_trimmed_moments(partial_moments: DataFrame) -> DataFrame:
    """Add each metric's moments over all values, excluding one minimum, and excluding one maximum."""
    intermediate_cols, output_cols = {}, {}
    for name in METRIC_NAMES:
        low, inner, high = (
            F.col(f"{name}_{suffix}") for suffix in ("low", "inner", "high")
        )
        intermediate_cols[f"{name}_upper"], intermediate_cols[f"{name}_lower"] = merge(
            inner, high
        ), merge(inner, low)
        output_cols[f"{name}_all"] = merge(F.col(f"{name}_upper"), low)
        output_cols[f"{name}_but_low"] = merge(
            F.col(f"{name}_upper"), low.withField("n", low["n"] - 1)
        )
        output_cols[f"{name}_but_high"] = merge(
            F.col(f"{name}_lower"), high.withField("n", high["n"] - 1)
        )
    merged = with_columns_evaluated_once(
        with_columns_evaluated_once(partial_moments, **intermediate_cols), **output_cols
    )
    return merged.drop(*intermediate_cols, *(f"{name}_inner" for name in METRIC_NAMES))


def detect_cold_start_outliers(
    readings: DataFrame,
    min_values: int = 11,
    threshold: float = DEFAULT_ZSCORE_THRESHOLD,
) -> DataFrame:
    """Detect outliers for sensors with too little history for a baseline of their own.

    A sensor with fewer than ``min_values`` values uses the pooled baseline of those at its location that have enough.
    """
    values = nullify_non_finite_metrics(readings).select(*READING_COLUMNS)
    history_flags = values.groupBy("device_id").agg(
        F.count("*").alias("readings"),
        *((F.count(name) >= min_values).alias(f"{name}_old") for name in METRIC_NAMES),
    )
    with_flags = lookup_join(
        values, history_flags, ["device_id"], weight="readings"
    ).dropna(subset=["location"])
    has_history = {name: F.col(f"{name}_old") for name in METRIC_NAMES}
    site_baselines = with_flags.groupBy("location").agg(
        *(
            moments(F.when(has_history[n], F.col(n))).alias(f"{n}_site")
            for n in METRIC_NAMES
        )
    )
    cold_start_df = lookup_join(
        with_flags.filter(~reduce(and_, has_history.values())),
        site_baselines,
        ["location"],
    )
    return _find_outliers(
        cold_start_df,
        lambda m: F.when(~has_history[m.name], F.col(f"{m.name}_site")),
        threshold,
    )


def detect_rolling_outliers(
    readings: DataFrame,
    window_seconds: int = HOUR,
    min_values: int = 10,
    threshold: float = DEFAULT_ZSCORE_THRESHOLD,
) -> DataFrame:
    """Detect outliers against each device's trailing ``window_seconds``, excluding the current timestamp.

    Readings are shuffled once, by device and day, and scored within each partition. Only skewed devices,
    whose daily row count exceeds the per-task limit, are pre-aggregated by timestamp.
    """

    def single_value_moments(value: Column) -> Column:
        return constant_moments(value, F.when(value.isNotNull(), F.lit(1).cast("long")))

    values = _select_finite_metrics(readings).dropna(subset=list(READING_KEY))
    max_group_rows = get_max_group_rows(readings.sparkSession)
    daily_counts = values.groupBy(
        "device_id", time_bucket("event_time", max(DAY, window_seconds))
    ).count()
    device_counts = daily_counts.groupBy("device_id").agg(
        F.sum("count").alias("readings"),
        (F.max("count") > max_group_rows).alias("crowded"),
    )
    device_stats = measure(
        device_counts,
        crowded=F.count_if("crowded"),
        others=F.sum(F.when(~F.col("crowded"), F.col("readings"))),
    )
    skewed_devices = (
        measure(device_stats.frame.filter("crowded").select("device_id"))
        if device_stats.facts["crowded"]
        else None
    )

    non_skewed_df = (
        lookup_join(values, skewed_devices, ["device_id"], "anti")
        if skewed_devices
        else values
    )
    with_baselines = _with_trailing_moments(
        non_skewed_df,
        device_stats.facts["others"] or 0,
        window_seconds,
        single_value_moments,
    )
    if skewed_devices:
        skewed_df = lookup_join(values, skewed_devices, ["device_id"], "semi")
        with_baselines = with_baselines.unionByName(
            _find_candidates_by_timestamp(
                skewed_df, window_seconds, min_values, threshold
            )
        )
    return _find_outliers(
        with_baselines, lambda m: F.col(f"{m.name}_base"), threshold
    ).filter(F.col("base_count") >= min_values)


def _find_candidates_by_timestamp(
    values: DataFrame, window_seconds: int, min_values: int, threshold: float
) -> DataFrame:
    """Return readings at timestamps that may contain an outlier, with baselines computed once per timestamp."""

    def may_exceed_threshold(name: str) -> Column:
        """Check an upper bound: every value at a timestamp is within ``sqrt(m2)`` of that timestamp's mean."""
        current = F.col(name)
        baseline = F.col(f"{name}_base")
        max_distance = F.abs(current["mean"] - baseline["mean"]) + F.sqrt(current["m2"])
        return (
            (baseline["n"] >= min_values)
            & (baseline["m2"] > 0)
            & (max_distance > 0.999 * threshold * deviation(baseline))
        )

    with small_tasks(values.sparkSession):
        per_timestamp = measure(values.groupBy(*READING_KEY).agg(*per_metric(moments)))
        with_baselines = _with_trailing_moments(
            per_timestamp.frame, per_timestamp.rows, window_seconds, lambda col: col
        )
        candidates = with_baselines.filter(
            reduce(or_, map(may_exceed_threshold, METRIC_NAMES))
        ).drop(*METRIC_NAMES)
        return lookup_join(values, candidates, READING_KEY, "inner")


def _with_trailing_moments(
    df: DataFrame,
    row_count: int,
    window_seconds: int,
    to_moments: Callable[[Column], Column],
) -> DataFrame:
    """Add ``<metric>_base``, the device's moments over the preceding ``window_seconds``, to ``row_count`` rows.

    Time is split into window-sized blocks, and each row is replicated into the next block (marked ``lent``).
    A baseline merges a prefix of the current block with a suffix of the previous one. Both are expanding
    window frames, which need one addition per row and no subtraction. Rows are partitioned into a day's worth
    of blocks (``stretch``) and replicated locally, so only the last block of each stretch is shuffled twice.
    """
    is_replica = F.col("lent")
    window_micros = window_seconds * 1_000_000
    source_block = F.floor(F.unix_micros("event_time") / window_micros)

    def block_to_partition(block_index: Column) -> Column:
        return F.floor(block_index / max(DAY // window_seconds, 1))

    with_overlap = df.withColumn(
        "stretch",
        F.explode(
            F.sequence(
                block_to_partition(source_block), block_to_partition(source_block + 1)
            )
        ),
    )
    position_cols = {
        "block": source_block + is_replica.cast("int"),
        "offset": F.pmod(F.unix_micros("event_time"), F.lit(window_micros)),
    }
    blocks = (
        spread(with_overlap, row_count, ["device_id", "stretch"])
        .withColumn("lent", F.explode(F.lit([False, True])))
        .withColumns(position_cols)
        .filter(block_to_partition(F.col("block")) == F.col("stretch"))
    )
    block_window = Window.partitionBy("device_id", "stretch", "block")
    asc_window = block_window.orderBy("offset")
    desc_window = block_window.orderBy(F.desc("offset"), F.desc("lent"))
    for side, row_filter, ordered_window, preceding_window in (
        (
            "head",
            ~is_replica,
            asc_window,
            asc_window.rangeBetween(Window.unboundedPreceding, -1),
        ),
        ("tail", is_replica, desc_window, cumulative_window(desc_window, -1)),
    ):
        pivots, running_moments = {}, {}
        for name in METRIC_NAMES:
            row_moments = to_moments(F.when(row_filter, F.col(name)))
            pivots[f"{name}_pivot"] = F.first(
                row_moments["mean"], ignorenulls=True
            ).over(cumulative_window(ordered_window, 0))
            running_moments[f"{name}_{side}"] = pool_moments(
                row_moments, F.col(f"{name}_pivot"), preceding_window
            )
        blocks = blocks.withColumns(pivots).withColumns(running_moments)
    baseline_cols = {
        f"{name}_base": merge(F.col(f"{name}_head"), F.col(f"{name}_tail"))
        for name in METRIC_NAMES
    }
    return with_columns_evaluated_once(
        blocks.filter(~is_replica), **baseline_cols
    ).select(*df.columns, *baseline_cols)


def robust(readings: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Detect outliers per device using the modified z-score (Iglewicz and Hoaglin, 1993).

    Spikes can inflate the standard deviation enough to mask drops, but barely affect the median and MAD.
    """
    values = _select_finite_metrics(readings)
    stats = compute_median_and_mad(values, ["device_id"], METRIC_NAMES)
    stats = stats.withColumnsRenamed({name: f"{name}_stats" for name in METRIC_NAMES})

    def score_metric(metric: Metric) -> dict[str, Column]:
        value, median, mad = F.col(metric.name), *(
            F.col(f"{metric.name}_stats")[i] for i in (0, 1)
        )
        modified_zscore = F.try_divide(MAD_SCALE * (value - median), mad)
        return {
            "value": value,
            "median_value": median,
            "mad": mad,
            "score": modified_zscore,
        }

    return melt(
        lookup_join(values, stats, ["device_id"]), READING_KEY, score_metric
    ).filter(F.abs("score") > threshold)


def detect_seasonal_anomalies(
    readings: DataFrame, threshold: float = DEFAULT_ZSCORE_THRESHOLD
) -> DataFrame:
    """Detect anomalous readings using a baseline per device and UTC hour of day."""
    scored = score(
        readings.withColumn("hour_of_day", utc_hour("event_time")),
        by=("device_id", "hour_of_day"),
    )
    return scored.filter(is_anomalous(threshold)).select(
        *READING_COLUMNS, "hour_of_day", *SCORE_COLUMNS
    )


def compute_peer_deviation(readings: DataFrame, min_devices: int = 3) -> DataFrame:
    """Compare each device's hourly median with the median of all device medians at its location."""
    site_keys = ["location", "hour_start"]
    with_location = nullify_non_finite_metrics(readings).dropna(subset=["location"])
    hourly = with_location.withColumn("hour_start", slot_start("event_time", HOUR))
    device_medians = checkpoint(
        medians(hourly, [*site_keys, "device_id"], METRIC_NAMES)
    )
    device_counts = device_medians.groupBy(*site_keys).agg(
        *(F.count(name).alias(f"{name}_devices") for name in METRIC_NAMES)
    )
    peer_medians = medians(device_medians, site_keys, METRIC_NAMES).withColumnsRenamed(
        {name: f"{name}_peers" for name in METRIC_NAMES}
    )

    def compare_to_peers(metric: Metric) -> dict[str, Column]:
        device_median = F.col(metric.name)
        peer_median = F.col(f"{metric.name}_peers")
        count = F.col(f"{metric.name}_devices")
        return {
            "device_count": count,
            "device_median": device_median,
            "peer_median": peer_median,
            "deviation": device_median - peer_median,
        }

    long_df = melt(
        lookup_join(
            device_medians, peer_medians.join(device_counts, site_keys), site_keys
        ),
        [*site_keys, "device_id"],
        compare_to_peers,
    )
    compared = long_df.filter(
        F.col("device_median").isNotNull() & (F.col("device_count") >= min_devices)
    )
    return compared.select(
        *site_keys,
        "metric",
        "device_id",
        "device_count",
        "device_median",
        "peer_median",
        "deviation",
    )


def detect_multivariate_anomalies(
    readings: DataFrame, limit: float = DISTANCE_LIMIT
) -> DataFrame:
    """Return complete readings whose squared Mahalanobis distance from their device's mean exceeds ``limit``.

    The 3x3 correlation matrix is inverted in closed form, so the computation stays in the JVM. Devices
    with constant or collinear metrics have no usable inverse and are skipped.
    """
    complete_df = (
        nullify_non_finite_metrics(readings)
        .dropna(subset=list(METRIC_NAMES))
        .select(*READING_COLUMNS)
    )
    pairs = {f"r_{a.suffix}{b.suffix}": (a, b) for a, b in combinations(METRICS, 2)}
    stats = complete_df.groupBy("device_id").agg(
        F.count("*").alias("readings"),
        *per_metric(moments),
        *(F.covar_samp(a.name, b.name).alias(pair) for pair, (a, b) in pairs.items()),
    )
    correlations = {
        pair: F.try_divide(pair, F.col(a.std) * F.col(b.std))
        for pair, (a, b) in pairs.items()
    }
    xy, xz, yz = map(F.col, correlations)
    valid_baselines = (
        moments_to_baselines(stats)
        .withColumns(correlations)
        .withColumn("determinant", 1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz)
        .filter(
            (F.col("readings") > len(METRICS))
            & (finite_or_null(F.col("determinant")) >= 1e-9)
        )
        .filter(reduce(and_, (F.col(metric.std) > 0 for metric in METRICS)))
    )
    x, y, z = map(F.col, SCORE_COLUMNS)
    squared_terms = (
        x * x * (1 - yz * yz) + y * y * (1 - xz * xz) + z * z * (1 - xy * xy)
    )
    cross_terms = (
        x * y * (xz * yz - xy) + x * z * (xy * yz - xz) + y * z * (xy * xz - yz)
    )
    distance_sq = ((squared_terms + 2 * cross_terms) / F.col("determinant")).alias(
        "distance_sq"
    )
    return (
        score(complete_df, valid_baselines, own_history=True)
        .select(*READING_COLUMNS, distance_sq)
        .filter(F.col("distance_sq") > limit)
    )


def score_by_batch(
    readings: DataFrame, prior_moments: DataFrame, own_batch: bool, min_values: int = 2
) -> DataFrame:
    """Score each row against its device's ``prior_moments`` plus all earlier batch hours in ``readings``.

    If ``own_batch`` is true, the row's own batch hour is included, as it would be in that hour's run. Moments
    are accumulated over one pre-aggregated row per device and batch hour rather than over individual readings.
    """
    batch_moments = readings.groupBy("device_id", *BATCH_COLUMNS).agg(
        F.count("*").alias("readings"), *per_metric(moments)
    )
    partial_moments = batch_moments.unionByName(prior_moments, allowMissingColumns=True)
    device_window = Window.partitionBy("device_id").orderBy(
        F.asc_nulls_first("dt"), "hour"
    )
    history_window = cumulative_window(device_window, 0 if own_batch else -1)
    pivots = {
        f"{name}_pivot": F.first(f"{name}.mean", ignorenulls=True).over(device_window)
        for name in METRIC_NAMES
    }
    cumulative_moments = (
        partial_moments.withColumns(pivots)
        .withColumns(
            {
                name: pool_moments(F.col(name), F.col(f"{name}_pivot"), history_window)
                for name in METRIC_NAMES
            }
        )
        .withColumns(
            {
                name: F.when(F.col(name)["n"] >= min_values, F.col(name))
                for name in METRIC_NAMES
            }
        )
        .drop(*pivots)
        .dropna(subset=["dt"])
    )
    return score(
        readings,
        moments_to_baselines(cumulative_moments),
        by=("device_id", *BATCH_COLUMNS),
        own_history=True,
    )
