"""Maintain a watchlist of anomalous and near-anomalous readings so that rescoring avoids a full scan of silver.

A device's normal range, outside which a value is anomalous, shifts with every batch. The watchlist stores
readings that were outside a narrower guard band when they were read, plus bounds for each device and metric
that enclose all remaining values. While the normal range contains those bounds, only watchlist readings
can be anomalous. Otherwise the device is stale, and its hours with a min or max outside the new guard band
are rescanned. The result therefore always matches scoring all of silver.

Changes are detected per segment from a file listing of silver. A segment is the set of files from one write
in one event hour. Each is read once to compute per-device moments and min/max values. When a segment is
removed, baselines are re-aggregated from the remaining ones, since subtracting would lose precision.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.moments import deviation, moments, zscore
from gaugelake.functions.parsing import finite_or_null
from gaugelake.operators.reshape import nullify_non_finite_metrics, per_metric
from gaugelake.operators.scoring import (
    DEVICE_KEYS,
    DEFAULT_ZSCORE_THRESHOLD,
    moments_to_baselines,
    aggregate_moments,
)
from gaugelake.operators.skew import lookup_join
from gaugelake.runtime import MeasuredFrame, measure
from gaugelake.schemas import (
    BASELINE_COLUMNS,
    CALENDAR_COLUMNS,
    METRIC_NAMES,
    SILVER_COLUMNS,
)
from gaugelake.sources.lake import Lake
from gaugelake.sources.storage import list_data_files
from gaugelake.sources.table import ROOT_PARTITION, commit, stage_all

log = logging.getLogger(__name__)

# Guard band width as a fraction of the normal range. A lower ratio stores more readings but rescans fewer devices.
GUARD_BAND_RATIO = 2 / 3
# Up to this many stale devices are selected with an IN filter, so predicate pushdown can skip other row groups.
_MAX_FILTERED_DEVICES = 1_000
# Segments from up to this many writes are read with one scan per write.
_MAX_SEPARATE_WRITES = 8

_DAY_PARTITION_COLUMNS = ("year", "month", "day")
_EXTREMES_SCHEMA = {
    f"{name}_{suffix}": "double" for name in METRIC_NAMES for suffix in ("min", "max")
}
_BOUNDS_SCHEMA = {
    f"{name}_{suffix}": "double" for name in METRIC_NAMES for suffix in ("low", "high")
}
_GUARD_BAND_COLUMNS = [
    f"{name}_{suffix}" for name in METRIC_NAMES for suffix in ("floor", "ceiling")
]


@dataclass(frozen=True)
class WatchlistUpdate:
    """The current ``baselines``, with counts of added, removed and rescanned segments and of stale devices."""

    baselines: MeasuredFrame
    added: int
    removed: int
    reread: int
    stale_devices: int


class Watchlist:
    """The watchlist ``readings`` and three small state tables that keep them complete. All four commit atomically."""

    def __init__(
        self,
        lake: Lake,
        threshold: float = DEFAULT_ZSCORE_THRESHOLD,
        guard_ratio: float = GUARD_BAND_RATIO,
    ) -> None:
        self.lake = lake
        self.threshold = threshold
        self.guard = guard_ratio
        stats_schema = lake.baselines.columns | _EXTREMES_SCHEMA
        segment_schema = {"segment": "string"}
        readings_table_name = "watch_readings"
        partition_schema = dict.fromkeys(_DAY_PARTITION_COLUMNS, "int")
        self.readings = lake.table(
            readings_table_name, SILVER_COLUMNS | segment_schema, _DAY_PARTITION_COLUMNS
        )
        self.devices = lake.table(
            "watch_devices",
            stats_schema | _BOUNDS_SCHEMA,
            commits_with=readings_table_name,
        )
        self.profiles = lake.table(
            "watch_profiles",
            stats_schema | segment_schema | partition_schema,
            _DAY_PARTITION_COLUMNS,
            commits_with=readings_table_name,
        )
        self.segments = lake.table(
            "watch_segments",
            segment_schema | {"checksum": "bigint"},
            commits_with=readings_table_name,
        )

    def update(self) -> WatchlistUpdate:
        """Incrementally apply all changes made to silver, by any writer, since the last update."""
        version = self.lake.silver.version()
        self.readings.recover()
        segment_diff = self._compare_segments()
        added = segment_diff.facts["added"]
        removed = segment_diff.facts["removed"]
        is_retained = ~F.col("segment").isin(removed)
        incoming_df = self._read_segments(
            added, everything=not segment_diff.facts["known"]
        )
        staged_profiles = self.profiles.stage(self._profile(incoming_df))

        prior_stats_df = self.devices.read()
        if removed:
            bounds_df = prior_stats_df.select(*DEVICE_KEYS, *_BOUNDS_SCHEMA)
            prior_stats_df = (
                self.profiles.read()
                .filter(is_retained)
                .unionByName(bounds_df, allowMissingColumns=True)
            )
        merged_stats_df = self._pooled(
            prior_stats_df.unionByName(staged_profiles.read(), allowMissingColumns=True)
        )
        device_stats = measure(merged_stats_df, stale=F.count_if("stale"))
        guard_bands = device_stats.narrowed(
            device_stats.frame.select(
                *DEVICE_KEYS, "readings", "stale", *_GUARD_BAND_COLUMNS
            )
        )
        stale_devices = guard_bands.narrowed(guard_bands.frame.filter("stale"))
        rescan_segments = (
            self._unguarded_segments(stale_devices, is_retained)
            if device_stats.facts["stale"]
            else []
        )

        affected_partitions = _day_partitions([*removed, *rescan_segments])
        retained_df = self.readings.read(affected_partitions).filter(is_retained)
        if rescan_segments:
            is_rescanned = F.col("stale").isNotNull() & F.col("segment").isin(
                rescan_segments
            )
            retained_df = (
                lookup_join(retained_df, stale_devices, DEVICE_KEYS)
                .filter(~is_rescanned)
                .select(*self.readings.columns)
            )
            incoming_df = incoming_df.unionByName(
                self._rows_of(stale_devices, rescan_segments)
            )
        writes = [
            (
                self.readings,
                retained_df.unionByName(self._near_band(incoming_df, guard_bands)),
                affected_partitions,
            ),
            (self.devices, device_stats.frame, [ROOT_PARTITION]),
            (
                self.segments,
                segment_diff.frame.filter(F.col("checksum").isNotNull()),
                [ROOT_PARTITION],
            ),
        ]
        if removed:
            writes.append(
                (
                    self.profiles,
                    self.profiles.read(_day_partitions(removed)).filter(is_retained),
                    _day_partitions(removed),
                )
            )
        staged_changes = stage_all(*writes)
        self.lake.silver.check_version(version)
        commit(*staged_changes, staged_profiles)

        counts = (
            len(added),
            len(removed),
            len(rescan_segments),
            device_stats.facts["stale"],
        )
        log.info(
            "watchlist: %d new segments, %d gone, and %d read again for %d stale devices",
            *counts,
        )
        baselines_df = moments_to_baselines(device_stats.frame).select(
            *DEVICE_KEYS, "readings", *BASELINE_COLUMNS
        )
        return WatchlistUpdate(device_stats.narrowed(baselines_df), *counts)

    def _compare_segments(self) -> MeasuredFrame:
        """Diff silver's segments against the tracked ones. A segment whose files changed is both removed and added."""
        files_df = list_data_files(
            self.lake.spark, self.lake.silver.path, len(CALENDAR_COLUMNS)
        )
        segment_id = _segment_id(
            F.substring_index("partition", "/", len(CALENDAR_COLUMNS))
        )
        current_df = files_df.groupBy(segment_id).agg(
            F.bit_xor(F.xxhash64("partition", "file", "size")).alias("checksum")
        )
        joined_df = current_df.join(
            self.segments.read().withColumnRenamed("checksum", "known"),
            "segment",
            "full",
        )

        def collect_changed_segments(checksum_column: str) -> Column:
            return F.collect_set(
                F.when(
                    F.expr(f"{checksum_column} IS NOT NULL AND NOT checksum <=> known"),
                    F.col("segment"),
                )
            )

        return measure(
            joined_df,
            added=collect_changed_segments("checksum"),
            removed=collect_changed_segments("known"),
            known=F.count("known"),
        )

    def _read_segments(
        self, segments: Sequence[str], everything: bool = False
    ) -> DataFrame:
        """Read the segments with a ``file`` column. Spark prunes by file name during planning, so no other file is opened.

        A file name filter is also re-evaluated for every row, which costs several times more than the read itself.
        When there are only a few writes, their files are selected by glob instead, with one scan per write.
        """
        silver = self.lake.silver
        if not segments:
            return silver.empty().select(*SILVER_COLUMNS, F.lit("").alias("file"))
        partitions, _, write_ids = (
            sorted(set(parts))
            for parts in zip(*(segment.rpartition("/") for segment in segments))
        )

        def select_with_file_name(df: DataFrame) -> DataFrame:
            return nullify_non_finite_metrics(
                df.select(*SILVER_COLUMNS, F.col("_metadata.file_name").alias("file"))
            )

        def read_by_write_id(write_id: str) -> DataFrame:
            write_partitions = sorted(
                segment.rpartition("/")[0]
                for segment in segments
                if segment.endswith(f"/{write_id}")
            )
            return select_with_file_name(
                replace(
                    silver,
                    options={
                        **silver.options,
                        "pathGlobFilter": _glob_for_write_id(write_id),
                    },
                ).read(write_partitions)
            )

        if everything:
            return select_with_file_name(silver.read())
        if all(write_ids) and len(write_ids) <= _MAX_SEPARATE_WRITES:
            return reduce(DataFrame.union, map(read_by_write_id, write_ids))
        is_in_segments = _extract_write_id().isin(write_ids) & _segment_id(
            silver.row_folder()
        ).isin(list(segments))
        return select_with_file_name(silver.read(partitions)).filter(is_in_segments)

    def _profile(self, readings_df: DataFrame) -> DataFrame:
        agg_by_suffix = {"min": F.min, "max": F.max}
        min_max_aggs = (
            agg_fn(name).alias(f"{name}_{suffix}")
            for name in METRIC_NAMES
            for suffix, agg_fn in agg_by_suffix.items()
        )
        grouped_readings = readings_df.groupBy(*DEVICE_KEYS, *CALENDAR_COLUMNS, "file")
        profiles_df = grouped_readings.agg(
            F.count("*").alias("readings"), *per_metric(moments), *min_max_aggs
        )
        return profiles_df.select("*", _segment_id(self.lake.silver.row_folder()))

    def _pooled(self, partial_stats_df: DataFrame) -> DataFrame:
        """Merge partial statistics into per-device totals, guard bands, a ``stale`` flag and post-update bounds."""
        agg_by_suffix = {"min": F.min, "max": F.max, "low": F.min, "high": F.max}
        agg_by_column = {
            f"{name}_{suffix}": agg_fn
            for name in METRIC_NAMES
            for suffix, agg_fn in agg_by_suffix.items()
        }
        device_stats_df = aggregate_moments(
            partial_stats_df,
            *(agg_fn(name).alias(name) for name, agg_fn in agg_by_column.items()),
        )

        stale_conditions, guard_bands, bounds = [], {}, {}
        for name in METRIC_NAMES:
            mean = F.col(name)["mean"]
            std = F.col(f"{name}_std")
            floor_column = f"{name}_floor"
            ceiling_column = f"{name}_ceiling"
            for limit_column, sign in ((floor_column, -1), (ceiling_column, 1)):
                # Null means unbounded. Rounding can push the limit of a very narrow guard band outside the normal range.
                limit = finite_or_null(mean + sign * self.guard * self.threshold * std)
                guard_bands[limit_column] = F.when(
                    F.abs(zscore(limit, mean, std)) > self.threshold, mean
                ).otherwise(limit)
            for bound_column, suffix, widen_fn in (
                (f"{name}_low", "min", F.least),
                (f"{name}_high", "max", F.greatest),
            ):
                stale_conditions.append(
                    F.abs(zscore(F.col(bound_column), mean, std)) > self.threshold
                )
                clamped = F.least(
                    F.greatest(f"{name}_{suffix}", floor_column), ceiling_column
                )
                bounds[bound_column] = widen_fn(
                    clamped, F.when(~F.col("stale"), F.col(bound_column))
                )
        return (
            device_stats_df.filter("readings > 0")
            .withColumns(
                {f"{name}_std": deviation(F.col(name)) for name in METRIC_NAMES}
            )
            .withColumns(guard_bands | {"stale": reduce(or_, stale_conditions)})
            .withColumns(bounds)
        )

    def _unguarded_segments(
        self, stale_devices: MeasuredFrame, is_retained: Column
    ) -> list[str]:
        """Return the tracked segments in which a stale device has a value outside its new guard band."""
        profiles_df = lookup_join(
            self.profiles.read().filter(is_retained),
            stale_devices,
            DEVICE_KEYS,
            "inner",
        )
        return (
            profiles_df.filter(_is_outside_guard_band("{}_min", "{}_max"))
            .agg(F.collect_set("segment"))
            .first()[0]
        )

    def _rows_of(
        self, stale_devices: MeasuredFrame, segments: Sequence[str]
    ) -> DataFrame:
        readings_df = self._read_segments(segments)
        device_ids = [
            device_id
            for (device_id,) in stale_devices.frame.select(*DEVICE_KEYS).take(
                _MAX_FILTERED_DEVICES + 1
            )
        ]
        if len(device_ids) <= _MAX_FILTERED_DEVICES:
            return readings_df.filter(F.col("device_id").isin(device_ids))
        return lookup_join(
            readings_df, stale_devices, DEVICE_KEYS, "semi", weight="readings"
        )

    def _near_band(
        self, readings_df: DataFrame, guard_bands: MeasuredFrame
    ) -> DataFrame:
        candidates_df = lookup_join(
            readings_df, guard_bands, DEVICE_KEYS, "inner", weight="readings"
        ).filter(_is_outside_guard_band("{}", "{}"))
        return candidates_df.select(
            *SILVER_COLUMNS, _segment_id(self.lake.silver.row_folder())
        )


def _is_outside_guard_band(min_template: str, max_template: str) -> Column:
    """Return whether any metric's min or max, in the columns named by the templates, is outside its guard band."""
    below_floor = (
        F.col(min_template.format(name)) < F.col(f"{name}_floor")
        for name in METRIC_NAMES
    )
    above_ceiling = (
        F.col(max_template.format(name)) > F.col(f"{name}_ceiling")
        for name in METRIC_NAMES
    )
    return reduce(or_, [*below_floor, *above_ceiling])


def _extract_write_id() -> Column:
    """Extract Spark's per-write UUID from the ``file`` name. Files from other writers share an empty ID."""
    return F.regexp_extract("file", r"^part-\d+-([0-9a-f-]{36})", 1)


def _glob_for_write_id(write_id: str) -> str:
    """Build a glob for file names with this ID (see :func:`_extract_write_id`). Task numbers have at most ten digits."""
    task_number_patterns = ",".join("[0-9]" * digits for digits in range(1, 11))
    return f"part-{{{task_number_patterns}}}-{write_id}*"


def _segment_id(partition_path: Column) -> Column:
    return F.concat(partition_path, F.lit("/"), _extract_write_id()).alias("segment")


def _day_partitions(segments: Sequence[str]) -> list[str]:
    return sorted(
        {
            "/".join(segment.split("/")[: len(_DAY_PARTITION_COLUMNS)])
            for segment in segments
        }
    )
