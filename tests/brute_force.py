"""Brute-force reference implementations, over lists of reading tuples, of operators that SQL cannot express."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import combinations

from gaugelake.schemas import METRIC_NAMES


def group_by_sensor(
    rows: Iterable[tuple],
) -> dict[tuple[str, str], list[tuple[datetime, float]]]:
    """Group finite values and their timestamps by device and metric."""
    points_by_sensor = defaultdict(list)
    for time, device, *values in rows:
        for metric, value in zip(METRIC_NAMES, values):
            if value is not None and math.isfinite(value):
                points_by_sensor[device, metric].append((time, value))
    return points_by_sensor


def mean_and_std(values: list[float]) -> tuple[float, float | None]:
    return statistics.mean(values), (
        statistics.stdev(values) if len(values) > 1 else None
    )


def mean_per_timestamp(
    points: Iterable[tuple[datetime, float]],
) -> list[tuple[datetime, float]]:
    values_by_time = defaultdict(list)
    for time, value in points:
        values_by_time[time].append(value)
    return [
        (time, statistics.mean(values))
        for time, values in sorted(values_by_time.items())
    ]


def filter_anomalies(rows: list[tuple]) -> list[tuple]:
    baselines = {
        sensor: mean_and_std([value for _, value in points])
        for sensor, points in group_by_sensor(rows).items()
    }

    def is_anomalous(row: tuple) -> bool:
        values_with_baselines = (
            (points[0][1], *baselines[sensor])
            for sensor, points in group_by_sensor([row]).items()
        )
        return any(
            std and abs(value - mean) / std > 3
            for value, mean, std in values_with_baselines
        )

    return [row for row in rows if is_anomalous(row)]


def sigma_clip(rows: list[tuple], max_passes: int = 10) -> Iterator[tuple]:
    for sensor, points in group_by_sensor(rows).items():
        values, passes = [value for _, value in points], 0
        while passes < max_passes:
            mean, std = mean_and_std(values)
            inliers = [
                value for value in values if not std or abs(value - mean) <= 3 * std
            ]
            if len(inliers) == len(values):
                break
            values, passes = inliers, passes + 1
        yield *sensor, len(points), len(values), passes, *mean_and_std(values)


def ewma(rows: list[tuple]) -> Iterator[tuple]:
    for sensor, points in group_by_sensor(rows).items():
        mean, std = mean_and_std([value for _, value in points])
        moving_average = mean
        for time, value in mean_per_timestamp(points) if std else []:
            moving_average = 0.2 * value + 0.8 * moving_average
            if abs(moving_average - mean) > std:
                yield *sensor, time, moving_average, mean, std


def cusum(rows: list[tuple]) -> Iterator[tuple]:
    for sensor, points in group_by_sensor(rows).items():
        mean, std = mean_and_std([value for _, value in points])
        zscores = (
            [(time, (value - mean) / std) for time, value in points] if std else []
        )
        upper_sum = lower_sum = 0.0
        for time, zscore in mean_per_timestamp(
            point for point in zscores if abs(point[1]) <= 3
        ):
            upper_sum = max(0.0, upper_sum + zscore - 0.5)
            lower_sum = max(0.0, lower_sum - zscore - 0.5)
            if max(upper_sum, lower_sum) > 5:
                yield *sensor, time, "up" if upper_sum > 5 else "down", max(
                    upper_sum, lower_sum
                )
                upper_sum = lower_sum = 0.0


def find_change_points(rows: list[tuple]) -> Iterator[tuple]:
    def cost(segment: list[tuple[datetime, float]]) -> float:
        return statistics.pvariance([level for _, level in segment]) * len(segment)

    def split_segment(
        segment: list[tuple[datetime, float]],
    ) -> list[list[tuple[datetime, float]]]:
        gains = {
            split: round(
                cost(segment) - cost(segment[:split]) - cost(segment[split:]), 9
            )
            for split in range(6, len(segment) - 5)
        }
        best_split = max(gains, key=gains.get, default=None)
        return (
            [segment]
            if best_split is None or gains[best_split] <= 30
            else split_segment(segment[:best_split])
            + split_segment(segment[best_split:])
        )

    values_by_device_hour = defaultdict(lambda: defaultdict(list))
    for (device, _), points in group_by_sensor(row[:3] for row in rows).items():
        for time, value in points:
            values_by_device_hour[device][time.replace(minute=0, second=0)].append(
                value
            )
    for device, values_by_hour in values_by_device_hour.items():
        for segment in split_segment(
            sorted(
                (hour, statistics.median(values))
                for hour, values in values_by_hour.items()
            )
        ):
            yield device, segment[0][0], segment[-1][0], len(segment), statistics.mean(
                level for _, level in segment
            )


def components(nodes: Iterable, edges: Iterable[tuple]) -> list[set]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def find_incidents(anomalies: list[tuple]) -> Iterator[tuple]:
    def are_connected(left: tuple, right: tuple) -> bool:
        same_device_or_location = left[1] == right[1] or (
            left[5] is not None and left[5] == right[5]
        )
        return (
            same_device_or_location and abs((left[0] - right[0]).total_seconds()) <= 300
        )

    indices = range(len(anomalies))
    edges = [
        (src, dst)
        for src, dst in combinations(indices, 2)
        if are_connected(anomalies[src], anomalies[dst])
    ]
    for component in components(indices, edges):
        members = [anomalies[index] for index in component]
        start, device = min(row[:2] for row in members)
        locations = {row[5] for row in members} - {None}
        yield start, device, max(row[0] for row in members), len(members), len(
            {row[1] for row in members}
        ), len(locations)
