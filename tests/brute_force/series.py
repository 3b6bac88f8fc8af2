"""Brute-force reference implementations of the time series analytics."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations
from statistics import correlation, fmean, linear_regression, median

import numpy as np

from tests.brute_force.basics import (
    DAY,
    HOUR,
    SECOND,
    day_of,
    group_by,
    extract_measurements,
)


def group_values_by(points, key):
    return {
        k: [value for _, value in group]
        for k, group in group_by(points, lambda p: key(p[0])).items()
    }


def flatten_metrics(fleet):
    for reading in fleet.readings:
        for pos, measurement in enumerate(extract_measurements(reading.payload), 1):
            yield reading.seq, pos, reading.devname, reading.ts, *measurement


def metric_points(fleet):
    return [
        (*series, *point) for series, points in fleet.series.items() for point in points
    ]


def wide_readings(fleet):
    for key, points in group_by(
        metric_points(fleet), lambda point: (point[0], point[4])
    ).items():
        columns = {
            name: []
            for name in ("temp", "rh", "pressure", "pm25", "pm10", "co2", "voc", "vbat")
        }
        for _, sensor, metric, unit, _, value in points:
            if metric != "temp":
                columns.get(metric, []).append(value)
            elif sensor == "env" and unit in ("C", "F"):
                columns[metric].append(value if unit == "C" else (value - 32) * 5 / 9)
        yield *key, *(fmean(values) if values else None for values in columns.values())


def metric_rollups(fleet):
    groups = defaultdict(list)
    for devname, *metric_key, ts, value in metric_points(fleet):
        for grain, width in (("hour", HOUR), ("day", DAY)):
            groups[grain, "device", devname, *metric_key, ts - ts % width].append(value)
            groups[grain, "fleet", "*", *metric_key, ts - ts % width].append(value)
    return [
        (*key, len(v), min(v), max(v), fmean(v), median(v)) for key, v in groups.items()
    ]


def panel_series(fleet):
    series_by_metric = group_by(fleet.series, lambda series: (series[0], series[2]))
    for panel in fleet.table("panel_requests"):
        if None in panel.values() or panel["bucket_s"] < 1:
            continue
        width = panel["bucket_s"] * SECOND
        for series in series_by_metric[panel["devname"], panel["metric"]]:
            points_in_range = [
                p
                for p in fleet.series[series]
                if panel["from_ts"] <= p[0] < panel["to_ts"]
            ]
            for start, v in group_values_by(
                points_in_range, lambda ts: ts - ts % width
            ).items():
                yield panel["panel_id"], series[1], series[3], start, len(v), fmean(
                    v
                ), min(v), max(v)


def moving_averages(fleet):
    for series, points in fleet.series.items():
        times, values = zip(*points)
        for i, point in enumerate(points):
            hour_window, day_window = (
                values[bisect_right(times, point[0] - w) : i + 1] for w in (HOUR, DAY)
            )
            yield *series, *point, len(hour_window), fmean(hour_window), len(
                day_window
            ), fmean(day_window)


def resample_series(fleet):
    step = 900 * SECOND
    for series, points in fleet.series.items():
        times = [ts for ts, _ in points]
        for grid_ts in range(times[0] + -times[0] % step, times[-1] + 1, step):
            (t0, v0), (t1, v1) = (
                points[bisect_right(times, grid_ts) - 1],
                points[bisect_left(times, grid_ts)],
            )
            if t1 - t0 <= 2 * HOUR:
                yield *series, grid_ts, v0 + (v1 - v0) * (grid_ts - t0) / (
                    t1 - t0 or 1
                ), (t1 - t0) / SECOND


def time_weighted_means(fleet):
    for series, points in fleet.series.items():
        durations, weighted_sums = Counter(), Counter()
        for (ts, value), (next_ts, _) in zip(
            points, [*points[1:], (points[-1][0] + HOUR, None)]
        ):
            end = min(next_ts, ts + HOUR)
            while ts < end:
                segment_end = min(end, ts - ts % DAY + DAY)
                durations[day_of(ts)] += segment_end - ts
                weighted_sums[day_of(ts)] += value * (segment_end - ts)
                ts = segment_end
        yield from (
            (*series, day, durations[day] / SECOND, weighted_sums[day] / durations[day])
            for day in durations
        )


def smooth_series(fleet):
    for series, points in fleet.series.items():
        prev_ts, smoothed = points[0]
        for ts, value in points:
            decay = 0.5 ** ((ts - prev_ts) / HOUR)
            prev_ts = ts
            smoothed = decay * smoothed + (1 - decay) * value
            yield *series, ts, value, smoothed


def threshold_alerts(fleet):
    for rule in fleet.table("alert_rules"):
        high = rule["raise_above"]
        low = rule["clear_below"]
        if None in (high, low) or not low <= high:
            continue
        for series in (
            s for s in fleet.series if s[2:] == (rule["metric"], rule["unit"] or "")
        ):
            alert = []
            for ts, value in [*fleet.series[series], (None, None)]:
                if alert and (ts is None or value < low):
                    yield rule["rule_id"], *series, alert[0][0], ts, len(alert), max(
                        v for _, v in alert
                    )
                    alert = []
                elif ts is not None and (alert or value > high):
                    alert.append((ts, value))


def top_devices(fleet):
    partitions = defaultdict(list)
    for (devname, sensor, metric, unit), points in fleet.series.items():
        for day, values in group_values_by(points, day_of).items():
            if len(values) >= 12:
                partitions[day, metric, unit].append(
                    (devname, sensor, len(values), fmean(values))
                )
    for partition_key, rows in partitions.items():
        rows.sort(key=lambda row: (-round(row[3], 6), row))
        yield from (
            (*partition_key, rank, *row) for rank, row in enumerate(rows[:10], 1)
        )


def metric_outliers(fleet):
    for series, points in fleet.series.items():
        median_value = median(value for _, value in points)
        mad = median(abs(value - median_value) for _, value in points)
        for ts, value in points if len(points) >= 10 and mad else ():
            if abs(score := 0.6745 * (value - median_value) / mad) > 3.5:
                yield *series, ts, value, median_value, mad, score


def metric_correlations(fleet):
    for device_series in group_by(
        sorted(fleet.series), lambda series: series[0]
    ).values():
        for a, b in combinations(device_series, 2):
            b_values = dict(fleet.series[b])
            pairs = [
                (value, b_values[ts]) for ts, value in fleet.series[a] if ts in b_values
            ]
            if len(pairs) >= 30:
                xs, ys = zip(*pairs)
                has_variance = len(set(xs)) > 1 and len(set(ys)) > 1
                yield *a, *b[1:], len(pairs), (
                    correlation(xs, ys) if has_variance else None
                )


def clipped_baselines(fleet):
    for series, points in fleet.series.items():
        inliers = np.array([value for _, value in points])
        n_iterations = 0
        while (
            is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-6
        ).any():
            inliers = inliers[~is_outlier]
            n_iterations = n_iterations + 1
        yield *series, len(points), len(
            inliers
        ), n_iterations, inliers.mean(), inliers.min(), inliers.max()


def level_shifts(fleet):
    def cost(values):
        return values.var() * len(values)

    def split_segments(values, start, min_gain):
        total_cost = cost(values)
        splits = range(12, len(values) - 11)
        gains = {
            split: total_cost - cost(values[:split]) - cost(values[split:])
            for split in splits
        }
        split = max(gains, key=gains.get, default=None)
        if split is None or gains[split] <= min_gain or values.min() == values.max():
            return [(start, values)]
        return split_segments(values[:split], start, min_gain) + split_segments(
            values[split:], start + split, min_gain
        )

    for series, points in fleet.series.items():
        values = np.array([value for _, value in points])
        for start, segment in split_segments(values, 0, 0.2 * cost(values)):
            yield *series, points[start][0], points[start + len(segment) - 1][0], len(
                segment
            ), segment.mean()


def sensor_offsets(fleet):
    for peer_series in group_by(fleet.series, lambda series: series[1:]).values():
        hourly_values = [
            group_values_by(fleet.series[series], lambda ts: ts // HOUR)
            for series in peer_series
        ]
        hour_index = {
            hour: len(peer_series) + i
            for i, hour in enumerate(set().union(*hourly_values))
        }
        normal_matrix = np.diag([1.0] * len(peer_series) + [0.0] * len(hour_index))
        rhs = np.zeros(len(normal_matrix))
        for series_index, hours in enumerate(hourly_values):
            for hour, values in hours.items():
                indices = [series_index, hour_index[hour]]
                normal_matrix[np.ix_(indices, indices)] += 1
                rhs[indices] += fmean(values)
        for series, hours, bias in zip(
            peer_series, hourly_values, np.linalg.solve(normal_matrix, rhs)
        ):
            yield *series, len(hours), bias


def humidity_correction(fleet):
    rows = [
        (r[0], r[1], r[5], r[3])
        for r in wide_readings(fleet)
        if None not in (r[3], r[5])
    ]
    for device_rows in group_by(rows, lambda row: row[0]).values():
        _, _, pm25, rh = zip(*device_rows)
        can_fit = len(device_rows) >= 30 and max(rh) - min(rh) >= 1
        slope = linear_regression(rh, pm25).slope if can_fit else None
        yield from (
            (*row, slope, row[2] - slope * (row[3] - 50) if can_fit else None)
            for row in device_rows
        )


def climate_anomaly_scores(fleet):
    rows = [row[:4] for row in wide_readings(fleet) if None not in row[2:4]]
    cutoff = max((row[1] for row in rows), default=0) // DAY * DAY
    for device_rows in group_by(rows, lambda row: row[0]).values():
        train = np.array([row[2:] for row in device_rows if row[1] < cutoff])
        can_score = (
            len(train) >= 30
            and train.var(axis=0, ddof=1).min() > 1e-6
            and abs(np.corrcoef(train.T)[0, 1]) < 0.999
        )
        for devname, ts, *features in (row for row in device_rows if row[1] >= cutoff):
            if can_score:
                deviation = features - train.mean(axis=0)
                score = float(deviation @ np.linalg.inv(np.cov(train.T)) @ deviation)
            yield devname, ts, len(train), *(
                (score, score > 13.8155) if can_score else (None, None)
            )
