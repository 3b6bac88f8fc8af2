"""Tests for sketches, compression and ML models against error bounds and held-out data."""

import json
import math
import random
from collections import defaultdict
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, timestamp_micros

from fleetring.models import forecast, offsets, onset, outages
from fleetring.models.profiles import cluster_profiles
from fleetring.operators.metrics import pivot_readings
from fleetring.operators.readings import ReadingLog
from fleetring.operators.segments import compress_series
from fleetring.plans import inputs, learning, series, states
from fleetring.scale.blocks import BLOCK_ROWS_SETTING, Blocks
from fleetring.schemas import SERIES_KEY
from fleetring.sources.catalog import Catalog
from tests.brute_force import series as brute_force
from tests.brute_force import states as brute_force_states
from tests.brute_force.basics import DAY, HOUR, SECOND, Fleet, day_of, group_by
from tests.comparing import (
    POINTS_SCHEMA,
    assert_same_rows,
    make_df,
    collect_rows,
    timestamps_to_micros,
)
from tests.odd_fleet import START


@pytest.fixture(scope="module")
def fleet(data_root):
    return Fleet(data_root / "sf0.01")


def to_pandas(df):
    return pd.DataFrame(collect_rows(df), columns=df.columns)


def compute_roc_auc(labels, scores):
    ranks = scores.rank()[labels == 1]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (labels == 0).sum()


def test_approx_quantiles_are_within_rank_error(spark, fleet):
    groups = defaultdict(list)
    for _, *metric_key, ts, value in brute_force.metric_points(fleet):
        for period in (str(day_of(ts)), "all"):
            groups[period, *metric_key].append(value)
    rows = collect_rows(series.approx_metric_quantiles(spark, fleet.path))
    assert_same_rows(
        [row[:5] for row in rows],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for row in rows:
        values = np.array(groups[row[:4]])
        assert values.min() <= row[5] <= row[6] <= row[7] <= values.max()
        for q, estimate in zip((0.5, 0.9, 0.99), row[5:]):
            assert (values < estimate).sum() <= (q + 0.005) * len(values) + 1
            assert (values <= estimate).sum() >= (q - 0.005) * len(values) - 1


def test_approx_device_counts_are_within_relative_error(spark, make_fleet):
    rng = random.Random(8)
    payload = json.dumps({"status": 1, "status masks": {"on": 1, "off": 2}})
    feed = [
        (n, str(rng.randrange(9000)), payload, START + n * 5 * SECOND)
        for n in range(30_000)
    ]
    feed.append((-1, "", payload, START - 1))
    active_devices = defaultdict(list)
    for _, name, _, ts in feed:
        for period in (
            f"{datetime.fromtimestamp(ts // SECOND, UTC):%Y-%m-%dT%H}",
            str(day_of(ts)),
            "all",
        ):
            active_devices["on", period].append(name)
    rows = collect_rows(states.approx_active_devices(spark, make_fleet(feed=feed).path))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(names)) for key, names in active_devices.items()],
    )
    for *key, _, estimate in rows:
        assert estimate == pytest.approx(len(set(active_devices[tuple(key)])), rel=0.05)


def count_required_points(times, values, tolerance):
    error = abs(values - np.interp(times, times[[0, -1]], values[[0, -1]]))
    if error.max() <= tolerance:
        return min(len(times), 2)
    halves = (slice(error.argmax() + 1), slice(error.argmax(), None))
    return (
        sum(
            count_required_points(times[half], values[half], tolerance)
            for half in halves
        )
        - 1
    )


@pytest.mark.parametrize("block_rows", [1000, 100_000])
def test_compression_stays_within_tolerance_with_few_points(spark, fleet, block_rows):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, block_rows)
    rows = sorted(collect_rows(series.compress_series(session, fleet.path)))
    rows_by_series = group_by(rows, lambda row: row[:4])
    baseline_count = 0
    for series_key, points in fleet.series.items():
        compressed = [row[4:] for row in rows_by_series[series_key]]
        assert set(compressed) <= set(points) and (compressed[0], compressed[-1]) == (
            points[0],
            points[-1],
        )
        times, values = map(np.array, zip(*points))
        tolerance = 0.05 * np.ptp(values) + 1e-6
        assert abs(values - np.interp(times, *zip(*compressed))).max() <= tolerance
        baseline_count += count_required_points(times, values, tolerance)
    assert len(set(rows)) == len(rows) <= 1.1 * baseline_count


def test_long_smooth_series_compresses_identically_with_and_without_splitting(spark):
    times = np.arange(30_000) * 7 * SECOND
    values = np.sin(times / (0.2 * DAY)) + (times == 700 * SECOND)
    points = make_df(
        spark,
        [
            ("default", "env", "temp", "C", *point)
            for point in zip(times.tolist(), values)
        ],
        POINTS_SCHEMA,
    )
    split_blocks = Blocks.of_sizes(
        points, ["devname"], ["ts"], total=len(times), largest=len(times)
    )
    compressed = collect_rows(compress_series(points, split_blocks))
    assert split_blocks.crowded and len(compressed) <= 1.5 * count_required_points(
        times, values, 0.05 * np.ptp(values)
    )
    assert_same_rows(
        compress_series(points, Blocks(n_keys=1, limit=len(times))), compressed
    )


def test_compression_is_independent_of_block_size(spark, crowded_spark, odd_fleet):
    assert_same_rows(
        *(
            series.compress_series(session, odd_fleet.path)
            for session in (spark, crowded_spark)
        )
    )


def test_long_zigzag_is_compressed_in_subquadratic_time(spark):
    n_points = 200_000
    series_columns = [f"'x' AS {name}" for name in SERIES_KEY]
    zigzag_df = spark.range(n_points).selectExpr(
        *series_columns,
        "timestamp_seconds(id) AS ts",
        "double(abs(id % 20 - 10)) AS value",
    )
    compressed_df = compress_series(zigzag_df, Blocks(n_keys=1, limit=n_points))
    times, values = zip(*sorted(collect_rows(compressed_df.select("ts", "value"))))
    seconds = np.arange(n_points)
    assert (
        abs(np.interp(seconds * SECOND, times, values) - abs(seconds % 20 - 10)).max()
        <= 0.5 + 1e-6
    )
    assert len(times) <= 1.1 * n_points / 10


def test_iterative_solver_matches_brute_force_offsets(spark):
    rng = random.Random(9)
    fleet = Fleet("unused")
    fleet.series = {
        (str(device), "env", metric, ""): [
            (hour * HOUR, 1000 + hour + device + rng.random())
            for hour in sorted(rng.sample(range(5), 3))
        ]
        for metric, n_devices in (("shared", 12), ("alone", 1))
        for device in range(n_devices)
    }
    points = make_df(spark, brute_force.metric_points(fleet), POINTS_SCHEMA)
    offsets_df = offsets.sensor_offsets(points, max_direct_hours=0)
    assert_same_rows(offsets_df, brute_force.sensor_offsets(fleet), 1e-7)


def test_forecasts_beat_previous_hour_baseline_and_are_deterministic(
    spark, fleet, tmp_path
):
    result = learning.forecast_hourly_means(spark, fleet.path, tmp_path)
    cutoff = max(points[-1][0] for points in fleet.series.values()) // DAY * DAY
    expected = []
    for series_key, points in fleet.series.items():
        hours = brute_force.group_values_by(points, lambda ts: ts - ts % HOUR)
        test_hours = (hour for hour in hours if hour >= cutoff and hour - HOUR in hours)
        expected += [
            (*series_key, hour, np.mean(hours[hour]), np.mean(hours[hour - HOUR]))
            for hour in test_hours
        ]
    assert_same_rows(result.drop("predicted"), expected)

    groups = [
        group
        for _, group in to_pandas(result).groupby(["metric", "unit"])
        if len(group) >= 200
    ]
    error_ratios = [
        abs(g.predicted - g.actual).sum() / abs(g.previous - g.actual).sum()
        for g in groups
    ]
    assert np.mean(error_ratios) < 0.85
    assert_same_rows(learning.forecast_hourly_means(spark, fleet.path), result)
    assert not Catalog(spark, tmp_path).read("forecast_model").isEmpty()


def test_onset_risk_auc_beats_base_rates(spark, fleet, tmp_path):
    cutoff = fleet.flags[-1].ts // DAY * DAY
    examples = [
        (flag, next_flag)
        for flags in brute_force_states.group_by_device_state(fleet.flags).values()
        for flag, next_flag in zip(flags, flags[1:])
        if flag.active == 0 and next_flag.active is not None
    ]
    result = learning.predict_state_onset(spark, fleet.path, tmp_path)
    held_out = [
        (flag.devname, flag.state, flag.ts, next_flag.active)
        for flag, next_flag in examples
        if flag.ts >= cutoff
    ]
    assert_same_rows(result.drop("risk"), held_out)

    scored = to_pandas(result)
    training_labels = pd.DataFrame(
        [next_flag for _, next_flag in examples if next_flag.ts < cutoff]
    )
    base_rates = training_labels.groupby("state").active.mean()
    baseline_auc = compute_roc_auc(scored.label, scored.state.map(base_rates).fillna(0))
    assert scored.risk.between(0, 1).all()
    assert compute_roc_auc(scored.label, scored.risk) > baseline_auc + 0.05
    assert Catalog(spark, tmp_path).read("onset_model").count() == len(base_rates)


def test_model_features_do_not_leak_future_data(spark, odd_fleet):
    cutoff = timestamp_micros(lit(START + 40 * HOUR))

    def build_features_at_cutoff(feed):
        log = ReadingLog.of(feed)
        hours = forecast.build_forecast_inputs(log.points()).where(
            col("hour_start") <= cutoff
        )
        flags = onset.build_onset_examples(
            log.flags(), pivot_readings(log.points()), log.blocks
        )
        return hours.drop("actual"), flags.where(col("ts") < cutoff).drop(
            "label", "label_ts"
        )

    feed = inputs.feed(spark, odd_fleet.path)
    for full_df, past_df in zip(
        build_features_at_cutoff(feed),
        build_features_at_cutoff(feed.where(col("arrival_ts") < cutoff)),
    ):
        assert_same_rows(full_df, past_df)


def test_profile_clusters_are_compact_and_deterministic(spark, fleet, tmp_path):
    temps_by_device = defaultdict(lambda: defaultdict(list))
    for devname, ts, temp, *_ in brute_force.wide_readings(fleet):
        if temp is not None:
            temps_by_device[devname][ts % DAY // (4 * HOUR)].append(temp)
    complete = {
        name: buckets for name, buckets in temps_by_device.items() if len(buckets) == 6
    }
    means = {
        name: np.array([np.mean(buckets[n]) for n in range(6)])
        for name, buckets in complete.items()
    }

    result = learning.cluster_daily_profiles(spark, fleet.path, tmp_path)
    devices = to_pandas(result)
    profiles = np.stack(devices.profile)
    assert sorted(devices.devname) == sorted(means) and set(devices.cluster_id) == {
        0,
        1,
        2,
        3,
    }
    assert profiles == pytest.approx(
        np.stack([means[name] - means[name].mean() for name in devices.devname])
    )
    centroids = (
        pd.DataFrame(profiles).groupby(devices.cluster_id).transform("mean").to_numpy()
    )
    assert devices.distance.to_numpy() == pytest.approx(
        np.linalg.norm(profiles - centroids, axis=1)
    )
    assert (devices.distance**2).sum() < 0.2 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    rerun_result = learning.cluster_daily_profiles(spark, fleet.path)
    assert_same_rows(
        rerun_result.select("devname", "cluster_id"),
        result.select("devname", "cluster_id"),
    )
    assert Catalog(spark, tmp_path).read("cluster_centres").count() == 4


def test_identical_profiles_form_single_cluster(spark):
    profiles_df = spark.range(3).selectExpr(
        "string(id) AS devname", "array_repeat(0D, 6) AS profile"
    )
    assert cluster_profiles(profiles_df).select("cluster_id").distinct().count() == 1


def collect_filled_hours(points):
    return to_pandas(
        outages.fill_long_outages(
            outages.observed_hours(points, Blocks(n_keys=1, limit=10**6))
        )
    )


def test_imputation_beats_linear_interpolation_on_held_out_hours(spark, data_root):
    rng = random.Random(10)
    observed = []
    held_out = []
    points = timestamps_to_micros(
        series.metric_points(spark, data_root / "sf0.1").toArrow()
    ).to_pandas()
    for _, group in points.sort_values("ts").groupby(SERIES_KEY):
        start = (group.ts.iloc[0] // HOUR + rng.randrange(10, 40)) * HOUR
        in_gap = group.ts.between(start, start + 8 * HOUR - 1)
        in_gap &= (~in_gap).sum() >= 48 and rng.random() < 0.5
        observed.append(group[~in_gap])
        hour = group.ts[in_gap] // HOUR * HOUR
        interpolated = np.interp(
            hour + HOUR // 2, group.ts[~in_gap], group.value[~in_gap]
        )
        held_out.append(group[in_gap].assign(hour_start=hour, straight=interpolated))

    observed_df = spark.createDataFrame(
        pa.table(pd.concat(observed, ignore_index=True))
    )
    filled = collect_filled_hours(observed_df.withColumn("ts", timestamp_micros("ts")))
    assert filled[filled.metric.str.match("pm|bin")].low.min() >= 0
    filled = filled.merge(
        pd.concat(held_out)
        .groupby([*SERIES_KEY, "hour_start"], as_index=False)
        .median()
    )
    assert set(filled.metric) == set(points.metric)
    assert 0.85 < filled.value.between(filled.low, filled.high).mean() < 0.95
    for metric, hours in filled.groupby(filled.metric.str.split("_").str[0]):
        mae_ratio = (
            abs(hours.estimate - hours.value).mean()
            / abs(hours.straight - hours.value).mean()
        )
        # Few devices report particle counts by size, so the "bin" metrics have too little training data.
        assert mae_ratio < (1.1 if metric == "bin" else 0.9)
        assert (
            metric == "bin"
            or 0.75 < hours.value.between(hours.low, hours.high).mean() < 0.95
        )


def test_trailing_outage_is_imputed_to_end_of_data(spark):
    points = [
        (
            str(device),
            "env",
            "temp",
            "C",
            hour * HOUR,
            20 + 5 * math.sin(hour * math.pi / 12),
        )
        for device in range(6)
        for hour in range(72 if device else 60)
    ]
    filled = collect_filled_hours(make_df(spark, points, POINTS_SCHEMA)).sort_values(
        "hour_start"
    )
    assert list(zip(filled.devname, filled.hour_start)) == [
        ("0", hour * HOUR) for hour in range(60, 72)
    ]
    assert list(filled.estimate) == pytest.approx(
        [point[-1] for point in points[-12:]], abs=1
    )


def test_stuck_sensor_values_are_imputed(spark):
    def get_true_value(device, ts):
        return 20 + device + 5 * math.sin(2 * math.pi * ts / DAY)

    def get_reported_value(device, ts):
        return get_true_value(
            device, 30 * HOUR if device == 0 and 30 * HOUR <= ts < 40 * HOUR else ts
        )

    times = range(HOUR // 2, 3 * DAY, HOUR)
    points = [
        (str(n), "env", "temp", "C", ts, get_reported_value(n, ts))
        for n in range(6)
        for ts in times
    ]
    filled = collect_filled_hours(make_df(spark, points, POINTS_SCHEMA))
    assert (
        set(zip(filled.devname, filled.cause)) == {("0", "frozen")} and len(filled) == 9
    )
    expected = np.array(
        [get_true_value(0, hour + HOUR // 2) for hour in filled.hour_start]
    )
    assert (
        abs(filled.estimate - expected).mean()
        < 0.2 * abs(get_true_value(0, 30 * HOUR) - expected).mean()
    )


def test_injected_root_causes_rank_first(spark, make_fleet):
    """Inject staggered overheating, restarts and upgrades for each device, plus one fleet-wide link failure."""
    rng, feed = random.Random(11), []
    for device in range(12):
        spike_step, restart_step, upgrade_step = (
            15 + 100 * kind + 7 * device for kind in range(3)
        )
        for n in range(340):
            status = (
                (n == spike_step + 1)
                + 2 * (n == restart_step + 1)
                + 4 * (n == upgrade_step + 1)
                + 8 * (n == 330)
            )
            masks = {"overheat": 1, "warming_up": 2, "fault": 4, "link_down": 8}
            masks["spare"] = 16 << (n >= upgrade_step)
            uptime = (n - restart_step * (n >= restart_step)) * 900_000
            data = [
                {
                    "name": "temp",
                    "value": rng.gauss(20, 0.1) + 30 * (n == spike_step),
                    "timemillis": uptime,
                }
            ]
            payload = {
                "status": status,
                "status masks": masks,
                "output": [{"sensor": "env", "data": data}],
            }
            feed.append(
                (len(feed), str(device), json.dumps(payload), START + n * 900 * SECOND)
            )
    causes = to_pandas(
        learning.explain_incidents(spark, make_fleet(feed=feed).path).where("rank = 1")
    )
    assert len(causes) == 12 * 4 and (causes.seen_at <= causes.start_time).all()
    assert set(
        zip(causes.first_state, causes.cause.str.split("_").str[0], causes.subject)
    ) == {
        ("overheat", "metric", "env.temp"),
        ("warming_up", "restart", "uptime"),
        ("fault", "firmware", "masks"),
        ("link_down", "fleet", "link_down"),
    }


def test_noise_and_readings_at_incident_start_are_not_root_causes(spark, make_fleet):
    rng, feed = random.Random(12), []
    for device in range(20):
        for n in range(300):
            fault = rng.random() < 0.03
            data = [
                {"name": "temp", "value": rng.gauss(20, 1)},
                {"name": "rh", "value": 50 + 40 * fault},
            ]
            payload = {
                "status": int(fault),
                "status masks": {"fault": 1},
                "output": [{"sensor": "env", "data": data}],
            }
            feed.append(
                (
                    len(feed),
                    str(device),
                    json.dumps(payload),
                    START + (n * 900 + device) * SECOND,
                )
            )
    causes = to_pandas(
        learning.explain_incidents(spark, make_fleet(feed=feed).path).where("rank = 1")
    )
    assert len(causes) > 100 and (causes.cause == "unexplained").mean() > 0.9


def test_every_incident_has_one_top_ranked_cause(spark, odd_fleet):
    top_causes_df = learning.explain_incidents(spark, odd_fleet.path).where("rank = 1")
    incidents = [
        incident[:2] for incident in brute_force_states.device_incidents(odd_fleet)
    ]
    assert_same_rows(top_causes_df.select("devname", "start_time"), incidents)
