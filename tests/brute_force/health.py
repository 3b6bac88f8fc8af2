"""Brute-force reference implementations of the device and delivery health checks."""

from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from math import ceil
from statistics import linear_regression, median

from tests.brute_force import basics
from tests.brute_force.basics import DAY, SECOND, day_of, group_by, extract_measurements
from tests.brute_force.states import group_by_device, group_by_device_state, split_where
from tests.brute_force.store import Store, apply_retention, loaded


def silent_devices(fleet):
    now = max((row["arrival_ts"] for row in fleet.feed), default=0)
    for ring in loaded(fleet).rings.values():
        if (
            n_missed := basics.divide_half_up(now - ring.time, ring.interval_s * SECOND)
        ) >= 3:
            yield ring.devid, ring.devname, ring.time, n_missed, n_missed >= ring.numrows


def daily_completeness(fleet):
    store = Store(fleet)
    deliveries = group_by(
        store.load(fleet.feed), lambda row: (row.devid, day_of(row.arrival_ts))
    )
    for day in {day for _, day in deliveries}:
        for ring in store.rings.values():
            times = [row.arrival_ts for row in deliveries[ring.devid, day]]
            n_expected = ceil(86400 / ring.interval_s)
            n_covered = len({ts % DAY // (ring.interval_s * SECOND) for ts in times})
            gaps = [(b - a) / SECOND for a, b in pairwise(sorted(set(times)))]
            median_gap = median(gaps) if gaps else None
            yield ring.devid, day, len(
                times
            ), n_expected, n_covered, n_covered / n_expected, median_gap


def ring_fidelity(fleet):
    store = Store(fleet)
    retained_by_device = group_by(apply_retention(fleet), lambda row: row[1])
    for devid, rows in group_by(store.load(fleet.feed), lambda row: row.devid).items():
        n_ticks, retained = len({row.tick for row in rows}), retained_by_device[devid]
        counts = len(rows), len(rows) - n_ticks, n_ticks - len(retained), len(retained)
        yield devid, store.rings[devid].devname, *counts, max(
            abs(row[5] - row[4]) for row in retained
        ) / SECOND


def late_arrival_report(fleet):
    row_counts = Counter(row["devname"] for row in fleet.table("feed"))
    for devname, rows in group_by(fleet.feed, lambda row: row["devname"]).items():
        times = [row["arrival_ts"] for row in rows]
        delays = [
            (max_ts - ts) / SECOND
            for ts, max_ts in zip(times, accumulate(times, max))
            if ts < max_ts
        ]
        if devname is not None:
            delay_stats = (median(delays), max(delays)) if delays else (None, None)
            yield devname, row_counts[devname], row_counts[devname] - len(rows), len(
                delays
            ), *delay_stats


def sensor_inventory(fleet):
    reports_by_sensor = defaultdict(list)
    for reading in fleet.readings:
        sensors = {
            basics.as_text(basics.field(s, "sensor"))
            for s in basics.extract_sensors(reading.payload)
        }
        measurements = extract_measurements(reading.payload)
        for name in sensors - {None}:
            reports_by_sensor[reading.devname, name].append(
                (reading.ts, [m for m in measurements if m.sensor == name])
            )
    for key, reports in reports_by_sensor.items():
        n_empty = sum(all(m.value is None for m in samples) for _, samples in reports)
        metrics = sorted({m.metric for _, samples in reports for m in samples} - {None})
        yield *key, len(reports), n_empty, reports[0][0], reports[-1][0], metrics


def payload_schema_profile(fleet):
    def walk(path, value):
        yield path, basics.json_type(value)
        if isinstance(value, dict):
            for key, item in value.items():
                yield from walk(f"{path}.{key}", item)
        elif isinstance(value, list):
            for item in value:
                yield from walk(f"{path}[]", item)

    readings_by_field = defaultdict(list)
    for reading in fleet.readings:
        for key in walk("$", reading.payload):
            readings_by_field[key].append(reading)
    for key, readings in readings_by_field.items():
        yield *key, len(readings), len({r.seq for r in readings}), len(
            {r.devname for r in readings}
        ), readings[0].ts


def mask_history(fleet):
    for key, flags in group_by_device_state(
        f for f in fleet.flags if f.mask is not None
    ).items():
        runs = split_where(flags, lambda a, b: a.mask != b.mask)
        for run, valid_to in zip(runs, [*(run[0].ts for run in runs[1:]), None]):
            yield *key, run[0].mask, run[0].ts, valid_to, len(run)


def unexplained_status_bits(fleet):
    unmapped_bit_times = defaultdict(list)
    for (devname, ts), flags in group_by(fleet.flags, lambda flag: flag[:2]).items():
        for bit in range(64) if flags[0].status else ():
            if flags[0].status >> bit & 1 and not any(
                (flag.mask or 0) >> bit & 1 for flag in flags
            ):
                unmapped_bit_times[devname, bit].append(ts)
    return [
        (*key, len(times), min(times), max(times))
        for key, times in unmapped_bit_times.items()
    ]


def device_boot_sessions(fleet):
    for devname, readings in group_by_device(fleet.readings).items():
        reported_uptimes = [
            (r.ts, {m.timemillis for m in extract_measurements(r.payload)} - {None})
            for r in readings
        ]
        min_uptimes = [(ts, min(values)) for ts, values in reported_uptimes if values]
        for session in split_where(min_uptimes, lambda a, b: a[1] - b[1] > 60000):
            times, uptimes = zip(*session)
            elapsed_ms = [(ts - times[0]) / 1000 for ts in times]
            clock_rate = (
                linear_regression(elapsed_ms, uptimes).slope
                if elapsed_ms[-1] >= 60000
                else None
            )
            yield devname, times[0], times[-1], len(session), uptimes[-1], clock_rate


def stuck_sensors(fleet):
    fault_keys = {
        flag[:2]
        for flag in fleet.flags
        if (flag.state, flag.active) == ("sensor_fault", 1)
    }
    for series, points in fleet.series.items():
        for run in split_where(points, lambda a, b: a[1] != b[1]):
            if len(run) >= 6:
                has_fault = any((series[0], ts) in fault_keys for ts, _ in run)
                yield *series, run[0][0], run[-1][0], len(run), run[0][1], has_fault


def split_default_senders(fleet):
    features = {}
    for row in fleet.table("default_feed") + fleet.table("feed"):
        if (
            row["devname"] == "default"
            and (payload := basics.parse(row["datastring"])) is not basics.INVALID
        ):
            samples = extract_measurements(payload)
            uptimes = [
                m.timemillis
                for m in samples
                if m.timemillis is not None and m.timemillis >= 0
            ]
            boot_ms = row["arrival_ts"] // 1000 - min(uptimes) if uptimes else None
            masks = frozenset(
                flag[2:4] for flag in basics.extract_flags(None, None, payload)
            )
            features[row["seq"]] = (
                row["arrival_ts"],
                boot_ms,
                (frozenset({m.sensor for m in samples} - {None}), masks),
            )
    boot_times = {
        seq: boot_ms for seq, (_, boot_ms, _) in features.items() if boot_ms is not None
    }
    senders = {}
    for seqs in group_by(
        sorted(boot_times, key=boot_times.get), lambda seq: features[seq][2]
    ).values():
        splits = [
            i
            for i in range(1, len(seqs))
            if boot_times[seqs[i]] - boot_times[seqs[i - 1]] > 10_000
        ]
        for cluster in (
            seqs[start:end]
            for start, end in pairwise([0, *splits, len(seqs)])
            if end - start >= 5
        ):
            senders.update(dict.fromkeys(cluster, min(cluster)))
    for seq, (ts, boot_ms, _) in features.items():
        if seq in senders:
            yield seq, ts, boot_ms, senders[seq], "linked"
            continue
        matches = [
            (abs(boot_times[other] - boot_ms), sender)
            for other, sender in senders.items()
            if boot_ms is not None
        ]
        distance, sender = min(matches, default=(10_001, None))
        yield seq, ts, boot_ms, *(
            (sender, "nearest") if distance <= 10_000 else (None, "unknown")
        )
