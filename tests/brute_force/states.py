"""Brute-force reference implementations of the status flag and event analytics."""

from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import groupby, pairwise
from math import inf
from statistics import fmean

from tests.brute_force.basics import (
    DAY,
    HOUR,
    SECOND,
    day_of,
    detect_edges,
    group_by,
    to_unsigned_hex,
)


def group_by_device_state(rows):
    return group_by(rows, lambda row: (row.devname, row.state))


def group_by_device(rows):
    return group_by(rows, lambda row: row[0])


def split_where(items, is_boundary):
    """Split a list into runs, starting a new run wherever ``is_boundary(prev, item)`` is true."""
    runs = [[item] for item in items[:1]]
    for prev, item in pairwise(items):
        if is_boundary(prev, item):
            runs.append([])
        runs[-1].append(item)
    return runs


def decode_flags(fleet):
    return fleet.flags


def status_edges(fleet):
    for curr, prev in detect_edges(fleet.flags):
        yield curr.devname, curr.state, curr.ts, (
            "rising" if curr.active else "falling"
        ), curr.status, prev.ts


def pair_edges(fleet):
    latest_ts = {reading.devname: reading.ts for reading in fleet.readings}
    return [
        (*event[:4], event.end or latest_ts[event.devname], event.status)
        for event in fleet.events
    ]


def panel_annotations(fleet):
    events = group_by_device(fleet.events)
    for panel in fleet.table("panel_requests"):
        from_ts, to_ts = panel["from_ts"], panel["to_ts"]
        for event in (
            events[panel["devname"]] if from_ts and to_ts and from_ts < to_ts else ()
        ):
            if event.start < to_ts and (event.end or inf) > from_ts:
                yield panel["panel_id"], *event[1:], max(event.start, from_ts), min(
                    event.end or inf, to_ts
                )


def current_states(fleet):
    for key, flags in group_by_device_state(
        f for f in fleet.flags if f.active is not None
    ).items():
        runs = [list(run) for _, run in groupby(flags, lambda flag: flag.active)]
        yield *key, flags[-1].active, flags[-1].ts, runs[-1][0].ts, len(runs) > 1


def state_reliability(fleet):
    for key, events in group_by_device_state(fleet.events).items():
        durations = [
            (event.end - event.start) / SECOND for event in events if event.end
        ]
        start_gaps = [(b.start - a.start) / SECOND for a, b in pairwise(events)]
        duration_stats = (
            (fmean(durations), max(durations)) if durations else (None, None)
        )
        yield *key, len(events), len(events) - len(durations), *duration_stats, (
            fmean(start_gaps) if start_gaps else None
        )


def state_daily_duration(fleet):
    intervals_by_day = defaultdict(list)
    for devname, state, start, _, until, _ in pair_edges(fleet):
        for midnight in range(start - start % DAY, until, DAY) if until > start else ():
            intervals_by_day[devname, state, day_of(midnight)].append(
                (max(start, midnight), min(until, midnight + DAY))
            )
    for key, intervals in intervals_by_day.items():
        duration, max_end = 0, -inf
        for start, end in sorted(intervals):
            duration = duration + max(0, end - max(start, max_end))
            max_end = max(max_end, end)
        yield *key, duration / SECOND, len(intervals)


def device_incidents(fleet):
    for devname, events in group_by_device(fleet.events).items():
        incidents, max_end = [], -inf
        for event in events:
            if event.start > max_end:
                incidents.append([])
            incidents[-1].append(event)
            max_end = max(max_end, event.end or inf)
        for incident in incidents:
            end = (
                None
                if any(event.end is None for event in incident)
                else max(event.end for event in incident)
            )
            yield devname, incident[0].start, end, len(incident), sorted(
                {event.state for event in incident}
            )


def concurrent_events(fleet):
    for state, events in group_by(fleet.events, lambda event: event.state).items():
        by_start = group_by(events, lambda e: e.start)
        by_end = group_by(events, lambda e: e.end)
        active_events, prev_count = set(), 0
        for ts in sorted({*by_start, *by_end} - {None}):
            active_events = (active_events | set(by_start[ts])) - set(by_end[ts])
            if (
                device_count := len({event.devname for event in active_events})
            ) != prev_count:
                yield state, ts, device_count, device_count - prev_count
            prev_count = device_count


def flapping_states(fleet):
    for key, events in group_by_device_state(fleet.events).items():
        for burst in split_where(events, lambda a, b: b.start - a.start > 2 * HOUR):
            if len(burst) >= 4:
                yield *key, burst[0].start, burst[-1].start, burst[-1].end, len(burst)


def metrics_during_events(fleet):
    events = group_by_device(fleet.events)
    for series, points in fleet.series.items():
        times, values = zip(*points)
        for event in events[series[0]]:
            start_index = bisect_left(times, event.start)
            if event_values := values[
                start_index : bisect_left(times, event.end or inf)
            ]:
                prev_value = values[start_index - 1] if start_index else None
                yield *event[:3], *series[1:], len(event_values), fmean(
                    event_values
                ), max(event_values), prev_value


def fault_free_means(fleet):
    faults = group_by_device(
        e for e in fleet.events if e.state in ("sensor_fault", "warming_up")
    )
    excluded = {
        (reading.devname, reading.ts)
        for reading in fleet.readings
        if any(
            e.start <= reading.ts < (e.end or inf) + 600 * SECOND
            for e in faults[reading.devname]
        )
    }
    for series, points in fleet.series.items():
        for day, day_points in group_by(points, lambda point: day_of(point[0])).items():
            raw = [v for _, v in day_points]
            clean = [v for ts, v in day_points if (series[0], ts) not in excluded]
            yield *series, day, len(raw), len(raw) - len(clean), fmean(raw), (
                fmean(clean) if clean else None
            )


def state_follow_ups(fleet):
    delays_by_pair = defaultdict(list)
    totals = Counter(event.state for event in fleet.events)
    for events in group_by_device(fleet.events).values():
        for i, event in enumerate(events):
            min_delays = {}
            for candidate in events[i:]:
                if candidate.start > event.start + HOUR:
                    break
                if candidate.state != event.state and candidate.start > event.start:
                    min_delays.setdefault(
                        candidate.state, candidate.start - event.start
                    )
            for next_state, delay in min_delays.items():
                delays_by_pair[event.state, next_state].append(delay / SECOND)
    for (state, next_state), delays in delays_by_pair.items():
        yield state, next_state, totals[state], len(delays), len(delays) / totals[
            state
        ], fmean(delays)


def frequent_status_words(fleet):
    nonzero_statuses = {
        (flag.devname, flag.ts): flag.status for flag in fleet.flags if flag.status
    }
    counts = Counter(
        (devname, to_unsigned_hex(status))
        for (devname, _), status in nonzero_statuses.items()
    )
    return [
        (*key, n, len(nonzero_statuses))
        for key, n in counts.items()
        if n >= len(nonzero_statuses) / 1000
    ]
