"""Expected final output of the streaming queries, computed in one pass over the rows in delivery order."""

from collections import defaultdict
from math import inf
from statistics import fmean

from tests.brute_force import basics
from tests.brute_force.basics import HOUR, SECOND, group_by, extract_metric_values
from tests.brute_force.states import split_where
from tests.brute_force.store import Store, load_feed_lines, staged_lines


def stream_ingest(fleet):
    store = Store(fleet)
    for row in fleet.feed:
        store.load([row])
    return store.history()


def stream_lines_to_history(fleet):
    store = Store(fleet)
    for row in staged_lines(fleet):
        store.load([row])
    return store.history()


def stream_cursors(fleet):
    store = Store(fleet)
    for row in [row for row in fleet.feed if not store.refusal(row)]:
        ring = store.ring_of(row)
        is_late = row["arrival_ts"] < ring.time
        yield row["seq"], ring.devid, row["arrival_ts"], is_late, *(
            [None] * 3 if is_late else ring.write(row)[3:6]
        )


def stream_metrics(fleet):
    serials = {
        device["devid"]: device["serialnum"] for device in fleet.table("devices")
    }
    for line_id, ts, datastring, devname, devid, outcome in load_feed_lines(fleet):
        if outcome == "staged":
            for pos, measurement in enumerate(
                basics.extract_measurements(basics.parse(datastring)), 1
            ):
                yield line_id, pos, devid, devname, serials[devid], ts, *measurement


def stream_status_events(fleet):
    latest_ts, flags = {}, []
    for row in fleet.sound_rows:
        if row.ts > latest_ts.get(row.devname, -inf):
            latest_ts[row.devname] = row.ts
            flags += basics.extract_flags(row.devname, row.ts, row.payload)
    return basics.build_events(basics.detect_edges(flags))


def stream_metric_windows(fleet):
    windows, slide = defaultdict(list), 900 * SECOND
    for row in fleet.sound_rows:
        for metric_key, value in extract_metric_values(row.payload):
            for offset in range(4):
                windows[(row.ts // slide - offset) * slide, *metric_key].append(
                    float(value)
                )
    return [(*key, len(v), fmean(v), min(v), max(v)) for key, v in windows.items()]


def stream_latest_values(fleet):
    latest = {}
    for row in sorted(fleet.sound_rows, key=lambda row: (row.ts, row.seq)):
        for metric_key, value in extract_metric_values(row.payload):
            latest[row.devname, *metric_key] = row.ts, row.seq, value
    return [(*series, *record) for series, record in latest.items()]


def stream_reporting_sessions(fleet):
    for devname, rows in group_by(fleet.feed, lambda row: row["devname"]).items():
        times = sorted(row["arrival_ts"] for row in rows)
        for session in (
            split_where(times, lambda a, b: b - a > 2 * HOUR)
            if devname is not None
            else ()
        ):
            yield devname, session[0], session[-1], len(session)


def stream_reconcile_lines(fleet):
    deliveries = group_by(fleet.feed, lambda row: (row["datastring"], row["devname"]))
    for line in fleet.table("feed_lines"):
        _, datastring, devname = basics.split_line(line["raw_line"])
        if None not in (datastring, devname):
            lags = {
                row["seq"]: line["landed_ts"] - row["arrival_ts"]
                for row in deliveries[datastring, devname]
            }
            matches = [
                (abs(lag), seq, lag / SECOND)
                for seq, lag in lags.items()
                if abs(lag) <= 5 * SECOND
            ]
            yield line["line_id"], devname, line["landed_ts"], *min(
                matches, default=[None] * 3
            )[1:]
