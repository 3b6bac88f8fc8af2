"""Reference implementation of the ring buffer store that applies readings sequentially."""

import re
from bisect import bisect_left
from collections import Counter, namedtuple

from tests.brute_force.basics import (
    INVALID,
    SECOND,
    canonical,
    day_of,
    detect_edges,
    build_events,
    extract_flags,
    group_by,
    divide_half_up,
    json_type,
    extract_measurements,
    nulls_last_key,
    parse,
    split_line,
)

Placed = namedtuple("Placed", "seq devid arrival_ts step tick rrid datastring")


class Ring:
    def __init__(self, device, size, cursor):
        self.devid = device["devid"]
        self.devname = device["devname"]
        self.numrows = size["numrows"]
        self.interval_s = size["interval_s"]
        self.rrcid = cursor["rrcid"]
        self.rrid = cursor["rrid"]
        self.time = cursor["updatetime"]
        self.tick = self.rrid - 1
        self.slots = {}
        self.first_touch = {}

    def age(self, rrid):
        return (self.rrid - rrid) % self.numrows

    def slot_time(self, rrid):
        return self.time - self.age(rrid) * self.interval_s * SECOND

    def write(self, row):
        step = divide_half_up(row["arrival_ts"] - self.time, self.interval_s * SECOND)
        target_rrid = (self.rrid - 1 + step) % self.numrows + 1
        self.first_touch.setdefault(target_rrid, (row["seq"], "overwritten"))
        for offset in range(1, min(step, self.numrows + 1)):
            skipped_rrid = (self.rrid - 1 + offset) % self.numrows + 1
            self.first_touch.setdefault(skipped_rrid, (row["seq"], "cleared"))
            self.slots.pop(skipped_rrid, None)
        self.slots[target_rrid] = {row["datastring"]}
        self.rrid, self.time, self.tick = (
            target_rrid,
            row["arrival_ts"],
            self.tick + step,
        )
        return Placed(
            row["seq"],
            self.devid,
            self.time,
            step,
            self.tick,
            target_rrid,
            row["datastring"],
        )


class Store:
    def __init__(self, fleet):
        self.devices = sorted(fleet.table("devices"), key=lambda row: row["devid"])
        self.sizes = {row["devid"]: row for row in fleet.table("device_metadata")}
        self.cursors = group_by(fleet.table("ring_cursors"), lambda row: row["devid"])
        self.stored = group_by(fleet.table("ring_slots"), lambda row: row["devid"])
        self.by_name = {
            d["devname"]: d for d in reversed(self.devices) if d["devname"] is not None
        }
        self.rings = {}
        for device in self.devices:
            devid = device["devid"]
            if self.numrows(devid) and self.cursors[devid]:
                cursor = min(self.cursors[devid], key=lambda row: row["rrcid"])
                ring = self.rings[devid] = Ring(device, self.sizes[devid], cursor)
                for slot in self.stored[devid]:
                    if (
                        slot["datastring"] is not None
                        and 1 <= (slot["rrid"] or 0) <= ring.numrows
                    ):
                        ring.slots.setdefault(slot["rrid"], set()).add(
                            slot["datastring"]
                        )

    def numrows(self, devid):
        metadata = self.sizes.get(devid)
        return (
            metadata["numrows"]
            if metadata and min(metadata["numrows"], metadata["interval_s"]) >= 1
            else 0
        )

    def devid(self, name):
        return self.by_name.get(name, {}).get("devid")

    def refusal(self, row):
        devid = self.devid(row["devname"])
        if row["datastring"] is None:
            return "null_payload"
        if row["payload"] is INVALID:
            return "invalid_json"
        if devid not in self.rings:
            return "unknown_device" if devid is None else "not_ready"
        return "late" if row["arrival_ts"] < self.rings[devid].time else None

    def ring_of(self, row):
        return self.rings[self.devid(row["devname"])]

    def load(self, feed):
        valid_rows = sorted(
            (r for r in feed if not self.refusal(r)),
            key=lambda r: (r["arrival_ts"], r["seq"]),
        )
        return [self.ring_of(row).write(row) for row in valid_rows]

    def occupied(self):
        return [
            (ring, rrid, text)
            for ring in self.rings.values()
            for rrid, texts in ring.slots.items()
            for text in texts
        ]

    def history(self):
        return {
            (ring.slot_time(rrid), text, ring.devname)
            for ring, rrid, text in self.occupied()
        }


def loaded(fleet):
    store = Store(fleet)
    store.load(fleet.feed)
    return store


def extract_history_metrics(history):
    return [
        (name, ts, *m)
        for ts, text, name in history
        for m in extract_measurements(parse(text))
    ]


def extract_history_flags(history):
    return [
        flag
        for ts, text, name in history
        for flag in extract_flags(name, ts, parse(text))
    ]


def build_event_rows(edges):
    return [(e.state, e.start, e.end, e.status, e.devname) for e in build_events(edges)]


def extract_history_events(history):
    return build_event_rows(
        detect_edges(f for f in extract_history_flags(history) if f.devname is not None)
    )


def create_store(fleet):
    for table_name in ("devices", "device_metadata", "ring_cursors", "ring_slots"):
        rows = fleet.table(table_name)
        payload_sizes = [
            len(row["datastring"].encode())
            for row in rows
            if row.get("datastring") is not None
        ]
        yield table_name, len(rows), len({row["devid"] for row in rows} - {None}), len(
            payload_sizes
        ), sum(payload_sizes)


def validate_requests(fleet):
    registered_names = {row["devname"] for row in fleet.table("devices")}
    for request in sorted(
        fleet.table("device_requests"), key=lambda row: row["request_id"]
    ):
        if None in request.values():
            yield request | {"outcome": "incomplete"}
            continue
        numrows = request["retention_h"] * 3600 // max(request["interval_s"], 1)
        if request["interval_s"] < 1 or not 1 <= numrows < 2**31:
            yield request | {"outcome": "bad_capacity"}
            continue
        outcome = (
            "duplicate" if request["devname"] in registered_names else "registered"
        )
        registered_names.add(request["devname"])
        yield request | {"outcome": outcome, "numrows": numrows}


def register_devices(fleet):
    primary_keys = {
        "devices": "devid",
        "device_metadata": "dmid",
        "ring_cursors": "rrcid",
    }
    max_ids = [
        max((row[key] for row in fleet.table(name)), default=0)
        for name, key in primary_keys.items()
    ]
    for request in validate_requests(fleet):
        allocated = [None] * 6
        if request["outcome"] == "registered":
            max_ids = [max_id + 1 for max_id in max_ids]
            allocated = [*max_ids, request["numrows"], 1, request["requested_ts"]]
        yield request["request_id"], request["devname"], request["outcome"], *allocated


def repair_registrations(fleet):
    store = Store(fleet)
    cursors = fleet.table("ring_cursors")
    rrcid = max((row["rrcid"] for row in cursors), default=0)
    last_write_ts = max((row["updatetime"] for row in cursors), default=0)
    for devid in (
        device["devid"] for device in store.devices if store.numrows(device["devid"])
    ):
        if not store.cursors[devid]:
            rrcid += 1
            yield "ring_cursors", devid, 1, rrcid, last_write_ts
        for rrid in set(range(1, store.numrows(devid) + 1)) - {
            s["rrid"] for s in store.stored[devid]
        }:
            yield "ring_slots", devid, rrid, None, None


def upsert_slots(fleet):
    writes = sorted(fleet.table("slot_writes"), key=lambda row: row["write_id"])
    latest_writes = {
        (w["devid"], w["rrid"]): w for w in writes if None not in w.values()
    }
    for slot in fleet.table("ring_slots"):
        write = latest_writes.get((slot["devid"], slot["rrid"]), slot)
        yield slot["devid"], slot["rrid"], write["datastring"], write.get("write_id")


def resize_rings(fleet):
    store = Store(fleet)
    latest_requests = {
        r["devname"]: r for r in validate_requests(fleet) if r["outcome"] == "duplicate"
    }
    for name, request in latest_requests.items():
        if ring := store.rings.get(store.devid(name)):
            numrows, interval_s, slots = request["numrows"], request["interval_s"], {}
            for rrid in sorted(ring.slots, key=ring.age):
                age = divide_half_up(ring.age(rrid) * ring.interval_s, interval_s)
                if age < numrows:
                    slots.setdefault(
                        (numrows - age) % numrows + 1, max(ring.slots[rrid])
                    )
            yield from (
                (ring.devid, *slot, numrows, interval_s) for slot in slots.items()
            )


def unroll_ring(fleet):
    return Store(fleet).history()


def metrics_view(fleet):
    return extract_history_metrics(unroll_ring(fleet))


def status_events(fleet):
    return extract_history_events(unroll_ring(fleet))


def publish_views(fleet):
    return summarize_history(unroll_ring(fleet))


def live_dashboard_views(fleet):
    store = Store(fleet)
    for stage, rows in [
        ("initial", []),
        *sorted(group_by(fleet.feed, lambda r: day_of(r["arrival_ts"])).items()),
    ]:
        store.load(rows)
        yield from ((str(stage), *row) for row in summarize_history(store.history()))


def summarize_history(history):
    for name, rows in group_by(history, lambda row: row[2]).items():
        if name is not None:
            timestamps, metrics, events = (
                [row[0] for row in rows],
                extract_history_metrics(rows),
                extract_history_events(rows),
            )
            n_values = sum(m[5] is not None for m in metrics)
            n_open = sum(not e[2] for e in events)
            yield name, len(rows), min(timestamps), max(timestamps), len(
                metrics
            ), n_values, len(events), n_open


def export_sorted_metrics(fleet):
    rows = metrics_view(fleet)
    sort_keys = sorted(nulls_last_key(*row[:4]) for row in rows)
    return [
        (bisect_left(sort_keys, nulls_last_key(*row[:4])) + 1, *row) for row in rows
    ]


def unroll_legacy_ring(fleet):
    store, history = Store(fleet), set()
    for device in (
        device for device in store.devices if device["devid"] in store.sizes
    ):
        metadata = store.sizes[device["devid"]]
        for cursor in store.cursors[device["devid"]]:
            for slot in (
                slot
                for slot in store.stored[device["devid"]]
                if None not in slot.values()
            ):
                offset = slot["rrid"] - cursor["rrid"]
                seconds = (
                    offset * 10
                    if offset <= 0
                    else (offset - metadata["numrows"]) * metadata["interval_s"]
                )
                history.add(
                    (
                        cursor["updatetime"] + seconds * SECOND,
                        slot["datastring"],
                        device["devname"],
                    )
                )
    return history


def status_events_legacy(fleet):
    return build_event_rows(
        detect_edges(
            extract_history_flags(unroll_legacy_ring(fleet)), lambda flag: flag.state
        )
    )


def legacy_event_differences(fleet):
    legacy, current = (
        {
            (name, state, start, status): end
            for state, start, end, status, name in events
            if name is not None
        }
        for events in (
            status_events_legacy(fleet),
            extract_history_events(unroll_legacy_ring(fleet)),
        )
    )
    for key in {key for key, _ in legacy.items() ^ current.items()}:
        difference = (
            "spurious"
            if key not in current
            else "missed" if key not in legacy else "wrong_end"
        )
        yield *key, difference, legacy.get(key), current.get(key)


def store_audit(fleet):
    store, issue_counts = Store(fleet), Counter()
    name_counts = Counter(
        device["devname"] for device in store.devices if device["devname"] is not None
    )
    for device in store.devices:
        devid, numrows = device["devid"], store.numrows(device["devid"])
        cursors, slots = store.cursors[devid], store.stored[devid]
        issue_counts[devid, "shared_name"] += name_counts[device["devname"]] - 1
        issue_counts[devid, "no_metadata"] += devid not in store.sizes
        issue_counts[devid, "no_cursor"] += not cursors
        issue_counts[devid, "extra_cursors"] += len(cursors) - 1
        issue_counts[devid, "bad_capacity"] += devid in store.sizes and not numrows
        if numrows:
            valid_rrids = [
                slot["rrid"] for slot in slots if 1 <= (slot["rrid"] or 0) <= numrows
            ]
            issue_counts[devid, "cursor_outside"] += sum(
                not 1 <= c["rrid"] <= numrows for c in cursors
            )
            issue_counts[devid, "missing_slots"] += numrows - len(set(valid_rrids))
            issue_counts[devid, "repeated_slots"] += len(valid_rrids) - len(
                set(valid_rrids)
            )
            issue_counts[devid, "stray_slots"] += len(slots) - len(valid_rrids)
    known_devids = {None, *(device["devid"] for device in store.devices)}
    for table_name in ("device_metadata", "ring_cursors", "ring_slots"):
        issue_counts.update(
            (r["devid"], "orphan_rows")
            for r in fleet.table(table_name)
            if r["devid"] not in known_devids
        )
    return [(*key, n) for key, n in issue_counts.items() if n > 0]


def ring_gaps(fleet):
    for ring in Store(fleet).rings.values():
        gaps = [[]]
        for rrid in sorted(range(1, ring.numrows + 1), key=ring.slot_time):
            if rrid in ring.slots:
                gaps.append([])
            else:
                gaps[-1].append(rrid)
        for gap in filter(None, gaps):
            yield ring.devid, gap[0], gap[-1], ring.slot_time(gap[0]), ring.slot_time(
                gap[-1]
            ), len(gap)


def device_identity_groups(fleet):
    groups = []
    for device in fleet.table("devices"):
        devids = {device["devid"]}
        match_keys = {
            (column, device[column])
            for column in ("devname", "serialnum")
            if device[column]
        }
        for matched_group in [group for group in groups if group[1] & match_keys]:
            groups.remove(matched_group)
            devids, match_keys = (
                devids | matched_group[0],
                match_keys | matched_group[1],
            )
        groups.append((devids, match_keys))
    return [
        (devid, min(devids), max(devids), len(devids))
        for devids, _ in groups
        for devid in devids
    ]


def split_capture_records(fleet):
    for capture in fleet.table("captures"):
        lines = re.split("[\r\n]", capture["raw_text"] or "")
        records = [(line, i == len(lines) - 1) for i, line in enumerate(lines) if line]
        for record_number, (text, is_unterminated) in enumerate(records, 1):
            outcome = (
                "oversized"
                if len(text.encode()) > 10239
                else "unterminated" if is_unterminated else "ok"
            )
            yield {
                "seq": (capture["capture_id"], record_number),
                "devname": capture["devname"] or "default",
                "datastring": text,
                "payload": parse(text),
                "arrival_ts": capture["received_ts"],
                "outcome": outcome,
            }


def collect_captures(fleet):
    for row in split_capture_records(fleet):
        line = (
            f"{row['datastring']}\t{row['devname']}" if row["outcome"] == "ok" else None
        )
        yield *row["seq"], row["devname"], len(row["datastring"].encode()), row[
            "outcome"
        ], line


def load_feed_lines(fleet):
    store = Store(fleet)
    for line in fleet.table("feed_lines"):
        format_error, text, name = split_line(line["raw_line"])
        devid = store.devid(name)
        conditions = {
            "null_payload": text is None,
            "invalid_json": parse(text) is INVALID,
        }
        conditions |= {"unknown_device": devid is None, "staged": True}
        outcome = format_error or next(
            label for label, applies in conditions.items() if applies
        )
        yield line["line_id"], line["landed_ts"], text, name, devid, outcome


def staged_lines(fleet):
    return [
        {
            "seq": line_id,
            "arrival_ts": ts,
            "datastring": text,
            "devname": name,
            "payload": parse(text),
        }
        for line_id, ts, text, name, _, outcome in sorted(load_feed_lines(fleet))
        if outcome == "staged"
    ]


def lines_to_history(fleet):
    store = Store(fleet)
    store.load(staged_lines(fleet))
    return store.history()


def backfill_rings(fleet):
    store, filled_slots = loaded(fleet), set()
    for line in sorted(
        staged_lines(fleet),
        key=lambda line: (line["arrival_ts"], line["seq"]),
        reverse=True,
    ):
        devid, rrid = store.devid(line["devname"]), None
        if not (ring := store.rings.get(devid)):
            outcome = "not_ready"
        elif line["arrival_ts"] > ring.time:
            outcome = "ahead"
        elif (
            age := divide_half_up(
                ring.time - line["arrival_ts"], ring.interval_s * SECOND
            )
        ) >= ring.numrows:
            outcome = "expired"
        else:
            rrid = (ring.rrid - 1 - age) % ring.numrows + 1
            if any(line["datastring"] in texts for texts in ring.slots.values()):
                outcome = "duplicate"
            elif rrid in ring.slots:
                outcome = "occupied"
            else:
                outcome = "superseded" if (devid, rrid) in filled_slots else "filled"
                filled_slots.add((devid, rrid))
        yield line["seq"], devid, rrid, outcome


def clean_store(fleet):
    store = Store(fleet)
    known_devids = {device["devid"] for device in store.devices}
    seen_slots = set()
    for row in fleet.table("device_metadata"):
        yield "device_metadata", row["dmid"], row["devid"], None, None, (
            "kept" if row["devid"] in known_devids else "orphan"
        )
    for rrcid, rrid, devid, _ in (row.values() for row in fleet.table("ring_cursors")):
        action, ring = "kept", store.rings.get(devid)
        if devid not in known_devids:
            action = "orphan"
        elif rrcid != min(cursor["rrcid"] for cursor in store.cursors[devid]):
            action = "extra_cursor"
        elif ring and not 1 <= rrid <= ring.numrows:
            action = "wrapped"
            rrid = (rrid - 1) % ring.numrows + 1
        yield "ring_cursors", rrcid, devid, rrid, None, action
    slots = [tuple(row.values()) for row in fleet.table("ring_slots")]
    for rrid, devid, text in sorted(
        slots, key=lambda slot: (slot[2] is not None, slot[2]), reverse=True
    ):
        action = "kept" if devid in known_devids else "orphan"
        if ring := store.rings.get(devid):
            in_range = 1 <= (rrid or 0) <= ring.numrows
            action = (
                "stray_slot"
                if not in_range
                else "repeated_slot" if (devid, rrid) in seen_slots else "kept"
            )
            seen_slots.add((devid, rrid))
        yield "ring_slots", None, devid, rrid, text, action


def validate_payloads(fleet):
    for row in fleet.feed:
        if row["payload"] is INVALID:
            yield row["seq"], (
                "null_payload" if row["datastring"] is None else "invalid_json"
            ), None, None
        else:
            yield row["seq"], "valid", json_type(row["payload"]), canonical(
                row["payload"]
            )


def ingest_rejects(fleet):
    store = Store(fleet)
    for row in fleet.feed:
        if reason := store.refusal(row):
            name = row["devname"]
            yield row["seq"], name, row["datastring"], row["arrival_ts"], store.devid(
                name
            ), reason


def assign_slots(fleet):
    return [placement[:6] for placement in Store(fleet).load(fleet.feed)]


def ingest_batch(fleet):
    return [(ring.devid, rrid, text) for ring, rrid, text in loaded(fleet).occupied()]


def commit_cursors(fleet):
    store = Store(fleet)
    placements_by_cursor = group_by(
        store.load(fleet.feed), lambda placement: store.rings[placement.devid].rrcid
    )
    for cursor in fleet.table("ring_cursors"):
        rows = placements_by_cursor[cursor["rrcid"]]
        position = (
            (rows[-1].rrid, rows[-1].arrival_ts)
            if rows
            else (cursor["rrid"], cursor["updatetime"])
        )
        yield cursor["rrcid"], cursor["devid"], *position, len(rows), sum(
            row.step for row in rows
        )


def apply_retention(fleet):
    store = Store(fleet)
    for row in {
        (placement.devid, placement.tick): placement
        for placement in store.load(fleet.feed)
    }.values():
        ring = store.rings[row.devid]
        if row.tick > ring.tick - ring.numrows:
            slot_ts = ring.slot_time(row.rrid)
            yield row.seq, row.devid, row.tick, row.rrid, row.arrival_ts, slot_ts, row.datastring


def archive_evicted_slots(fleet):
    updated_store = loaded(fleet)
    for ring, rrid, text in Store(fleet).occupied():
        if eviction := updated_store.rings[ring.devid].first_touch.get(rrid):
            yield ring.devid, rrid, text, ring.slot_time(rrid), *eviction


def ingest_to_status_events(fleet):
    return extract_history_events(loaded(fleet).history())


def captures_to_metrics(fleet):
    store = Store(fleet)
    store.load(row for row in split_capture_records(fleet) if row["outcome"] == "ok")
    return extract_history_metrics(store.history())


def ingest_resume(fleet):
    store = Store(fleet)
    for day, rows in sorted(
        group_by(fleet.feed, lambda row: day_of(row["arrival_ts"])).items()
    ):
        for devid, n_readings in Counter(
            placement.devid for placement in store.load(rows)
        ).items():
            ring = store.rings[devid]
            yield day, devid, n_readings, ring.rrid, ring.time, len(ring.slots)


def onboard_and_replay(fleet):
    store = Store(fleet)
    pending_rows = [row for row in fleet.feed if store.refusal(row) == "unknown_device"]
    for request, (_, name, outcome, devid, *_) in zip(
        validate_requests(fleet), register_devices(fleet)
    ):
        if outcome == "registered":
            device = store.by_name[name] = {"devid": devid, "devname": name}
            cursor = {"rrcid": None, "rrid": 1, "updatetime": request["requested_ts"]}
            store.rings[devid] = Ring(device, request, cursor)
    outcomes = [store.refusal(row) or "loaded" for row in pending_rows]
    rrid_by_seq = {
        placement.seq: placement.rrid for placement in store.load(pending_rows)
    }
    for row, outcome in zip(pending_rows, outcomes):
        yield row["seq"], row["devname"], store.devid(
            row["devname"]
        ), outcome, rrid_by_seq.get(row["seq"])


def ingest_legacy_rules(fleet):
    store = Store(fleet)
    empty_payload = {"datastring": "{}", "payload": {}}
    rows = [
        r
        for r in fleet.feed
        if not store.refusal(r | empty_payload if r["datastring"] is None else r)
    ]
    for row in sorted(rows, key=lambda row: (row["arrival_ts"], row["seq"])):
        ring = store.ring_of(row)
        old_rrid = ring.rrid
        new_rrid = old_rrid + divide_half_up(row["arrival_ts"] - ring.time, 10 * SECOND)
        new_rrid -= ring.numrows * (new_rrid > ring.numrows)
        for slot in (
            slot for slot in store.stored[ring.devid] if slot["rrid"] is not None
        ):
            if slot["rrid"] == new_rrid and row["datastring"] is not None:
                slot["datastring"] = row["datastring"]
            if old_rrid < slot["rrid"] < new_rrid or (
                new_rrid < old_rrid and not new_rrid <= slot["rrid"] <= old_rrid
            ):
                slot["datastring"] = None
        ring.rrid, ring.time = new_rrid, row["arrival_ts"]
    slots = (slot for group in store.stored.values() for slot in group)
    return [
        (s["devid"], s["rrid"], s["datastring"])
        for s in slots
        if s["datastring"] is not None
    ]


def merge_histories(fleet):
    seqs, line_ids = {}, {}
    for row in fleet.sound_rows:
        seqs.setdefault((row.devname, row.ts, canonical(row.payload)), row.seq)
    for line in sorted(fleet.table("feed_lines"), key=lambda row: row["line_id"]):
        _, text, name = split_line(line["raw_line"])
        if name is not None and parse(text) is not INVALID:
            line_ids.setdefault(
                (name, line["landed_ts"], canonical(parse(text))), line["line_id"]
            )
    return [(*key, seqs.get(key), line_ids.get(key)) for key in seqs | line_ids]


def reading_log(fleet):
    return [(*reading[:4], day_of(reading.ts)) for reading in fleet.readings]
