"""Brute-force reference implementations of the intermediate steps in the larger pipelines."""

from tests.brute_force import basics, store
from tests.brute_force.basics import group_by, parse


def frame_records(fleet):
    devnames = {
        capture["capture_id"]: capture["devname"] for capture in fleet.table("captures")
    }
    for row in store.split_capture_records(fleet):
        (capture_id, record_number), datastring = row["seq"], row["datastring"]
        capture = capture_id, row["arrival_ts"], devnames[capture_id]
        yield *capture, record_number, datastring, len(datastring.encode()), row[
            "outcome"
        ]


def tag_device(fleet):
    return [
        (*row[:2], row[2] or "default", *row[3:6])
        for row in frame_records(fleet)
        if row[6] == "ok"
    ]


def stamp_arrival(fleet):
    return [(row[0], *row[2:5], row[1]) for row in tag_device(fleet)]


def write_feed(fleet):
    return [row[5:] for row in store.collect_captures(fleet) if row[4] == "ok"]


def read_feed(fleet):
    for line in fleet.table("feed_lines"):
        yield line["line_id"], line["landed_ts"], *basics.split_line(line["raw_line"])


def retention_capacity(fleet):
    for request in fleet.table("device_requests"):
        interval_s = request["interval_s"] or 0
        retention_h = request["retention_h"] or 0
        numrows = retention_h * 3600 // interval_s if interval_s > 0 else 0
        yield *request.values(), numrows if 1 <= numrows < 2**31 else None


def allocate_keys(fleet):
    return [
        (*row[:2], *row[3:6])
        for row in store.register_devices(fleet)
        if row[2] == "registered"
    ]


def init_cursors(fleet):
    return [
        (row[5], 1, row[3], row[8])
        for row in store.register_devices(fleet)
        if row[2] == "registered"
    ]


def slot_grid(fleet):
    for ring in store.Store(fleet).rings.values():
        for rrid in range(1, ring.numrows + 1):
            yield from (
                (rrid, ring.devid, datastring)
                for datastring in ring.slots.get(rrid, [None])
            )


def insert_missing(fleet):
    new_slots = [
        (row[2], row[1], None)
        for row in store.repair_registrations(fleet)
        if row[0] == "ring_slots"
    ]
    return [tuple(slot.values()) for slot in fleet.table("ring_slots")] + new_slots


def resolve_devices(fleet):
    devices_by_name = store.Store(fleet).by_name
    for row in fleet.feed:
        device = devices_by_name.get(row["devname"], {})
        yield row["devname"], row["seq"], device.get("devid"), device.get("serialnum")


def elapsed_steps(fleet):
    ring_store = store.Store(fleet)
    return [
        (p.seq, p.devid, ring_store.rings[p.devid].interval_s, p.step)
        for p in ring_store.load(fleet.feed)
    ]


def wrap_slot(fleet):
    ring_store = store.Store(fleet)
    return [
        (p.seq, p.devid, ring_store.numrows(p.devid), p.tick, p.rrid)
        for p in ring_store.load(fleet.feed)
    ]


def latest_per_slot(fleet):
    latest = {(row.devid, row.tick): row for row in store.Store(fleet).load(fleet.feed)}
    return [(*key, row.rrid, row.seq, row.arrival_ts) for key, row in latest.items()]


def next_cursors(fleet):
    ring_store = store.Store(fleet)
    for devid, rows in group_by(
        ring_store.load(fleet.feed), lambda row: row.devid
    ).items():
        ring = ring_store.rings[devid]
        start_tick = rows[0].tick - max(rows[0].step - 1, 0)
        position = ring.rrid, ring.time, ring.tick, start_tick
        slots_advanced = sum(row.step for row in rows)
        yield devid, ring.rrcid, ring.numrows, ring.interval_s, *position, len(
            rows
        ), slots_advanced


def clear_gaps(fleet):
    rings = store.loaded(fleet).rings.values()
    cleared_slots = {(ring.devid, rrid) for ring in rings for rrid in ring.first_touch}
    for slot in fleet.table("ring_slots"):
        is_cleared = (slot["devid"], slot["rrid"]) in cleared_slots
        yield slot["rrid"], slot["devid"], (
            None if is_cleared else slot["datastring"]
        ), is_cleared


def occupied_slots(fleet):
    return [
        tuple(slot.values())
        for slot in fleet.table("ring_slots")
        if slot["datastring"] is not None
    ]


def attach_device_context(fleet):
    ring_store = store.Store(fleet)
    for ring in ring_store.rings.values():
        for slot in ring_store.stored[ring.devid]:
            if (
                slot["datastring"] is not None
                and 1 <= (slot["rrid"] or 0) <= ring.numrows
            ):
                yield *slot.values(), ring.devname, ring.numrows, ring.interval_s, ring.rrid, ring.time


def slot_time(fleet):
    rings = store.Store(fleet).rings
    for rrid, devid, *_ in attach_device_context(fleet):
        yield devid, rrid, rings[devid].age(rrid), rings[devid].slot_time(rrid)


def explode_sensors(fleet):
    for ts, datastring, devname in store.unroll_ring(fleet):
        for sensor in basics.extract_sensors(parse(datastring)):
            measurements = basics.get_list_field(sensor, "data")
            yield devname, ts, basics.as_text(basics.field(sensor, "sensor")), len(
                measurements
            )


def type_metrics(fleet):
    for ts, datastring, devname in store.unroll_ring(fleet):
        for pos, measurement in enumerate(
            basics.extract_measurements(parse(datastring)), 1
        ):
            yield ts, devname, measurement.sensor, pos, *measurement[1:]


def explode_measurements(fleet):
    return [row[:5] for row in type_metrics(fleet)]


def with_status_masks(fleet):
    for ts, datastring, devname in store.unroll_ring(fleet):
        if flags := basics.extract_flags(devname, ts, parse(datastring)):
            yield ts, devname, flags[0].status, basics.canonical(
                {flag.state: flag.mask for flag in flags}
            )


def explode_masks(fleet):
    for flag in store.extract_history_flags(store.unroll_ring(fleet)):
        yield flag.ts, flag.devname, flag.status, flag.state, flag.mask


def split_edges(fleet):
    flags = [
        flag
        for flag in store.extract_history_flags(store.unroll_ring(fleet))
        if flag.devname is not None
    ]
    for curr, prev in basics.detect_edges(flags):
        yield curr.devname, curr.state, curr.ts, (
            "rising" if curr.active else "falling"
        ), curr.status, prev.ts


def rising_edges(fleet):
    return [edge for edge in split_edges(fleet) if edge[3] == "rising"]


def falling_edges(fleet):
    return [edge for edge in split_edges(fleet) if edge[3] == "falling"]


def earliest_end(fleet):
    falling_by_key = group_by(falling_edges(fleet), lambda edge: edge[:2])
    for rising in rising_edges(fleet):
        yield *rising, min(
            (edge[2] for edge in falling_by_key[rising[:2]] if edge[2] > rising[2]),
            default=None,
        )


open_store = store.create_store
sort_history = store.unroll_ring
sort_metrics = store.metrics_view
sort_status_events = store.status_events
