"""Reference payload decoding and extraction of readings, data points, flags and events from a feed."""

import json
import re
from collections import defaultdict, namedtuple
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import pyarrow.parquet as pq

from tests.comparing import timestamps_to_micros

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR
INVALID = object()
HIGH_PRECISION_CONTEXT = Context(prec=200, rounding=ROUND_HALF_UP)

Reading = namedtuple("Reading", "devname ts seq datastring payload")
Measurement = namedtuple("Measurement", "sensor metric timemillis value unit")
Flag = namedtuple("Flag", "devname ts state mask status active")
Event = namedtuple("Event", "devname state start end status")


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def nulls_last_key(*values):
    return tuple((value is None, value) for value in values)


def divide_half_up(dividend, divisor):
    return (Fraction(dividend, divisor) + Fraction(1, 2)).__floor__()


def day_of(ts):
    return date(1970, 1, 1) + timedelta(days=ts // DAY)


def to_unsigned_hex(value):
    return hex(value % 2**64)


def parse(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def json_type(value):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return type_names.get(type(value), "number")


def canonical(value):
    """Return a canonical string that matches for two JSON values if and only if they are equal."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{key!r}:{canonical(value[key])}" for key in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if json_type(value) == "number":
        return str(Decimal(value or 0).normalize(HIGH_PRECISION_CONTEXT))
    return repr(value)


def field(value, key):
    return value.get(key) if isinstance(value, dict) else None


def as_list(value):
    return value if isinstance(value, list) else [value]


def get_list_field(value, key):
    return as_list(value[key]) if isinstance(value, dict) and key in value else []


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), default=float)


def as_long(value):
    if isinstance(value, str) and re.fullmatch(r"-?\d+", value):
        value = int(value)
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def as_decimal(value):
    if isinstance(value, str) and re.fullmatch(r"-?\d+(\.\d+)?([eE][-+]?\d+)?", value):
        value = Decimal(value)
    if json_type(value) != "number" or Decimal(value).copy_abs() >= 10**26:
        return None
    return Decimal(value).quantize(Decimal("1e-12"), context=HIGH_PRECISION_CONTEXT)


def extract_sensors(payload):
    return [
        sensor for root in as_list(payload) for sensor in get_list_field(root, "output")
    ]


def extract_measurements(payload):
    return [
        Measurement(
            as_text(field(sensor, "sensor")),
            as_text(field(item, "name")),
            as_long(field(item, "timemillis")),
            as_decimal(field(item, "value")),
            as_text(field(item, "unit")),
        )
        for sensor in extract_sensors(payload)
        for item in get_list_field(sensor, "data")
    ]


def extract_metric_values(payload):
    """Return ``((sensor, metric, unit), value)`` for measurements with a non-null sensor, metric and value."""
    valid = (
        m
        for m in extract_measurements(payload)
        if None not in (m.sensor, m.metric, m.value)
    )
    return [((m.sensor, m.metric, m.unit or ""), m.value) for m in valid]


def extract_flags(devname, ts, payload):
    masks = field(payload, "status masks")
    status = as_long(field(payload, "status"))
    flags = []
    for state, raw_mask in masks.items() if isinstance(masks, dict) else ():
        mask = as_long(raw_mask)
        active = None if None in (mask, status) else int(mask & status > 0)
        flags.append(Flag(devname, ts, state, mask, status, active))
    return flags


def detect_edges(flags, key=lambda flag: (flag.devname, flag.state)):
    """Return a ``(current, previous)`` pair of flags for each rising or falling edge."""
    edges = []
    for group in group_by(flags, key).values():
        group.sort(
            key=lambda flag: nulls_last_key(
                flag.ts, flag.devname, flag.status, flag.active
            )
        )
        edges += [
            (curr, prev)
            for prev, curr in pairwise(group)
            if {prev.active, curr.active} == {0, 1}
        ]
    return edges


def build_events(edges):
    events = set()
    for (devname, state), group in group_by(
        (curr for curr, _ in edges), lambda f: (f[0], f[2])
    ).items():
        falling_edge_times = [
            flag.ts for flag in group if flag.active == 0 and devname is not None
        ]
        for rising_edge in (flag for flag in group if flag.active == 1):
            end_ts = next(
                (ts for ts in falling_edge_times if ts > rising_edge.ts), None
            )
            events.add(
                Event(
                    devname,
                    state,
                    rising_edge.ts,
                    end_ts,
                    to_unsigned_hex(rising_edge.status),
                )
            )
    return sorted(events, key=lambda event: event.start)


def split_line(line):
    """Parse a feed line into ``(defect, datastring, devname)``."""
    if not line:
        return "empty", None, None
    if "\t" not in line or "\r" in line or "\n" in line:
        return "malformed", None, None
    return None, *(None if part == r"\N" else part for part in line.rsplit("\t", 1))


class Fleet:
    """The input tables in a data directory and the datasets derived from its feed."""

    def __init__(self, path):
        self.path = str(path)

    def table(self, table_name):
        return timestamps_to_micros(
            pq.read_table(f"{self.path}/{table_name}.parquet")
        ).to_pylist()

    @cached_property
    def feed(self):
        """The deduplicated feed rows in delivery order, each with its parsed ``payload``."""
        rows_by_seq = {row["seq"]: row for row in self.table("feed")}
        return [
            rows_by_seq[seq] | {"payload": parse(rows_by_seq[seq]["datastring"])}
            for seq in sorted(rows_by_seq)
        ]

    @cached_property
    def sound_rows(self):
        return [
            Reading(
                row["devname"],
                row["arrival_ts"],
                row["seq"],
                row["datastring"],
                row["payload"],
            )
            for row in self.feed
            if row["devname"] is not None and row["payload"] is not INVALID
        ]

    @cached_property
    def readings(self):
        latest = {(row.devname, row.ts): row for row in self.sound_rows}
        return sorted(latest.values(), key=lambda reading: reading.ts)

    @cached_property
    def series(self):
        """A mapping from ``(devname, sensor, metric, unit)`` to its ``(ts, value)`` points in time order."""
        series = defaultdict(list)
        for reading in self.readings:
            for metric_key, value in dict(
                extract_metric_values(reading.payload)
            ).items():
                series[reading.devname, *metric_key].append((reading.ts, float(value)))
        return dict(series)

    @cached_property
    def flags(self):
        return [
            flag
            for r in self.readings
            for flag in extract_flags(r.devname, r.ts, r.payload)
        ]

    @cached_property
    def events(self):
        return build_events(detect_edges(self.flags))
