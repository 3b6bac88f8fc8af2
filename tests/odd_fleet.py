"""A small fleet full of edge cases. All names, payloads and corruption are made up for the tests."""

import json
import math
import random

import pyarrow.parquet as pq

from fleetring.schemas import INPUT_TABLE_SCHEMAS
from tests.brute_force.basics import DAY, HOUR, SECOND
from tests.comparing import make_arrow_table

START = 19_781 * DAY
BASE_ID = 2**40

# (name, serial number, slot count, seconds per slot, cursor positions)
DEVICES = [
    ("default", "s0", 40, 10, [7]),
    ("attic", "s1", 6, 600, [6]),
    ("attic", "s2", 6, 600, [2]),
    ("Attic ", "s2", 30, 7, [45, 3]),
    ("café", "s3", 100, 3600, [-4]),
    ("cafe\u0301", "s3", 1, 60, [1]),
    ("", "", 900, 300, [900]),
    (None, "", 8, 600, [1]),
    ("o'hare", None, 0, 60, [1]),
    ("no cursor", "s1", 5, 60, []),
    ("no metadata", "attic", None, None, [1]),
    ("silent", "s9", 12, 50_000, [12]),
    ("*", "s10", 300, 10, [290]),
]

EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "nan",
    '{"a":1} junk',
    '{"a":1}{"a":1}',
    '{"a":1,}',
    "1,2",
    "1]",
    '{}],"list":[{}',
    '{},{"seal":1}]}',
    '{"status":nan,"a":1}',
    '{"a":NaN}',
    '{"a":"\\x"}',
    "{'a':1}",
    '"tab\tinside"',
    '{"value":01e5}',
    "null",
    ' "ok" ',
    "true",
    "-1.50e+3",
    "[]",
    '{"output":null,"status masks":null}',
    '{"status":3,"status masks":[1]}',
    '{"output":[{"sensor":"env"},{"sensor":"idle","data":[]},7,null,[{"sensor":"deep","data":1}]]}',
    '{"output":{"sensor":"env","data":{"name":"temp","value":1e1,"unit":"C"}}}',
    '[{"output":[{"sensor":"env","data":null}]},{"output":{"sensor":5,"data":[true,{"name":true}]}}]',
    '{"output":[{"sensor":"a","sensor":"b","Sensor":"c","data":[{"name":"t","value":"12.5"}]}]}',
    '{"output":[{"sensor":"x","data":[{"name":"v","value":2e23},{"name":"w","value":3.4e38}]}]}',
    '{"output":[{"sensor":"x","data":[{"name":"u","value":1.2345678901234567890123e9,"unit":{"a":[1]}}]}]}',
    '{"output":[{"sensor":"x","data":[{"name":"t","value":-0.0000000000005,"timemillis":"soon"}]}]}',
    '{"output":[{"sensor":"x","data":[{"name":"t","value":1e-999999},{"name":"z","value":0e99}]}]}',
    '{"output":[{"sensor":"x","data":[{"name":"t","value":"NaN","timemillis":1.5},{"value":true}]}]}',
    '{"output":[{"sensor":"x","data":[{"name":"t","v\\u0061lue":"1,5"}]}]}',
    '{"output":[{"sensor":"x","data":[{"name":"t","value":1},{"name":"t","value":2,"unit":""}]}]}',
    '{"status":-1,"status masks":{"panic":-9223372036854775808,"sensor_fault":"2","a\\"b":1}}',
    '{"status":"6","status masks":{"link_down":null,"sensor_fault":1,"sensor_fault":2}}',
    '{"status":9223372036854775808,"status masks":{"sensor_fault":2,"link_down":2.5}}',
    '{"status":2.0,"status masks":{"sensor_fault":2,"link_down":4e0},"x":":1.5"}',
    '{"output":[{"sensor":1.0,"data":[{"name":"t","timemillis":5.0,"value":5.0}]}]}',
    "{1.5:2}",
    '{"note":"lid \\"B\\": 12, \\\\","a.b":{"":[[1,"2"],{}]},"a":{"b":\t-3},"\\u00b5":1000}',
]


def write_tables(data_dir, tables):
    """Write lists of tuples to ``data_dir`` as Parquet input tables. Omitted tables are written empty."""
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_tables(seed):
    rng = random.Random(seed)
    feed = _make_feed(rng)
    tables = _store(rng) | {
        "feed": feed + rng.sample(feed, 30) + [feed[5]] * 60,
        "feed_lines": _make_feed_lines(rng, feed),
        "captures": _make_captures(rng, feed),
        "device_requests": _make_device_requests(rng),
        "panel_requests": _make_panel_requests(rng, feed),
        "alert_rules": [
            (1, "temp", "C", 22.0, 20.0),
            (2, "temp", "C", 22.0, 20.0),
            (3, "voc", None, 101.0, 101.0),
            (4, "rh", "%", math.nan, 10.0),
            (5, "rh", "%", 50.0, math.nan),
            (6, "rh", "%", 40.0, 60.0),
            (7, "rh", "%", None, 60.0),
            (8, None, "%", 60.0, 40.0),
            (9, "rh", "%", 55.0, -math.inf),
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {"default_feed": _make_default_feed(rng, feed)}


def shift_times_and_ids(tables):
    """Return the tables with timestamps shifted before 1970 and IDs shifted toward the int64 limits."""
    id_offsets = dict.fromkeys(["seq", "capture_id"], 2**63 - 2 * BASE_ID)
    id_offsets |= dict.fromkeys(
        ["devid", "dmid", "rrcid", "line_id", "request_id", "write_id"], -(2**62)
    )

    def shift_value(value, column_ddl):
        name, data_type = column_ddl.split()
        offset = -30_000 * DAY if data_type == "timestamp" else id_offsets.get(name)
        return value if None in (value, offset) else value + offset

    return {
        name: [
            tuple(map(shift_value, row, INPUT_TABLE_SCHEMAS[name].split(", ")))
            for row in rows
        ]
        for name, rows in tables.items()
    }


def _make_payload(rng, ts):
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_PAYLOADS)
    hours = (ts - START) / HOUR
    masks = {
        "warming_up": 1,
        "sensor_fault": 2,
        "link_down": 12,
        "overheat": 64 << (20 < hours < 40),
    }
    status = rng.choice([0] * 12 + [1, 2, 4, 8, 10, 64, 128, 2**40, None])
    is_stuck = 30 < hours < 36
    spike = 80 * (rng.random() < 0.02)
    temp = (
        21.5
        if is_stuck
        else round(20 + 3 * math.sin(hours / 3.8) + rng.random() + spike, 2)
    )
    readings_by_sensor = {
        "env": [
            ("temp", temp, rng.choice("CCCCCCCF")),
            ("rh", round(rng.uniform(40, 60), 1), "%"),
        ],
        "pm": [("pm25", round(rng.uniform(5, 9) + 30 * (25 < hours < 50), 1), "µg/m³")],
        "gas": [("voc", rng.randint(100, 102), None), ("co2", 400.1, "ppm")],
    }
    uptime_ms = ts // 1000 % (17 * 3_600_000) + 2**33 * (hours > 60)
    output = [
        {
            "sensor": sensor,
            "data": [
                dict(name=n, timemillis=uptime_ms, value=v, unit=u)
                for n, v, u in readings
            ],
        }
        for sensor, readings in readings_by_sensor.items()
    ]
    return json.dumps({"status": status, "status masks": masks, "output": output})


def _store(rng):
    devices, metadata, cursors, slots = [], [(1, 99, 5, 60), (2, None, 5, 60)], [], []
    for i, (name, serial, numrows, interval_s, cursor_positions) in enumerate(DEVICES):
        devid = BASE_ID + 3 * i
        devices.append((devid, serial, name))
        if numrows is not None:
            metadata.append((BASE_ID + i, devid, numrows, interval_s))
        for rrid in cursor_positions:
            cursors.append((BASE_ID + len(cursors), rrid, devid, START + 2 * HOUR))
        for rrid in [None, *range(min(numrows or 3, 320) + 3)]:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                slots.append(
                    (
                        rrid,
                        devid,
                        _make_payload(rng, START) if rng.random() < 0.8 else None,
                    )
                )
    # Add orphaned rows for deleted devices. The next registration will reuse one of their IDs.
    deleted_devid = devices[-1][0] + 1
    metadata.append((3, deleted_devid, 2, 5))
    cursors += [(1, 1, None, START), (2, 2, deleted_devid, START + 9 * DAY)]
    slots += [
        (1, None, "{}"),
        (1, 99, "{}"),
        (2, deleted_devid, "{}"),
        *rng.sample(slots, 20),
    ]
    target_keys = [
        *(slot[:2] for slot in rng.sample(slots, 15)),
        (999, BASE_ID),
        (1, None),
    ]
    writes = [
        (n, *reversed(rng.choice(target_keys)), rng.choice([None, f"w{n}", ""]))
        for n in range(50)
    ]
    table_names = (
        "devices",
        "device_metadata",
        "ring_cursors",
        "ring_slots",
        "slot_writes",
    )
    return dict(zip(table_names, (devices, metadata, cursors, slots, writes)))


def _make_feed(rng):
    def random_timestamp():
        granularity = rng.choice([1, SECOND, 300 * SECOND, HOUR])
        return START + rng.randrange(3 * DAY) // granularity * granularity

    device_names = (
        ["attic", "café", "", "new"] * 5
        + [d[0] for d in DEVICES[:-2]]
        + ["stranger", "new too"]
    )
    events = [(random_timestamp(), "default") for _ in range(350)]
    events += [(random_timestamp(), rng.choice(device_names)) for _ in range(650)]
    events += [(START + DAY + rng.randrange(2000), "default") for _ in range(90)]
    events += [(START + 2 * DAY, "default")] * 70
    events += [
        (START + 3 * DAY - rng.randrange(1, 90) * 5 * SECOND, "default")
        for _ in range(40)
    ]
    events += [
        (START + 2 * HOUR + rng.randrange(300) * 5 * SECOND, "*") for _ in range(40)
    ]
    events += [(START - 40 * DAY, "attic"), (START - 12 * DAY, "attic")]
    events.sort(key=lambda event: event[0] + (rng.random() < 0.08) * rng.randrange(DAY))
    return [
        (BASE_ID + 7 * n, name, _make_payload(rng, ts), ts)
        for n, (ts, name) in enumerate(events)
    ]


def _make_default_feed(rng, feed):
    """Build rows with boot times under, exactly and just over ten seconds apart. Some reuse a ``seq`` from the feed."""
    rows = []
    for seq in [*range(300), *(row[0] for row in feed[:40])]:
        uptime_ms = rng.randrange(120) * 10_000 + rng.choice([0, 0, 0, 1, 5000])
        readings = [
            {"timemillis": uptime_ms},
            {"timemillis": rng.choice([-1, None, 2**40])},
        ]
        output = [
            {"sensor": rng.choice(["env"] * 9 + ["pm"]), "data": readings},
            {"sensor": str(seq), "data": []},
        ]
        masks = rng.choice([None, {}, {}, {}, {"a": 1, "b": None}, {"b": None, "a": 1}])
        rows.append(
            (
                seq,
                "default",
                json.dumps({"status masks": masks, "output": output}),
                START + 999,
            )
        )
    return (
        rows + rows[:5] + [(301, "Default", "{}", START), (302, "default", "{", START)]
    )


def _make_feed_lines(rng, feed):
    lines = [
        (START, line)
        for line in (None, "", "no tab", "{}\r\tattic", "\t", '{"a":\t1}\tattic')
    ]
    lines += [
        (START, f"{payload}\tattic")
        for payload in ("[1e3,2.50]", "[1000, 25e-1]", "[1000.0,2.5]")
    ]
    for _, name, payload, ts in rng.choices(feed, k=200):
        if payload and rng.random() < 0.3:
            payload = payload.replace('": ', '":')
        fields = (r"\N" if field is None else field for field in (payload, name))
        lines.append(
            (ts + rng.choice([0, 0, 1, -5 * SECOND, 5 * SECOND + 1]), "\t".join(fields))
        )
    return [(BASE_ID + 2 * n, *line) for n, line in enumerate(lines)]


def _make_captures(rng, feed):
    max_length_line = '"' + "µ" * 5118 + 'x"'
    texts = [
        None,
        "",
        "\n\r\n",
        " \n",
        f"{max_length_line}\n{max_length_line} \n",
        f"{max_length_line}  ",
        "{}\u2028\x85\x0b\n",
    ]
    for _, _, text, ts in rng.sample(feed, 120):
        second_line = rng.choice(["", _make_payload(rng, ts) or ""]) + rng.choice(
            ["", "\n"]
        )
        texts.append((text or "") + rng.choice(["\n", "\r", "\r\n"]) + second_line)
    device_names = [None, "", "attic", "café", "café", "stranger"]
    return [
        (BASE_ID + n, rng.choice(feed)[3], rng.choice(device_names), text)
        for n, text in enumerate(texts)
    ]


def _make_device_requests(rng):
    device_configs = [
        ("new", 0, 1),
        ("new", 900, 24),
        ("new", 60, 1),
        ("new too", 7, 1),
        ("attic", 60, 1),
        ("attic", 1200, 1),
        ("attic", 7200, 1),
        ("café", 7200, 30),
        ("default", 10, 1),
        ("no cursor", 60, 1),
        ("huge", 1, 2**62),
        ("too many", 1, 596_524),
        ("negative", -10, -24),
        (None, 60, 1),
        ("unsized", None, 1),
        *((f"extra {n % 25}", 60, rng.choice([1, 2, None])) for n in range(60)),
    ]
    return [
        (BASE_ID + 5 * n, START + DAY, "serial", *config)
        for n, config in enumerate(device_configs)
    ]


def _make_panel_requests(rng, feed):
    panels = [
        ("default", "temp", -DAY, START + 9000 * DAY, bucket_width)
        for bucket_width in (1, 2**31 - 1)
    ]
    for _ in range(150):
        time_range = sorted(
            rng.choice(feed)[3] + rng.choice([0, 0, 1]) for _ in range(2)
        )
        panel = [
            rng.choice(["default", "default", "attic", "", "stranger"]),
            rng.choice(["temp", "temp", "temp", "voc", "radon"]),
            *(time_range[::-1] if rng.random() < 0.05 else time_range),
            rng.choice([-1, 0, 7, 900, 10_800, 86_400, 86_400]),
        ]
        panels.append([None if rng.random() < 0.02 else value for value in panel])
    return [(BASE_ID + n, *panel) for n, panel in enumerate(panels + panels[:10])]
