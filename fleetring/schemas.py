"""Schemas of the tables that the library reads and maintains."""

STORE_TABLE_SCHEMAS = {
    "devices": "devid bigint, serialnum string, devname string",
    "device_metadata": "dmid bigint, devid bigint, numrows int, interval_s int",
    "ring_cursors": "rrcid bigint, rrid int, devid bigint, updatetime timestamp",
    "ring_slots": "rrid int, devid bigint, datastring string",
}

# A store also tracks how far loads have advanced each cursor since the slots were last written.
TRACKED_CURSORS_SCHEMA = (
    STORE_TABLE_SCHEMAS["ring_cursors"] + ", tick bigint, swept_from bigint"
)

PRIMARY_KEYS = {"devices": "devid", "device_metadata": "dmid", "ring_cursors": "rrcid"}

REQUIRED_COLUMNS = {
    "devices": ["devid"],
    "device_metadata": ["dmid", "numrows", "interval_s"],
    "ring_cursors": ["rrcid", "rrid", "updatetime"],
}

FEED_SCHEMA = "seq bigint, devname string, datastring string, arrival_ts timestamp"
FEED_LINES_SCHEMA = "line_id bigint, landed_ts timestamp, raw_line string"

INPUT_TABLE_SCHEMAS = STORE_TABLE_SCHEMAS | {
    "feed": FEED_SCHEMA,
    "default_feed": FEED_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "captures": "capture_id bigint, received_ts timestamp, devname string, raw_text string",
    "device_requests": (
        "request_id bigint, requested_ts timestamp, serialnum string, devname string, "
        "interval_s int, retention_h bigint"
    ),
    "slot_writes": "write_id bigint, devid bigint, rrid int, datastring string",
    "panel_requests": (
        "panel_id bigint, devname string, metric string, from_ts timestamp, to_ts timestamp, "
        "bucket_s int"
    ),
    "alert_rules": (
        "rule_id bigint, metric string, unit string, raise_above double, clear_below double"
    ),
}

# Keys of a measured quantity and of its per-device time series. Units are part of both and never converted.
QUANTITY_KEY = ["sensorname", "metric", "unit"]
SERIES_KEY = ["devname", *QUANTITY_KEY]
