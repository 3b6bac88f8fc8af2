"""Decode status words into flags, detect edges and pair them into events.

A *flag* indicates whether one named state is active in one reading. An *edge* is a flag that
differs from the previous one. An *event* runs from a rising edge to the next falling edge.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    isnotnull,
    map_entries,
    size,
    struct,
    when,
)

from fleetring.functions.integers import to_hex_string
from fleetring.functions.payloads import is_status_active
from fleetring.operators.decoding import FLAG_FIELDS, decode_payloads
from fleetring.scale.blocks import Blocks
from fleetring.scale.scans import next_non_null, previous, scan

DEVICE_STATE_KEY = ["devname", "state"]
FLAG_COLUMNS = ["devname", "ts", "state", "mask", "status", "active"]
EDGE_COLUMNS = [*DEVICE_STATE_KEY, "ts", "edge", "status", "previous_ts"]
EVENT_VIEW_COLUMNS = ["state", "start_time", "end_time", "status", "devname"]


def with_status_masks(decoded: DataFrame) -> DataFrame:
    """Filter to readings that define at least one status mask."""
    return decoded.filter(size("masks") > 0)


def explode_masks(decoded: DataFrame) -> DataFrame:
    """Explode ``masks`` into one row per ``state`` and its ``mask``."""
    return decoded.select("*", explode("masks").alias("state", "mask")).drop("masks")


def decode_flags(decoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one flag per reading and state, decoded with the reading's own masks."""
    active = is_status_active(col("mask"), col("status"))
    return (
        explode_masks(decoded)
        .withColumn("active", active)
        .select(*FLAG_COLUMNS, *extra_cols)
    )


def flag_changes(readings: DataFrame, blocks: Blocks) -> DataFrame:
    """Keep readings whose status word or masks differ from the previous one. Assumes no timestamp ties."""
    flag_fields = struct("status", map_entries("masks").alias("masks"))
    with_previous = scan(
        readings, ["devname"], ["ts"], blocks, _was=previous(flag_fields)
    )
    return with_previous.filter(~flag_fields.eqNullSafe(col("_was"))).drop("_was")


def status_edges(
    flags: DataFrame,
    blocks: Blocks,
    by: Sequence[str] = tuple(DEVICE_STATE_KEY),
    order: Sequence[str] = ("ts",),
) -> DataFrame:
    """Detect state transitions. The first flag is never an edge, nor is a change to or from null."""
    with_previous = scan(
        flags, by, order, blocks, was=previous("active"), previous_ts=previous("ts")
    )
    edge_type = when(col("active") == 1, "rising").otherwise("falling")
    extra_cols = [name for name in flags.columns if name not in FLAG_COLUMNS]
    return (
        with_previous.filter("active <> was")
        .withColumn("edge", edge_type)
        .select(*EDGE_COLUMNS, *extra_cols)
    )


def filter_rising_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("edge = 'rising'")


def filter_falling_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("edge = 'falling'")


def add_event_end_times(edges: DataFrame, blocks: Blocks) -> DataFrame:
    """Return the rising edges, with ``end_time`` taken from the first strictly later falling edge."""
    falling_ts = when(col("edge") == "falling", col("ts"))
    # 'falling' sorts before 'rising', so a falling edge with the same timestamp doesn't count as later.
    return filter_rising_edges(
        scan(
            edges,
            DEVICE_STATE_KEY,
            ["ts", "edge"],
            blocks,
            end_time=next_non_null(falling_ts),
        )
    )


def pair_edges(edges: DataFrame, blocks: Blocks) -> DataFrame:
    """Build one event per rising edge, with its full status word. Open events have a null ``end_time``."""
    extra_cols = [name for name in edges.columns if name not in EDGE_COLUMNS]
    events = add_event_end_times(edges, blocks).withColumn(
        "status", to_hex_string("status")
    )
    return events.select(
        *DEVICE_STATE_KEY,
        col("ts").alias("start_time"),
        "end_time",
        "status",
        *extra_cols
    )


def flag_events(flags: DataFrame, blocks: Blocks) -> DataFrame:
    """Build events from flags with no timestamp ties. Extra columns are taken from the rising edge."""
    return pair_edges(status_edges(flags, blocks), blocks)


def decode_history_flags(history: DataFrame) -> DataFrame:
    return decode_flags(_decode_history(history))


def detect_history_edges(history: DataFrame, blocks: Blocks) -> DataFrame:
    """Detect the edges in a history, breaking timestamp ties within a device name by status word."""
    named_rows = blocks.spread(history.filter(isnotnull("devname")), "devname")
    flags = decode_flags(blocks.gather(_decode_history(named_rows), "devname"))
    if blocks.crowded:
        # Deduplicate: duplicate flags produce no edges, and partitioning by time can't split them up.
        flags = flags.drop("mask").distinct()
    return status_edges(flags, blocks, order=["ts", "status", "active"])


def status_events(history: DataFrame, blocks: Blocks | None = None) -> DataFrame:
    """Extract the status events from a history, per device name and state."""
    blocks = blocks or Blocks.measure(history, ["devname"], ["updatetime"])
    parts = blocks.separate(history, ["devname"])
    events = (
        pair_edges(detect_history_edges(part, part_blocks), part_blocks)
        for part, part_blocks in parts
    )
    return reduce(DataFrame.union, events).select(*EVENT_VIEW_COLUMNS)


def sort_status_events(events: DataFrame) -> DataFrame:
    return events.orderBy(
        *map(asc_nulls_last, ["devname", "start_time", "state", "status"])
    )


def _decode_history(history: DataFrame) -> DataFrame:
    return decode_payloads(history.withColumnRenamed("updatetime", "ts"), *FLAG_FIELDS)
