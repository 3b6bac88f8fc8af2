"""Reproduce the legacy single-database store's behavior, including its bugs, to verify a migration.

The legacy loader used fixed ten-second slots and wrapped its cursor at most once per reading.
Its history view timestamped slots before and after the cursor differently, and its events view
detected edges without partitioning by device.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    rpad,
    struct,
    when,
)

from fleetring.functions.integers import as_long, floor_div
from fleetring.functions.slots import MAX_SLOTS, elapsed_slots
from fleetring.functions.times import add_seconds
from fleetring.operators import status
from fleetring.operators.admission import validate_feed, with_payloads
from fleetring.operators.rings import SLOT_COLUMNS, StoreTables
from fleetring.scale.blocks import Blocks
from fleetring.scale.joins import salted_join
from fleetring.scale.scans import previous, running_aggregate, scan
from fleetring.scale.scratch import materialize

SLOT_SECONDS = 10


def unroll_legacy_ring(tables: StoreTables) -> DataFrame:
    """Build the legacy history, using ten-second slots up to the cursor and the device's interval after it."""
    cursors = tables.cursors.select(
        "devid", col("rrid").alias("cursor_rrid"), "updatetime"
    )
    rings = cursors.join(tables.metadata, "devid").join(tables.devices, "devid")
    slot_offset = as_long("rrid") - col("cursor_rrid")
    offset_s = when(slot_offset <= 0, slot_offset * SLOT_SECONDS).otherwise(
        (slot_offset - col("numrows")) * col("interval_s")
    )
    return (
        tables.join_slots(rings)
        .filter(isnotnull("rrid") & isnotnull("datastring"))
        .select(
            add_seconds("updatetime", offset_s).alias("updatetime"),
            "datastring",
            "devname",
        )
        .distinct()
    )


def build_legacy_status_events(history: DataFrame) -> DataFrame:
    """Build the legacy events, comparing each flag with the previous one from any device in the fleet."""
    # Encode the device name prefix as a number so flags with the same timestamp can be split into blocks.
    name_prefix = conv(
        F.hex(rpad(col("devname").cast("binary"), 6, lit(b"\0"))), 16, 10
    ).cast("long")
    flags = materialize(
        status.decode_history_flags(history)
        .drop("mask")
        .distinct()
        .withColumn("name_start", name_prefix)
    )
    order_cols = ["ts", "name_start", "devname", "status", "active"]
    state_blocks = Blocks.measure(flags, ["state"], order_cols[:2]).lazy()
    edges = materialize(
        status.status_edges(flags, state_blocks, by=["state"], order=order_cols).drop(
            "name_start"
        )
    )
    valid_edges = edges.filter("devname IS NOT NULL OR edge = 'rising'")
    events = status.pair_edges(
        valid_edges, Blocks.measure(valid_edges, status.DEVICE_STATE_KEY, ["ts"])
    )
    return events.select(*status.EVENT_VIEW_COLUMNS)


def diff_events(legacy_events: DataFrame, corrected_events: DataFrame) -> DataFrame:
    """Return the differences: ``spurious`` (legacy only), ``missed`` (corrected only) or ``wrong_end``."""
    join_keys = ["devname", "state", "start_time", "status"]
    joined = legacy_events.select(*join_keys, struct("end_time").alias("old")).join(
        corrected_events.select(*join_keys, struct("end_time").alias("new")),
        join_keys,
        "full",
    )
    difference = (
        when(isnull("new"), "spurious")
        .when(isnull("old"), "missed")
        .otherwise("wrong_end")
    )
    return joined.filter("old IS DISTINCT FROM new").select(
        *join_keys,
        difference.alias("difference"),
        col("old.end_time").alias("old_end_time"),
        "new.end_time"
    )


def assign_legacy_slots(feed: DataFrame, rings: DataFrame) -> DataFrame:
    """Assign each reading its legacy cursor position (``rrid``) and ``sweep`` number.

    A sweep is a run of readings in which the cursor never moves to a lower slot. Rows without a
    payload also advance the cursor, but have ``writes`` set to false.

    Let ``due`` be the number of wraps needed to keep the unwrapped position inside the ring. Wrapping
    at most once per reading gives ``wraps[n] = min(wraps[n-1] + 1, due[n])``. Its closed form,
    ``n + min(0, running minimum of (due - n))``, needs no loop.
    """
    order_cols = ["arrival_ts", "seq"]
    blocks = Blocks.measure(feed, ["devname"], order_cols)
    rows = validate_feed(feed, rings, blocks).filter(
        "reason IS NULL OR (reason = 'null_payload' AND ready AND arrival_ts >= cursor_time)"
    )
    scan_args = (["devname"], order_cols, blocks)

    rows = scan(
        rows, *scan_args, since=previous("arrival_ts"), n=running_aggregate(F.sum, 1)
    )
    step = elapsed_slots(coalesce("since", "cursor_time"), "arrival_ts", SLOT_SECONDS)
    rows = scan(
        rows.withColumn("step", step),
        *scan_args,
        travelled=running_aggregate(F.sum, "step")
    )

    unwrapped_position = col("cursor_rrid") + col("travelled")
    slack = greatest(floor_div(unwrapped_position - 1, "numrows"), lit(0)) - col("n")
    rows = scan(
        rows, *scan_args, least_slack=running_aggregate(F.min, slack, strictly=True)
    )
    prior_min_slack = least("least_slack", lit(0))
    wraps = col("n") + least(slack, prior_min_slack)
    starts_new_sweep = (slack >= prior_min_slack) & (col("step") < col("numrows"))

    rows = rows.withColumn("rrid", unwrapped_position - wraps * col("numrows"))
    rows = scan(
        rows, *scan_args, sweep=running_aggregate(F.sum, starts_new_sweep.cast("int"))
    )
    is_write = isnull("reason").alias("writes")
    return rows.select(
        "devid", "rrcid", "cursor_rrid", *order_cols, "n", "rrid", "sweep", is_write
    )


def update_legacy_cursors(cursors: DataFrame, assignments: DataFrame) -> DataFrame:
    """Apply slot assignments to the cursor table, skipping overflows. A cursor may end up outside its ring."""
    endpoints = _get_cursor_endpoints(assignments).filter(col("last_rrid") <= MAX_SLOTS)
    return cursors.join(endpoints.drop("devid"), "rrcid", "left").select(
        "rrcid",
        coalesce("last_rrid", "rrid").cast("int").alias("rrid"),
        "devid",
        coalesce("last_time", "updatetime").alias("updatetime"),
    )


def find_overflowed_cursors(assignments: DataFrame) -> DataFrame:
    """Return the cursors whose final position after these slot assignments exceeds ``MAX_SLOTS``."""
    overflowed = _get_cursor_endpoints(assignments).filter(col("last_rrid") > MAX_SLOTS)
    return overflowed.selectExpr(
        "rrcid",
        "last_rrid AS rrid",
        "devid",
        "last_time AS updatetime",
        "'cursor_overflow' AS reason",
    )


def update_legacy_slots(
    tables: StoreTables, assignments: DataFrame, feed: DataFrame
) -> DataFrame:
    """Apply slot assignments to the slot table. No rows are inserted or deleted.

    A sweep that reaches a slot either stops on it or skips and clears it. A payload is therefore
    retained if and only if every sweep that reached its slot since the write also stopped there.
    """
    slot_key = ["devid", "rrid"]
    last_write = F.max(when(col("writes"), struct("n", "sweep", "seq"))).alias("write")
    # The first sweep starts after the stored cursor's slot.
    first_reaching_sweep = (col("rrid") <= col("cursor_rrid")).cast("long")
    slot_sweeps = assignments.select(*slot_key, "cursor_rrid", "sweep").distinct()
    slot_updates = materialize(
        salted_join(
            slot_sweeps,
            assignments.groupBy(*slot_key).agg(last_write),
            slot_key,
            salt_by="sweep",
        )
        .filter(col("sweep") >= coalesce("write.sweep", first_reaching_sweep))
        .groupBy(
            *slot_key,
            col("write.sweep").alias("write_sweep"),
            col("write.seq").alias("seq")
        )
        .agg(count("*").alias("n_landed"))
        .withColumn("rrid", col("rrid").try_cast("int"))
    )
    written_slots = with_payloads(slot_updates, feed).withColumnRenamed(
        "datastring", "written"
    )
    slot_updates = written_slots.unionByName(
        slot_updates.filter(isnull("seq")), allowMissingColumns=True
    )

    slot_blocks = tables.blocks.recut(tables.slots, slot_key)
    rows = tables.join_slots(_get_cursor_endpoints(assignments), "left")
    rows = salted_join(
        rows, slot_updates, slot_key, "left", salt_by="datastring", blocks=slot_blocks
    )
    first_sweep = coalesce("write_sweep", first_reaching_sweep)
    final_sweep = col("last_sweep") - (col("rrid") > col("last_rrid")).cast("long")
    is_cleared = final_sweep - first_sweep + 1 > coalesce("n_landed", lit(0))
    payload = when(is_cleared, None).otherwise(coalesce("written", "datastring"))
    return rows.withColumn("datastring", payload).select(*SLOT_COLUMNS)


def _get_cursor_endpoints(assignments: DataFrame) -> DataFrame:
    """Return each device's initial and final cursor position."""
    return assignments.groupBy("devid", "rrcid", "cursor_rrid").agg(
        max_by("rrid", "n").alias("last_rrid"),
        F.max("arrival_ts").alias("last_time"),
        F.max("sweep").alias("last_sweep"),
    )
