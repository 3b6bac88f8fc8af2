"""Repair ring buffers: backfill gaps from a secondary source and clean up invalid rows."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
)

from fleetring.functions.integers import as_long
from fleetring.functions.slots import elapsed_slots, is_slot_in_range, tick_to_slot
from fleetring.operators.rings import StoreTables, attach_device_context
from fleetring.scale.joins import salted_join
from fleetring.scale.scratch import materialize

SLOT_KEY = ["devid", "rrid"]


def classify_backfill_lines(tables: StoreTables, lines: DataFrame) -> DataFrame:
    """Assign each staged line a ring slot, counting back from the cursor, and an ``outcome``.

    The outcome is the first match among ``not_ready``, ``ahead`` (of the cursor), ``expired``,
    ``duplicate`` (the ring already contains the payload), ``occupied``, ``superseded`` (by a later
    line for the slot) and ``filled``. The first three have a null ``tick`` and ``rrid``.
    """
    age = when(col("ready"), elapsed_slots("arrival_ts", "cursor_time", "interval_s"))
    rejection_reason = (
        when(~col("ready"), "not_ready")
        .when(col("arrival_ts") > col("cursor_time"), "ahead")
        .when(age >= col("numrows"), "expired")
    )
    tick = when(rejection_reason.isNull(), col("cursor_tick") - age)
    line_cols = ["line_id", "devid", "arrival_ts", "datastring"]
    assigned = salted_join(
        lines.select(*line_cols), tables.rings, ["devid"], salt_by="line_id"
    ).select(
        *line_cols,
        rejection_reason.alias("outcome"),
        tick.alias("tick"),
        tick_to_slot(tick).alias("rrid"),
        _payload_digest()
    )
    existing_slots = materialize(
        attach_device_context(tables, lines.select("devid").distinct()).select(
            *SLOT_KEY, _payload_digest()
        )
    )

    def label_existing_keys(outcome: str, *key_cols: str) -> DataFrame:
        return tables.distinct(existing_slots, *key_cols).withColumn(
            outcome, lit(outcome)
        )

    checked = assigned.join(
        label_existing_keys("duplicate", "devid", "digest"), ["devid", "digest"], "left"
    )
    checked = checked.join(label_existing_keys("occupied", *SLOT_KEY), SLOT_KEY, "left")
    checked = materialize(
        checked.withColumn("outcome", coalesce("outcome", "duplicate", "occupied"))
    )
    latest_line_id = max_by("line_id", struct("arrival_ts", "line_id")).alias("line_id")
    latest_per_slot = (
        checked.filter(isnull("outcome")).groupBy(*SLOT_KEY).agg(latest_line_id)
    )
    classified = checked.join(
        latest_per_slot.select("line_id", lit("filled").alias("won")), "line_id", "left"
    )
    return classified.select(
        *line_cols,
        "tick",
        "rrid",
        coalesce("outcome", "won", lit("superseded")).alias("outcome")
    )


def _payload_digest() -> Column:
    return unhex(sha2("datastring", 256)).alias("digest")


def classify_cleanup_actions(tables: StoreTables) -> DataFrame:
    """Return every metadata, cursor and slot row with its ``table_name``, ``row_id`` and cleanup ``action``.

    Rows without a device are ``orphan``, and a device's cursors after the first are ``extra_cursor``.
    In ready rings, out-of-range cursors are ``wrapped`` back into range and out-of-range slots are
    ``stray_slot``. Duplicate slot rows are ``repeated_slot``, except for one with the greatest
    payload. All other rows are ``kept``.
    """
    ring_struct = struct("ready", "numrows", "rrcid").alias("owner")
    ring_lookup = materialize(tables.rings.select("devid", ring_struct))
    orphan_action = when(isnull("owner"), "orphan")
    is_ready = col("owner.ready")
    is_out_of_range = is_ready & ~is_slot_in_range(numrows="owner.numrows").eqNullSafe(
        True
    )

    def join_ring_lookup(rows: DataFrame, id_col: str) -> DataFrame:
        return salted_join(
            rows.withColumnRenamed(id_col, "row_id"),
            ring_lookup,
            ["devid"],
            "left",
            salt_by="row_id",
        )

    metadata = join_ring_lookup(tables.metadata, "dmid").withColumn(
        "action", orphan_action
    )
    cursor_action = orphan_action.when(
        col("row_id") != col("owner.rrcid"), "extra_cursor"
    ).when(is_out_of_range, "wrapped")
    wrapped_rrid = when(
        cursor_action == "wrapped", tick_to_slot(as_long("rrid") - 1, "owner.numrows")
    )
    cursors = join_ring_lookup(
        tables.cursors.select("rrcid", "devid", "rrid", "updatetime"), "rrcid"
    ).withColumns({"action": cursor_action, "rrid": coalesce(wrapped_rrid, "rrid")})

    # Exact duplicates differ only in ``serial``. Materializing keeps it stable, and it also salts them evenly.
    slots = materialize(
        tables.join_slots(ring_lookup, "left").withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    in_range_slots = slots.filter(is_ready & ~is_out_of_range)
    duplicate_keys = materialize(
        in_range_slots.groupBy(*SLOT_KEY).count().filter("count > 1")
    )
    duplicate_rows = salted_join(
        in_range_slots, duplicate_keys, SLOT_KEY, salt_by="serial"
    )
    retained_ids = duplicate_rows.groupBy(*SLOT_KEY).agg(
        F.max(struct("datastring", "serial"))["serial"].alias("best")
    )
    slot_action = orphan_action.when(is_out_of_range, "stray_slot").when(
        col("serial") != col("best"), "repeated_slot"
    )
    slots = salted_join(
        slots, materialize(retained_ids), SLOT_KEY, "left", salt_by="serial"
    ).withColumn("action", slot_action)

    rows_by_table = {
        "device_metadata": metadata,
        "ring_cursors": cursors,
        "ring_slots": slots.drop("serial", "best"),
    }
    labeled_tables = (
        rows.drop("owner").withColumn("table_name", lit(name))
        for name, rows in rows_by_table.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_tables
    ).fillna({"action": "kept"})
