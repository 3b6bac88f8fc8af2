"""Maintenance jobs that compact, repair or rewrite existing data in a store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from fleetring.jobs import ingest
from fleetring.operators import admission, legacy, mending, registration, rings
from fleetring.scale.scratch import materialize, scratch_scope
from fleetring.sources.store import (
    RingStore,
    StoreState,
    append_readings,
    conform_to_store_table,
    rewrite_rings,
)


def compact_readings(store: RingStore) -> None:
    """Drop overwritten and expired readings without changing the visible ring contents."""
    txn = store.begin()
    paths = txn.base.paths("readings")
    if not paths or paths == txn.marks.get("compacted"):
        return
    with scratch_scope():
        retained = conform_to_store_table(
            "readings", StoreState(txn.base).retained_readings
        )
        txn.drop("readings").append("readings", retained, by_day="arrival_ts")
        txn.marks["compacted"] = txn.preview().paths("readings")
        txn.commit()


def merge_readings_into_slots(store: RingStore) -> None:
    """Merge the loaded readings into ``ring_slots``, so that the four base tables hold the full state."""
    txn = store.begin()
    with scratch_scope():
        tables = StoreState(txn.base).tables
        rewrite_rings(txn, tables.slots, tables.cursors).commit()


def restore_slots(store: RingStore, writes: DataFrame) -> DataFrame:
    """Overwrite existing slots with staged payloads and return all slots after the merge."""
    txn = store.begin()
    tables = StoreState(txn.base).tables
    merged = rings.upsert_slots(tables.slots, writes)
    rewrite_rings(txn, merged, tables.cursors).commit()
    return merged


def resize_rings(store: RingStore, requests: DataFrame) -> DataFrame:
    """Rebuild the rings of existing devices at the requested sizes and return their occupied slots."""
    txn = store.begin()
    tables = StoreState(txn.base).tables
    sizes = materialize(registration.get_requested_sizes(requests, tables))
    resized = materialize(rings.resize_slots(tables, sizes))

    unchanged_slots = tables.join_slots(sizes.select("devid"), "left_anti")
    slots = unchanged_slots.unionByName(resized.select(*rings.SLOT_COLUMNS))
    reset_cursors = sizes.select("rrcid", lit(1).alias("first_slot"))
    cursors = tables.cursors.join(reset_cursors, "rrcid", "left").withColumn(
        "rrid", coalesce("first_slot", "rrid")
    )
    metadata = tables.metadata.join(sizes, "dmid", "left_anti").unionByName(
        sizes.drop("rrcid")
    )
    rewrite_rings(txn, slots, cursors).replace("device_metadata", metadata).commit()
    return resized


def backfill_rings(store: RingStore, lines: DataFrame) -> DataFrame:
    """Backfill empty slots from standby lines and return the outcome of each valid line.

    Outcomes come from ``mending.classify_backfill_lines``. Payloads are appended as readings, so
    cursors don't move and stored slots aren't rewritten. Lines that are invalid or match no device
    are quarantined with the source ``standby``.
    """
    txn = store.begin()
    tables = StoreState(txn.base).tables
    validated = materialize(admission.validate_lines(lines, tables.devices))
    is_staged = col("outcome") == "staged"
    outcomes = materialize(
        mending.classify_backfill_lines(tables, validated.filter(is_staged))
    )
    filled = outcomes.filter("outcome = 'filled'").withColumns(
        {"seq": col("line_id"), "record_no": lit(1)}
    )
    rejected = ingest.parse_feed_lines(validated.filter(~is_staged))
    rejected = rejected.withColumns({"reason": col("outcome"), "record_no": lit(1)})
    ingest.stage_quarantine(
        txn,
        rejected,
        "standby",
        validated.agg(F.min("line_id"), F.max("line_id")).first(),
    )
    append_readings(txn, filled).commit()
    return outcomes


def clean_store(store: RingStore) -> DataFrame:
    """Apply ``mending.classify_cleanup_actions`` to the store and return the action for every row.

    Rows marked ``kept`` or ``wrapped`` are retained. All others are moved unchanged, with their
    action, to the ``removed_rows`` table.
    """
    txn = store.begin()
    classified = materialize(
        mending.classify_cleanup_actions(StoreState(txn.base).tables)
    )
    is_retained = col("action").isin("kept", "wrapped")

    def get_retained_rows(table_name: str, key: str = "row_id") -> DataFrame:
        return conform_to_store_table(
            table_name,
            classified.filter(
                is_retained & (col("table_name") == table_name)
            ).withColumnRenamed("row_id", key),
        )

    rewrite_rings(
        txn, get_retained_rows("ring_slots"), get_retained_rows("ring_cursors", "rrcid")
    )
    txn.replace("device_metadata", get_retained_rows("device_metadata", "dmid"))
    txn.append("removed_rows", classified.filter(~is_retained)).commit()
    return classified


def replay_under_legacy_rules(store: RingStore, feed: DataFrame) -> None:
    """Apply a feed with the legacy loader's semantics, for comparison with the legacy store.

    A cursor update that would overflow its column is rejected: the stored cursor is left unchanged
    and the actual position is written to the ``refused_cursors`` table.
    """
    txn = store.begin()
    with scratch_scope():
        tables = StoreState(txn.base).tables
        slot_assignments = materialize(legacy.assign_legacy_slots(feed, tables.rings))
        slots = legacy.update_legacy_slots(tables, slot_assignments, feed)
        txn.append("refused_cursors", legacy.find_overflowed_cursors(slot_assignments))
        rewrite_rings(
            txn, slots, legacy.update_legacy_cursors(tables.cursors, slot_assignments)
        ).commit()
