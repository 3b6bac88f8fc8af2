"""Parquet-backed ring buffer store holding the latest payloads of each device.

The store is merge-on-read. A load appends its readings, each with its tick, and the cursors it
advanced; the slots are derived from both at read time. Write volume therefore scales with the
batch size, not with the size of the store or the fleet.

Tables:
    devices, device_metadata    registered devices and the size of each ring
    ring_cursors                each ring's latest slot, before applying ``readings``
    moved_cursors               cursors advanced by later loads, each with its ``tick`` and
                                ``swept_from``, the first tick not reflected in ``ring_slots``
    ring_slots                  ring contents before applying ``readings``
    readings                    readings appended by later loads, in files by arrival date
    quarantine, receipts        rows rejected by each load, and the cursors it advanced
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, isnotnull, isnull, lit

from fleetring.functions.slots import is_slot_in_range, tick_to_slot
from fleetring.operators.placement import apply_retention
from fleetring.operators.rings import (
    SLOT_COLUMNS,
    StoreTables,
    clear_gaps,
    build_device_rings,
    swept,
)
from fleetring.scale.blocks import Blocks
from fleetring.scale.scratch import materialize
from fleetring.scale.shuffles import repartition_by_range, union_without_partitioning
from fleetring.schemas import STORE_TABLE_SCHEMAS, TRACKED_CURSORS_SCHEMA
from fleetring.sources.catalog import Catalog, Snapshot, Transaction
from fleetring.sources.tables import conform_to_schema

CURSOR_KEY = ["devid", "rrcid"]
STORED_SCHEMAS = STORE_TABLE_SCHEMAS | {
    "ring_cursors": TRACKED_CURSORS_SCHEMA,
    "moved_cursors": TRACKED_CURSORS_SCHEMA,
    "readings": (
        "devid bigint, tick bigint, arrival_ts timestamp, version bigint, seq bigint, "
        "record_no int, datastring string"
    ),
    "quarantine": (
        "source string, seq bigint, record_no int, devname string, datastring string, "
        "arrival_ts timestamp, devid bigint, reason string, origin bigint"
    ),
    "receipts": (
        "version bigint, rrcid bigint, devid bigint, rrid int, updatetime timestamp, "
        "n_readings bigint, slots_advanced bigint"
    ),
}


class RingStore(Catalog):
    """A ring store at a given location. Creating an instance performs no I/O."""

    def state(self) -> StoreState:
        return StoreState(self.snapshot())

    def tables(self) -> StoreTables:
        """Return the four store tables as of the latest commit."""
        return self.state().tables


class StoreState:
    """The contents of a ring store at a single snapshot."""

    def __init__(self, snapshot: Snapshot):
        self.snapshot = snapshot

    def read(self, table_name: str) -> DataFrame:
        """Read a stored table. For ``ring_cursors``, merge in the updates from ``moved_cursors``."""
        df = self.snapshot.read(table_name, STORED_SCHEMAS[table_name])
        if table_name != "ring_cursors" or not self.snapshot.paths("moved_cursors"):
            return df
        updates = self.read("moved_cursors")
        return conform_to_store_table(
            table_name, df.join(updates, CURSOR_KEY, "left_anti").unionByName(updates)
        )

    def rings_named(self, names_df: DataFrame) -> DataFrame:
        """Build rings for the ``devname`` values in a materialized table, without aggregating the whole fleet."""
        devices = materialize(
            self.read("devices").join(names_df, "devname", "left_semi")
        )
        filtered = (
            self.read(name).join(devices, "devid", "left_semi")
            for name in ("device_metadata", "ring_cursors")
        )
        return build_device_rings(devices, *filtered)

    @cached_property
    def stored(self) -> StoreTables:
        """The tables as stored, before the appended readings are merged into the slots."""
        return StoreTables(*map(self.read, STORE_TABLE_SCHEMAS))

    @property
    def rings(self) -> DataFrame:
        return self.stored.rings

    @cached_property
    def tables(self) -> StoreTables:
        """The tables with the appended readings merged into their slots."""
        if not self.snapshot.paths("readings"):
            return self.stored
        pairs = zip(
            *(
                self._blocks.separate(df, ["devid"])
                for df in (self.stored.slots, self.read("readings"))
            )
        )
        parts = tuple(
            (df, blocks)
            for (old, blocks), (new, _) in pairs
            for df in self._loaded_slots(old, new, blocks)
        )
        merged = union_without_partitioning([df for df, _ in parts])
        return replace(
            self.stored,
            slots=merged,
            known_blocks=self._blocks,
            known_parts=parts,
            known_places=self._places(),
        )

    @cached_property
    def retained_readings(self) -> DataFrame:
        """The appended readings that their rings still retain."""
        return apply_retention(self.read("readings"), self._heads, self._blocks)

    def without_expired(self, readings: DataFrame) -> DataFrame:
        """Drop readings that have expired or are overwritten by another in the given subset."""
        return conform_to_store_table(
            "readings", apply_retention(readings, self._heads)
        )

    def _loaded_slots(
        self, slots: DataFrame, readings: DataFrame, blocks: Blocks
    ) -> list[DataFrame]:
        """Return the unchanged, newly loaded and empty slots of either the skewed or the non-skewed devices."""
        base_tables = replace(self.stored, slots=slots, known_blocks=blocks)
        base_slots = clear_gaps(
            base_tables, self._shared_heads.filter(isnotnull("swept_from"))
        )
        # Readings always have a payload. Marking it non-nullable lets occupancy counts prune the column.
        payload = coalesce("datastring", lit("")).alias("datastring")
        loaded_slots = apply_retention(readings, self._shared_heads, blocks).select(
            "rrid", "devid", payload
        )
        empty_slots = (
            base_slots.filter(isnull("datastring"))
            .join(loaded_slots, ["devid", "rrid"], "left_anti")
            .select("rrid", "devid", lit(None).cast("string").alias("datastring"))
        )
        return [
            base_slots.filter(isnotnull("datastring")).select(*SLOT_COLUMNS),
            loaded_slots,
            empty_slots,
        ]

    def _places(self) -> DataFrame:
        """Return the positions of stored slots no cursor has passed and of unexpired readings, even if overwritten."""
        slots = self.stored.slots.select("devid", "rrid")
        readings = self.read("readings").select("devid", "tick")
        combined = slots.unionByName(readings, allowMissingColumns=True)
        joined = replace(
            self.stored, slots=combined, known_blocks=self._blocks
        ).join_slots(self.rings.filter("ready"))
        is_unchanged = is_slot_in_range() & ~swept("swept_from", "cursor_tick")
        is_unexpired = expr("cursor_tick - tick < numrows")
        return joined.filter(is_unchanged | is_unexpired).withColumn(
            "rrid", coalesce("rrid", tick_to_slot("tick"))
        )

    @cached_property
    def _heads(self) -> DataFrame:
        """The current cursor position of each ready ring."""
        return self.rings.filter("ready").withColumnsRenamed(
            {"cursor_tick": "tick", "cursor_time": "updatetime"}
        )

    @cached_property
    def _shared_heads(self) -> DataFrame:
        return self._blocks.share(self._heads)

    @cached_property
    def _blocks(self) -> Blocks:
        device_ids = self.stored.slots.select("devid").union(
            self.read("readings").select("devid")
        )
        return Blocks.measure(device_ids, ["devid"])


def conform_to_store_table(table_name: str, df: DataFrame) -> DataFrame:
    """Cast a DataFrame to a store table's schema, filling missing columns with null."""
    return conform_to_schema(df, STORED_SCHEMAS[table_name])


def append_readings(txn: Transaction, readings: DataFrame) -> Transaction:
    """Append readings with assigned ticks. Earlier readings no longer in any ring are dropped on compaction."""
    versioned = conform_to_store_table(
        "readings", readings.withColumn("version", lit(txn.version))
    )
    # Range-partition first, because writing by day sorts all the rows in each task.
    partitioned = repartition_by_range(versioned, "arrival_ts", "seq", "record_no")
    return txn.append(
        "readings", partitioned, "arrival_ts", StoreState(txn.base).without_expired
    )


def rewrite_rings(
    txn: Transaction, slots: DataFrame, cursors: DataFrame
) -> Transaction:
    """Overwrite all slots and cursors. ``slots`` must include the appended readings, as that table is truncated."""
    return (
        txn.replace("ring_slots", conform_to_store_table("ring_slots", slots))
        .declare("ring_cursors", TRACKED_CURSORS_SCHEMA)
        .append(
            "ring_cursors",
            conform_to_schema(cursors, STORE_TABLE_SCHEMAS["ring_cursors"]),
        )
        .drop("moved_cursors")
        .declare("readings", STORED_SCHEMAS["readings"])
    )
