"""Build, query and update the per-device ring buffers that store payloads."""

from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
)

from fleetring.functions.integers import as_long, half_up_div
from fleetring.functions.slots import (
    is_slot_in_range,
    slot_age,
    slot_time,
    has_valid_capacity,
    tick_to_slot,
)
from fleetring.scale.blocks import Blocks
from fleetring.scale.joins import salted_join
from fleetring.scale.scans import previous, scan
from fleetring.scale.shuffles import repartition_by_keys, union_without_partitioning
from fleetring.schemas import TRACKED_CURSORS_SCHEMA
from fleetring.sources.tables import conform_to_schema

SLOT_COLUMNS = ["rrid", "devid", "datastring"]
GRID_CHUNK_SIZE = 16_384


@dataclass(frozen=True)
class StoreTables:
    """A snapshot of a ring store's four tables, with optional precomputed values valid only for these slots."""

    devices: DataFrame
    metadata: DataFrame
    cursors: DataFrame
    slots: DataFrame
    known_blocks: Blocks | None = None
    known_parts: tuple[tuple[DataFrame, Blocks], ...] = ()
    known_places: DataFrame | None = None

    @cached_property
    def rings(self) -> DataFrame:
        return build_device_rings(self.devices, self.metadata, self.cursors)

    @cached_property
    def blocks(self) -> Blocks:
        """Skew information identifying the devices with too many slots for one task."""
        return self.known_blocks or Blocks.measure(self.slots, ["devid"])

    @cached_property
    def parts(self) -> tuple[tuple[DataFrame, Blocks], ...]:
        """The slots split by skew. Only non-skewed devices are co-located, in partitions sized by row count."""
        if self.known_parts:
            return self.known_parts
        return tuple(
            (part_blocks.gather(df, "devid"), part_blocks)
            for df, part_blocks in self.blocks.separate(self.slots, ["devid"])
        )

    @cached_property
    def places(self) -> DataFrame:
        """The ``rrid`` and ring columns of each possibly occupied slot in a ready ring. Reads no payloads."""
        if self.known_places is not None:
            return self.known_places
        return (
            self.join_slots(self.rings.filter("ready"))
            .filter(is_slot_in_range())
            .drop("datastring")
        )

    def join_slots(self, device_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join slots to per-device rows without reshuffling payloads. Supports inner and all left join types."""
        shared_df = self.blocks.share(device_df) if len(self.parts) > 1 else device_df
        return union_without_partitioning(
            [
                df.join(part_blocks.bring(shared_df, "devid"), "devid", how)
                for df, part_blocks in self.parts
            ]
        )

    def distinct(self, slots: DataFrame, *columns: str) -> DataFrame:
        """Return the distinct ``columns`` of rows derived from these slots, in partitions sized by row count.

        A skewed device may have many copies of one row, so it is deduplicated before repartitioning.
        """
        parts = self.blocks.separate(slots, ["devid"])
        projected_dfs = (
            (
                df.select(*columns).distinct()
                if part_blocks.crowded
                else df.select(*columns)
            )
            for df, part_blocks in parts
        )
        return repartition_by_keys(
            reduce(DataFrame.union, projected_dfs), self.blocks.n_rows, *columns
        ).distinct()


def get_lowest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return the row with the lowest ``order_col`` for each non-null ``key``."""
    value_struct = struct(*(name for name in df.columns if name != key))
    grouped = df.filter(isnotnull(key)).groupBy(key)
    return grouped.agg(min_by(value_struct, order_col).alias("_row")).select(
        key, "_row.*"
    )


def build_device_rings(
    devices: DataFrame, metadata: DataFrame, cursors: DataFrame
) -> DataFrame:
    """Return one row per device with its ring size, cursor and ``ready`` flag.

    A ready device has a valid capacity and a cursor. If it has several cursors, the one with the
    lowest ``rrcid`` is used.
    """
    cursor = struct(
        "rrcid",
        col("rrid").alias("cursor_rrid"),
        col("updatetime").alias("cursor_time"),
        coalesce("tick", as_long("rrid") - 1).alias("cursor_tick"),
        "swept_from",
    )
    source_dfs = [
        devices.select("devid", struct("devname", "serialnum").alias("device")),
        metadata.select("devid", struct("dmid", "numrows", "interval_s").alias("size")),
        conform_to_schema(cursors, TRACKED_CURSORS_SCHEMA).select(
            "devid", cursor.alias("cursor")
        ),
    ]
    # A single aggregation replaces two deduplications and two joins.
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs)
        .groupBy("devid")
        .agg(*(F.min(name).alias(name) for name in ("device", "size", "cursor")))
        .filter(isnotnull("device"))
        .select("devid", "device.*", "size.*", "cursor.*")
        .withColumn(
            "ready", isnotnull("rrcid") & isnotnull("dmid") & has_valid_capacity()
        )
    )


def filter_occupied_slots(slots: DataFrame) -> DataFrame:
    return slots.filter(isnotnull("datastring"))


def attach_device_context(
    tables: StoreTables, selected_devices: DataFrame | None = None
) -> DataFrame:
    """Return the occupied, in-range slots of ready rings with the ring columns, ``age`` and ``updatetime``.

    If given, ``selected_devices`` restricts the result to those devices and adds their columns.
    """
    ready_rings = tables.rings.filter("ready")
    return (
        filter_occupied_slots(
            tables.join_slots(
                ready_rings
                if selected_devices is None
                else ready_rings.join(selected_devices, "devid")
            )
        )
        .filter(is_slot_in_range())
        .withColumn("age", slot_age("rrid", "cursor_rrid"))
        .withColumn("updatetime", slot_time("cursor_time", "age"))
    )


def build_slot_grid(sizes: DataFrame) -> DataFrame:
    """Generate ``(devid, rrid)`` for every position ``1..numrows``, splitting large rings across tasks."""
    capacity = as_long("numrows")
    chunks = sizes.filter(capacity >= 1).select(
        "devid",
        "numrows",
        explode(sequence(lit(1), capacity, lit(GRID_CHUNK_SIZE))).alias("first"),
    )
    positions = sequence("first", least(col("first") + (GRID_CHUNK_SIZE - 1), capacity))
    # Set the partition count explicitly, or Spark would coalesce these small partitions before the explode.
    repartitioned = chunks.repartition(
        sizes.sparkSession.sparkContext.defaultParallelism, "devid", "first"
    )
    return repartitioned.select(
        "devid", explode(positions.cast("array<int>")).alias("rrid")
    )


def densify_rings(tables: StoreTables) -> DataFrame:
    """Return every slot of every ready device, with a null payload where no row is stored."""
    grid = build_slot_grid(tables.rings.filter("ready"))
    occupied = filter_occupied_slots(tables.slots).distinct()
    return grid.join(occupied, ["devid", "rrid"], "left").select(*SLOT_COLUMNS)


def swept(first_tick: str, last_tick: str) -> Column:
    """Return whether the cursor visits a slot between ``first_tick`` and ``last_tick``, inclusive."""
    distance = pmod(as_long("rrid") - 1 - col(first_tick), as_long("numrows"))
    return coalesce(
        is_slot_in_range() & (distance <= col(last_tick) - col(first_tick)), lit(False)
    )


def clear_gaps(tables: StoreTables, moves: DataFrame) -> DataFrame:
    """Clear the slots that a cursor visited between ``swept_from`` and ``tick``, and flag them as ``swept``."""
    tick_ranges = moves.select("devid", "numrows", "swept_from", "tick")
    flagged = tables.join_slots(tick_ranges, "left").select(
        *SLOT_COLUMNS, swept("swept_from", "tick").alias("swept")
    )
    return flagged.withColumn("datastring", when(~col("swept"), col("datastring")))


def upsert_slots(slots: DataFrame, writes: DataFrame) -> DataFrame:
    """Update each existing slot with the payload and ``write_id`` of its latest complete write."""
    latest_writes = (
        writes.dropna(subset=SLOT_COLUMNS)
        .groupBy("devid", "rrid")
        .agg(
            F.max("write_id").alias("write_id"),
            max_by("datastring", "write_id").alias("written"),
        )
    )
    return salted_join(
        slots, latest_writes, ["devid", "rrid"], "left", salt_by="datastring"
    ).select(
        "devid",
        "rrid",
        coalesce("written", "datastring").alias("datastring"),
        "write_id",
    )


def resize_slots(tables: StoreTables, sizes: DataFrame) -> DataFrame:
    """Return the occupied slots after resizing rings to ``sizes`` (``devid, numrows, interval_s``).

    The cursor is reset to slot 1 and each payload moves to the slot nearest its timestamp at the
    new interval. If several payloads map to the same slot, the newest is kept.
    """
    target_sizes = sizes.select(
        "devid",
        col("numrows").alias("new_numrows"),
        col("interval_s").alias("new_interval_s"),
    )
    new_age = half_up_div(col("age") * col("interval_s"), "new_interval_s")
    return (
        attach_device_context(tables, target_sizes)
        .filter(new_age < col("new_numrows"))
        .groupBy("devid", tick_to_slot(-new_age, "new_numrows").alias("rrid"))
        .agg(
            F.max(struct(-col("age"), "datastring"))["datastring"].alias("datastring"),
            F.max("new_numrows").alias("numrows"),
            F.max("new_interval_s").alias("interval_s"),
        )
    )


def find_ring_gaps(tables: StoreTables) -> DataFrame:
    """Find runs of consecutive empty slots in each ready ring without enumerating the empty slots."""
    ring_cols = ["devid", "numrows", "interval_s", "cursor_rrid", "cursor_time"]
    occupied = attach_device_context(tables)
    sentinels = tables.rings.filter("ready").select(
        *ring_cols, as_long("numrows").alias("age")
    )
    ages = occupied.select(*ring_cols, "age").unionByName(sentinels)
    blocks = tables.blocks.recut(ages, ["devid"], ["age"])
    with_prev_age = scan(
        blocks.gather(ages, "devid").distinct(),
        ["devid"],
        ["age"],
        blocks,
        newer=previous("age"),
    )
    oldest_age = col("age") - 1
    newest_age = coalesce(col("newer") + 1, lit(0))
    cursor_tick = as_long("cursor_rrid") - 1
    return with_prev_age.filter(oldest_age >= newest_age).select(
        "devid",
        tick_to_slot(cursor_tick - oldest_age).alias("first_rrid"),
        tick_to_slot(cursor_tick - newest_age).alias("last_rrid"),
        slot_time("cursor_time", oldest_age).alias("start_time"),
        slot_time("cursor_time", newest_age).alias("end_time"),
        (oldest_age - newest_age + 1).alias("n_slots"),
    )
