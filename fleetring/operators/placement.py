"""Assign accepted readings to ring buffer slots, apply retention and identify evicted payloads.

Advancing a cursor looks sequential, but each step depends only on two consecutive arrival times.
A reading's position is therefore a cumulative sum, and a ring's contents can be derived from those
positions alone.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
)

from fleetring.functions.integers import as_long
from fleetring.functions.slots import elapsed_slots, slot_time, tick_to_slot
from fleetring.operators.admission import validate_feed, with_payloads
from fleetring.operators.rings import StoreTables, attach_device_context, swept
from fleetring.scale.blocks import Blocks
from fleetring.scale.joins import as_of, repartition_join
from fleetring.scale.scans import (
    next_non_null,
    group_aggregate,
    running_aggregate,
    scan,
)
from fleetring.scale.scratch import materialize


def write_order_columns(readings: DataFrame) -> list[str]:
    """Return the sort columns for a device's readings. ``version`` identifies the load that wrote a row."""
    return [
        name
        for name in ("arrival_ts", "version", "seq", "record_no")
        if name in readings.columns
    ]


def assign_feed_slots(feed: DataFrame, rings: DataFrame) -> DataFrame:
    """Deduplicate and validate feed rows, and assign slots to the accepted ones. Payloads are dropped."""
    order_cols = write_order_columns(feed)
    parts = Blocks.measure(feed, ["devname"], order_cols[:2]).separate(
        feed, ["devname"]
    )
    assigned_dfs = (
        assign_slots(validate_feed(df, rings, part_blocks), order_cols, part_blocks)
        for df, part_blocks in parts
    )
    return reduce(DataFrame.unionByName, assigned_dfs)


def assign_slots_with_payloads(
    feed: DataFrame,
    rings: DataFrame,
    order_cols: Sequence[str],
    blocks: Blocks,
    payload_filter: Column,
) -> DataFrame:
    """Like ``assign_feed_slots``, but order by ``order_cols`` and keep selected payloads.

    ``datastring`` is populated for rows that match ``payload_filter`` after slot assignment.
    Non-skewed devices need a single shuffle, which includes their payloads. Skewed devices need
    several, so their payloads are staged in a scratch table and joined back afterwards.
    """

    def assign_part(df: DataFrame, part_blocks: Blocks) -> DataFrame:
        if not part_blocks.crowded:
            assigned = assign_slots(
                validate_feed(df, rings, part_blocks, keep_payloads=True),
                order_cols,
                part_blocks,
            )
            return assigned.withColumn(
                "datastring", when(payload_filter, col("datastring"))
            )
        df = part_blocks.share(df)
        assigned = part_blocks.share(
            assign_slots(validate_feed(df, rings, part_blocks), order_cols, part_blocks)
        )
        enriched = with_payloads(assigned.filter(payload_filter), df)
        return enriched.unionByName(
            assigned.filter(~payload_filter.eqNullSafe(True)), allowMissingColumns=True
        )

    return reduce(
        DataFrame.unionByName, starmap(assign_part, blocks.separate(feed, ["devname"]))
    )


def assign_slots(
    validated: DataFrame, order_cols: Sequence[str], blocks: Blocks
) -> DataFrame:
    """Add ``step``, ``tick``, the slot ``rrid`` and ``retained`` (whether the reading remains in the ring).

    Rejected rows get nulls and do not advance the cursor. The same applies to out-of-order rows,
    flagged as ``overtaken``, which sort after an accepted row with a later arrival time.
    """
    window_args = (["devname"], order_cols, blocks)
    accepted_ts = when(isnull("reason"), col("arrival_ts"))
    high_watermark = greatest("_latest", "cursor_time")
    with_steps = (
        scan(
            validated,
            *window_args,
            _latest=running_aggregate(F.max, accepted_ts, strictly=True),
        )
        .withColumn("overtaken", accepted_ts < high_watermark)
        .withColumn(
            "step",
            when(
                accepted_ts >= high_watermark,
                elapsed_slots(high_watermark, "arrival_ts", "interval_s"),
            ),
        )
    )
    step_aggs = {
        "_moved": running_aggregate(F.sum, "step"),
        "_total": group_aggregate(F.sum, "step"),
        "_next": next_non_null("step"),
    }
    tick = col("cursor_tick") + col("_moved")
    is_retained = expr("_next IS DISTINCT FROM 0 AND _total - _moved < numrows")
    position_cols = {"tick": tick, "rrid": tick_to_slot(tick), "retained": is_retained}
    return (
        scan(with_steps, *window_args, **step_aggs)
        .withColumns(
            {
                name: when(isnotnull("step"), value)
                for name, value in position_cols.items()
            }
        )
        .drop("_latest", *step_aggs)
    )


def compute_cursor_moves(assigned: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each reporting device's final cursor position, slots advanced and any ``extra_aggs``.

    ``swept_from`` is the first tick whose slot changed. It equals the cursor's starting tick only
    if that slot was overwritten.
    """
    return assigned.groupBy("devid", "rrcid", "numrows", "interval_s").agg(
        max_by("rrid", "tick").alias("rrid"),
        F.max("arrival_ts").alias("updatetime"),
        F.max("tick").alias("tick"),
        F.min(least("tick", col("cursor_tick") + 1)).alias("swept_from"),
        count("*").alias("n_readings"),
        F.sum("step").alias("slots_advanced"),
        *extra_aggs,
    )


def commit_cursors(cursors: DataFrame, moves: DataFrame) -> DataFrame:
    """Apply ``compute_cursor_moves`` output to the cursor table, adding ``n_readings`` and ``slots_advanced``."""
    merged = cursors.join(
        moves.select("rrcid", struct("*").alias("move")), "rrcid", "left"
    )
    updated_cols = {
        name: coalesce(f"move.{name}", name) for name in ("rrid", "updatetime", "tick")
    }
    updated_cols["swept_from"] = coalesce("swept_from", "move.swept_from")
    return merged.select(
        *(updated_cols.get(name, col(name)).alias(name) for name in cursors.columns),
        *(
            coalesce(f"move.{name}", lit(0)).alias(name)
            for name in ("n_readings", "slots_advanced")
        ),
    )


def get_latest_per_slot(assigned: DataFrame) -> DataFrame:
    """Return the latest reading in write order for each device and tick."""
    value_struct = struct(
        *(name for name in assigned.columns if name not in ("devid", "tick"))
    )
    latest = max_by(value_struct, struct(*write_order_columns(assigned)))
    return (
        assigned.groupBy("devid", "tick")
        .agg(latest.alias("last"))
        .select("devid", "tick", "last.*")
    )


def apply_retention(
    assigned: DataFrame, moves: DataFrame, blocks: Blocks | None = None
) -> DataFrame:
    """Return the readings retained in the rings, with the ``updatetime`` reported in the history.

    Readings are expired only by later readings from the same device, so an inactive device keeps
    its history.
    """
    heads = moves.select(
        "devid", struct("tick", "updatetime", "numrows", "interval_s").alias("head")
    )
    age = col("head.tick") - col("tick")
    history_cols = {
        "rrid": tick_to_slot("tick", "head.numrows"),
        "updatetime": slot_time("head.updatetime", age, "head.interval_s"),
    }

    def filter_retained(df: DataFrame, part_blocks: Blocks) -> DataFrame:
        joined = repartition_join(df, heads, "devid", salt_by="seq", blocks=part_blocks)
        return get_latest_per_slot(
            joined.filter(age < col("head.numrows"))
            .withColumns(history_cols)
            .drop("head")
        )

    parts = (blocks or Blocks.measure(assigned, ["devid"])).separate(
        assigned, ["devid"]
    )
    return reduce(DataFrame.unionByName, starmap(filter_retained, parts))


def find_evicted_slots(tables: StoreTables, assigned: DataFrame) -> DataFrame:
    """Return the stored payloads that these readings overwrite or clear, each with the first reading to evict it."""
    tick_ranges = compute_cursor_moves(assigned).selectExpr(
        "devid", "swept_from AS first_tick", "tick AS last_tick"
    )
    eviction_tick = col("first_tick") + pmod(
        as_long("rrid") - 1 - col("first_tick"), "numrows"
    )
    evicted = materialize(
        attach_device_context(tables, tick_ranges)
        .filter(swept("first_tick", "last_tick"))
        .select(
            "devid", "rrid", "datastring", "updatetime", eviction_tick.alias("tick")
        )
        .distinct()
    )
    first_writes = assigned.groupBy("devid", "tick", "rrid").agg(
        min_by("seq", struct(*write_order_columns(assigned))).alias("seq")
    )
    cause = when(col("after.rrid") == col("rrid"), "overwritten").otherwise("cleared")
    return as_of(evicted, first_writes, ["devid"], "tick").select(
        "devid",
        "rrid",
        "datastring",
        "updatetime",
        col("after.seq").alias("evicted_by"),
        cause.alias("cause"),
    )
