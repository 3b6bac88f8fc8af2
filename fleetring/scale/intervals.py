"""Range joins between time ranges and timestamped items that avoid a per-device cross join.

The items of each group are indexed, in time order, in a tree of summary rows. Each range starts at
the top level and is joined only to the children of nodes that it overlaps. When only statistics
are needed, traversal stops at nodes that the range fully covers. The cost scales with the output
size, regardless of how dense the items are or how much the ranges overlap.

Items span ``[item_from, item_to)`` and ranges ``[range_from, range_to)``, in microseconds.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    shiftright,
    timestamp_micros,
    when,
    xxhash64,
)

from fleetring.functions.times import to_micros
from fleetring.scale.blocks import Blocks
from fleetring.scale.joins import salted_join
from fleetring.scale.scans import last_seen, previous, running_aggregate, scan
from fleetring.scale.scratch import materialize
from fleetring.sources.tables import spread

FAN_OUT_BITS = 5


def add_range_bounds(df: DataFrame, start: Column, end: Column) -> DataFrame:
    return df.withColumns({"range_from": start, "range_to": end})


def add_instant_bounds(df: DataFrame, ts_col: str) -> DataFrame:
    return df.withColumns(
        {"item_from": to_micros(ts_col), "item_to": to_micros(ts_col) + 1}
    )


def overlap_join(
    ranges: DataFrame,
    items: DataFrame,
    on: Sequence[str],
    group_keys: Sequence[str],
    blocks: Blocks,
) -> DataFrame:
    """Join each range to every item that overlaps it and matches on the join keys ``on``.

    ``group_keys`` extends ``on`` so that no two items in a group have the same start time.
    """
    with_start = items.withColumn("_start", timestamp_micros("item_from"))
    leaves = scan(
        with_start, group_keys, ["_start"], blocks, _rank=running_aggregate(F.sum, 1)
    ).drop("_start")
    return _traverse_interval_tree(
        ranges, _build_interval_tree(leaves, group_keys, []), on, group_keys
    ).drop("_rank", "_parent")


def compute_range_statistics(
    ranges: DataFrame,
    points: DataFrame,
    on: Sequence[str],
    group_keys: Sequence[str],
    blocks: Blocks,
    within_bucket: Column | None = None,
    together: Sequence[str] = (),
) -> DataFrame:
    """Compute partial aggregates for each range that together cover each of its points exactly once.

    ``within_bucket`` is an extra condition on a partial aggregate's time span, for callers that
    split ranges into buckets. The ``together`` columns identify runs of consecutive points that no
    range or bucket boundary splits; each run is pre-aggregated into a single leaf. Merge the
    partial aggregates with ``merge_range_statistics``.
    """
    items = add_instant_bounds(points, "ts")
    agg_funcs = {"sum_value": F.sum, "min_value": F.min, "max_value": F.max}
    if together:
        items = items.groupBy(*group_keys, *together).agg(
            F.min("ts").alias("ts"),
            F.min("item_from").alias("item_from"),
            F.max("item_to").alias("item_to"),
            max_by("value", "ts").alias("value"),
            *(agg_func("value").alias(name) for name, agg_func in agg_funcs.items()),
            count("*").alias("n_points"),
        )
    else:
        items = items.withColumns(
            dict.fromkeys(agg_funcs, col("value")) | {"n_points": lit(1).cast("long")}
        )
    leaves = scan(
        items,
        group_keys,
        ["ts"],
        blocks,
        _rank=running_aggregate(F.sum, 1),
        value_before=previous("value"),
    )
    aggregates = [F.sum("sum_value").alias("sum_value"), *merge_range_statistics()]
    levels = _build_interval_tree(
        leaves.drop("ts", "value", *together), group_keys, aggregates
    )
    is_covered = expr("item_from >= range_from AND item_to <= range_to")
    stop_condition = is_covered if within_bucket is None else is_covered & within_bucket
    return _traverse_interval_tree(
        ranges,
        [level.drop("mean_value") for level in levels],
        on,
        group_keys,
        stop_condition,
    )


def merge_range_statistics() -> list[Column]:
    """Return the expressions that merge partial aggregates.

    ``value_before`` is the value of the point preceding all the merged points.
    """
    return [
        F.sum("n_points").alias("n_points"),
        (F.sum("sum_value") / F.sum("n_points")).alias("mean_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        min_by("value_before", "item_from").alias("value_before"),
    ]


def group_overlapping_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_micros: Column,
    blocks: Blocks,
) -> DataFrame:
    """Add ``chain``, the earliest start among intervals that overlap directly or transitively.

    An interval overlaps every later one that starts at or before its ``end_micros``.
    """
    with_max_end = scan(
        df,
        keys,
        [start_col],
        blocks,
        _reached=running_aggregate(F.max, end_micros, strictly=True),
    )
    chain_start = when(to_micros(start_col) <= col("_reached"), None).otherwise(
        col(start_col)
    )
    # Among intervals with the same start, the one that starts the chain must sort first.
    with_chain_start = with_max_end.withColumn("_opens", chain_start)
    chained = scan(
        with_chain_start, keys, [start_col, "_opens"], blocks, chain=last_seen("_opens")
    )
    return chained.drop("_reached", "_opens")


def _build_interval_tree(
    leaves: DataFrame, group_keys: Sequence[str], aggregates: Sequence[Column]
) -> list[DataFrame]:
    """Build the tree from leaves with a 1-based ``_rank`` and return its levels from the top down."""
    parent_rank = shiftright("_rank", FAN_OUT_BITS)
    bounds = [F.min("item_from").alias("item_from"), F.max("item_to").alias("item_to")]
    levels = [materialize(leaves.withColumn("_rank", col("_rank") - 1))]
    max_rank = levels[0].agg(F.max("_rank")).first()[0] or 0
    while max_rank >> (FAN_OUT_BITS * len(levels)):
        nodes = (
            levels[0]
            .groupBy(*group_keys, parent_rank.alias("_rank"))
            .agg(*bounds, *aggregates)
        )
        levels.insert(0, materialize(nodes))
    return [level.withColumn("_parent", parent_rank) for level in levels]


def _traverse_interval_tree(
    ranges: DataFrame,
    levels: list[DataFrame],
    on: Sequence[str],
    group_keys: Sequence[str],
    stop_condition: Column | None = None,
) -> DataFrame:
    """Join ranges to each level in turn, down to the leaves or the first node that satisfies ``stop_condition``."""
    blocks = Blocks.measure(ranges, on)
    passthrough_columns = [
        *ranges.columns,
        *(name for name in group_keys if name not in on),
    ]

    def join_overlapping_nodes(
        frontier: DataFrame, nodes: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        frontier = blocks.share(frontier).withColumn("_seed", xxhash64(*ranges.columns))
        pairs = salted_join(
            frontier, nodes, keys, salt_by="_seed", blocks=blocks.recut(frontier, keys)
        )
        return pairs.drop("_seed").filter(
            "item_from < range_to AND item_to > range_from"
        )

    # Repartition even a small set of ranges, since each can fan out to a large number of items.
    results, pairs = [], join_overlapping_nodes(
        spread(ranges, min_bytes=0), levels[0], on
    )
    for nodes in levels[1:]:
        if stop_condition is not None:
            results.append(pairs.filter(stop_condition))
            pairs = pairs.filter(~stop_condition)
        frontier = pairs.select(*passthrough_columns, col("_rank").alias("_parent"))
        pairs = join_overlapping_nodes(frontier, nodes, [*group_keys, "_parent"])
    return reduce(DataFrame.unionByName, [*results, pairs])
