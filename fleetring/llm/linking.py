"""Find which members of a group are connected under a pairwise predicate, without enumerating all pairs.

Each task processes a bounded block of a group, compares only members that aren't connected yet, and
emits one edge per member. Larger groups are split into blocks that share a few pivot nodes. Members
connected to the group's best pivot are already in one component, so only the remaining members need
cross-block comparisons. A large cluster of near-duplicates therefore takes linear time, and no edge
that affects the components is missed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fleetring.llm import batches
from fleetring.llm.frames import broadcast_if_small, get_shuffle_partitions, stored

N_PIVOTS = 16
TILE_COMPONENTS_SCHEMA = (
    "group long, cut boolean, node long, label long, root long, pivots array<long>"
)

# Takes a batch's payloads and returns a function that compares one member against several, all by row index.
PairPredicate = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]


def find_spanning_edges(
    members: DataFrame, payloads: DataFrame, predicate: PairPredicate, block_bytes: int
) -> DataFrame:
    """Return edges with the same connected components as all within-group pairs that satisfy ``predicate``.

    ``members`` has the columns ``group``, ``node`` and ``weight`` (the payload size in bytes).
    ``payloads`` is a materialized DataFrame with ``node`` and a binary ``payload``.
    """
    group_sizes = members.groupBy("group").agg(
        count("*").alias("n_members"),
        ceil(F.sum("weight") / block_bytes).alias("n_blocks"),
    )
    group_sizes = stored(group_sizes.filter(col("n_members") > 1))
    node_hash = xxhash64("group", "node")
    is_split = col("n_blocks") > 1
    is_pivot = is_split & (pmod(xxhash64(node_hash), "n_members") < N_PIVOTS)
    blocks = when(is_pivot, sequence(lit(0), col("n_blocks") - 1)).otherwise(
        array(pmod(node_hash, "n_blocks"))
    )
    tiled_df = members.join(broadcast_if_small(group_sizes, 48), "group").join(
        payloads, "node"
    )
    tiled_df = tiled_df.withColumn("block", explode(blocks)).withColumns(
        {
            "tile": xxhash64("group", "block"),
            "label": col("node"),
            "cut": is_split,
            "pivot": is_pivot,
        }
    )
    components_df = stored(_label_tile_components(tiled_df, predicate, block_bytes))
    edges = components_df.select("label", "root")
    if group_sizes.filter(is_split).isEmpty():
        return edges
    cross_block_df = _build_cross_block_tiles(
        components_df.filter("cut"), payloads, block_bytes
    )
    return edges.union(
        _label_tile_components(cross_block_df, predicate, block_bytes).select(
            "label", "root"
        )
    )


def _build_cross_block_tiles(
    components_df: DataFrame, payloads: DataFrame, block_bytes: int
) -> DataFrame:
    """Pair each block of unattached members (those not connected to the best pivot) with every block in its group."""
    pivot_counts = (
        components_df.select("group", explode("pivots").alias("core"))
        .groupBy("group", "core")
        .count()
    )
    best_pivots = stored(
        pivot_counts.groupBy("group").agg(
            F.max(struct("count", "core"))["core"].alias("core")
        )
    )
    nodes = components_df.join(
        broadcast_if_small(best_pivots, 32), "group", "left"
    ).groupBy("group", "node", "core")
    is_attached = coalesce(bool_or(array_contains("pivots", col("core"))), lit(False))
    label = when(is_attached, col("core")).otherwise(F.min("root"))
    nodes = stored(
        nodes.agg((~is_attached).alias("loose"), label.alias("label")).join(
            payloads, "node"
        )
    )

    is_unattached = col("loose")
    payload_bytes = octet_length("payload")
    block_counts = nodes.groupBy("group").agg(
        ceil(
            F.sum(when(is_unattached, payload_bytes).otherwise(0)) / block_bytes
        ).alias("n_loose"),
        ceil(
            F.sum(when(is_unattached, 0).otherwise(payload_bytes)) / block_bytes
        ).alias("n_attached"),
    )
    node_hash = xxhash64("node", "group")
    n_unattached = col("n_loose")
    block = when(is_unattached, pmod(node_hash, n_unattached)).otherwise(
        n_unattached + pmod(node_hash, "n_attached")
    )
    n_paired_blocks = n_unattached + when(is_unattached, col("n_attached")).otherwise(0)
    tiled_df = nodes.join(block_counts.filter(n_unattached > 0), "group")
    tiled_df = tiled_df.withColumn(
        "partner", explode(sequence(lit(0), n_paired_blocks - 1))
    )
    tile_id = xxhash64("group", least(block, "partner"), greatest(block, "partner"))
    return tiled_df.withColumns(
        {"tile": tile_id, "cut": lit(False), "pivot": lit(False)}
    )


def _label_tile_components(
    tiled_df: DataFrame, predicate: PairPredicate, block_bytes: int
) -> DataFrame:
    """Assign each member the minimum label and the pivots of its connected component within the tile."""

    def label_batches(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_group(
            batch_iter, "tile", "payload", block_bytes
        ):
            match_fn = predicate(batch["payload"])
            nodes = batch["node"].to_numpy()
            labels = batch["label"].to_numpy()
            is_pivot, is_split = (
                batch[name].to_numpy(zero_copy_only=False) for name in ("pivot", "cut")
            )
            roots, pivots = labels.copy(), [None] * len(batch)
            tile_starts = batches.find_run_starts(batch["tile"].to_numpy()).tolist()
            for start, end in zip(tile_starts, [*tile_starts[1:], len(batch)]):
                _merge_labels(roots, start, end, match_fn)
                if is_split[start]:
                    pivots_by_root = {}
                    for i in start + np.flatnonzero(is_pivot[start:end]):
                        pivots_by_root.setdefault(roots[i], []).append(nodes[i])
                    pivots[start:end] = map(pivots_by_root.get, roots[start:end])
            result = batch.select(["group", "cut", "node", "label"]).append_column(
                "root", pa.array(roots)
            )
            result = result.append_column(
                "pivots", pa.array(pivots, pa.list_(pa.int64()))
            )
            yield result.filter(is_split | (roots != labels))

    tiles = tiled_df.select("tile", "group", "cut", "node", "label", "pivot", "payload")
    tiles = tiles.repartition(
        get_shuffle_partitions(tiled_df.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return tiles.mapInArrow(label_batches, TILE_COMPONENTS_SCHEMA)


def _merge_labels(
    labels: np.ndarray,
    start: int,
    end: int,
    match_fn: Callable[[int, np.ndarray], np.ndarray],
) -> None:
    tile_labels = labels[start:end]
    for i in range(start, end - 1):
        candidates = i + 1 + np.flatnonzero(labels[i + 1 : end] != labels[i])
        if len(candidates) and len(matches := candidates[match_fn(i, candidates)]):
            labels_to_merge = np.append(labels[matches], labels[i])
            tile_labels[np.isin(tile_labels, labels_to_merge, kind="sort")] = (
                labels_to_merge.min()
            )
