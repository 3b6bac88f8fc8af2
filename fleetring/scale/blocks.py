"""Detect skewed keys, which have too many rows for one task, and split them into ordered blocks.

Unconfigured collectors all send under one name, so one "device" can hold a third of a table, and
its rate grows with the fleet. No fixed time bucket bounds that, so split points are computed from
the data: a skewed key is split into equal-width slices between its minimum and maximum order
value, and any slice that is still oversized (a burst) is split recursively.

Split points affect only partitioning, never results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnull,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
)

from fleetring.scale.scratch import materialize
from fleetring.scale.shuffles import repartition_by_keys
from fleetring.sources.tables import SMALL_INPUT_BYTES, estimate_input_bytes, spread

BLOCK_ROWS_SETTING = "spark.fleetring.blockRows"
MIN_BLOCK_ROWS = 20_000
MAX_BLOCK_ROWS = 500_000
MIN_SLICES = 64
SLICE_FILL_FACTOR = 0.25
# Each split is five fixed-width numbers, so this limit caps the broadcast at about 50 MB.
MAX_BROADCAST_SPLITS = 1_000_000
MAX_SALTS = 65_536
LAST_SLICE = 2**63 - 1


def compute_max_block_rows(n_rows: int, n_cores: int) -> int:
    """Return the maximum rows of one key per task: the rows per core, capped to fit in memory.

    For very large tables the limit grows as the square root of the row count, so that the number
    of blocks per key stays as manageable as the size of each block.
    """
    return max(
        MIN_BLOCK_ROWS, min(n_rows // n_cores, MAX_BLOCK_ROWS), math.isqrt(n_rows)
    )


@dataclass(frozen=True)
class Blocks:
    """Describes how each key's rows are split into blocks. Measure once, on the cheapest table, and reuse.

    The splits apply to any table whose leading key and order columns mean the same as the measured
    ones. For example, a feed's splits by ``devname`` and ``arrival_ts`` also apply to its series,
    flags and events.
    """

    n_keys: int
    limit: int
    cuts: SplitPoints | None = None
    writes_scratch: bool = True
    only_crowded: bool = False
    n_rows: int = 0

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
    ) -> Blocks:
        """Detect skew by counting rows per key, reading only the named columns.

        ``order`` is a non-null timestamp or numeric column, optionally followed by a tie-breaker.
        """
        total = largest = 0
        if (
            df.sparkSession.conf.get(BLOCK_ROWS_SETTING, None)
            or estimate_input_bytes(df) > SMALL_INPUT_BYTES
        ):
            key_counts = df.groupBy(_node(keys, depth=0)).count()
            total, largest = (
                n or 0 for n in key_counts.agg(F.sum("count"), F.max("count")).first()
            )
        return cls.of_sizes(df, keys, order, total, largest)

    @classmethod
    def of_sizes(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        total: int,
        largest: int,
        key_extents: DataFrame | None = None,
    ) -> Blocks:
        """Build blocks from precomputed row counts.

        Passing ``key_extents`` (the keys with their ``extent_aggregates``) saves a pass over the data.
        """
        spark = df.sparkSession
        configured_limit = spark.conf.get(BLOCK_ROWS_SETTING, None)
        limit = int(
            configured_limit
            or compute_max_block_rows(total, spark.sparkContext.defaultParallelism)
        )
        split_points = (
            SplitPoints(df, keys, order, limit, key_extents)
            if largest > limit
            else None
        )
        return cls(len(keys), limit, split_points, n_rows=total)

    @property
    def crowded(self) -> bool:
        """Whether any key is skewed, i.e. has too many rows for one task."""
        return self.cuts is not None

    @property
    def columns(self) -> list[str]:
        """The columns added by ``assign``: one slice index per split level."""
        return _slice_columns(len(self.cuts.levels) if self.crowded else 0)

    def recut(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
    ) -> Blocks:
        """Recompute splits for another ordering of data with similar per-key counts. No-op without skew."""
        return Blocks.measure(df, keys, order) if self.crowded else self

    def lazy(self) -> Blocks:
        """Return a copy that skips materialization, for views or data that is cheap to read twice."""
        return replace(self, writes_scratch=False)

    def share(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame that skew handling will read more than once. No-op if lazy or without skew."""
        return materialize(df) if self.crowded and self.writes_scratch else df

    def gather(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition by key if no key is skewed, so that later per-key steps need no shuffle."""
        return df if self.crowded else repartition_by_keys(df, self.n_rows, *keys)

    def spread(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition a small scan across the cores, by key if that also avoids the shuffle in ``gather``."""
        return spread(df) if self.crowded else spread(df, key)

    def separate(
        self, df: DataFrame, keys: Sequence[str]
    ) -> list[tuple[DataFrame, Blocks]]:
        """Separate the rows of non-skewed keys, which need no splits, from those of any skewed keys."""
        if self.only_crowded or not self.crowded:
            return [(df, self)]
        n_skewed_rows = self.cuts.of_whole_keys.n_rows
        return [
            (
                self._matching(df, keys, "left_anti"),
                replace(self, cuts=None, n_rows=self.n_rows - n_skewed_rows),
            ),
            (
                self.crowded_rows(df, keys),
                replace(self, only_crowded=True, n_rows=n_skewed_rows),
            ),
        ]

    def crowded_rows(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df if self.only_crowded else self._matching(df, keys, "left_semi")

    def bring(self, lookup_df: DataFrame, key: str) -> DataFrame:
        """Prepare a table with few rows per key for joining to a subset from ``separate``.

        The join does not reshuffle a subset that has been through ``gather``. There are few skewed
        keys, so their lookup rows are broadcast.
        """
        return (
            broadcast(self._matching(lookup_df, [key], "left_semi"))
            if self.only_crowded
            else self.gather(lookup_df, key)
        )

    def assign(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        """Add the block ``columns``. Within a key, sorting by them is consistent with ``order``."""
        return (
            self.cuts.apply(self.cuts.levels, df, keys[: self.n_keys], order)
            if self.crowded
            else df
        )

    def with_salt_count(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``_salts``, the number of salt buckets to distribute each key's rows across."""
        salt_count = least(coalesce("_n_slices", lit(1)), lit(MAX_SALTS))
        return self._matching(df, keys, "left").select(
            *df.columns, salt_count.alias("_salts")
        )

    def _matching(self, df: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        with_node_id = df.withColumn("_node", _node(keys[: self.n_keys], depth=0))
        return with_node_id.join(self.cuts.of_whole_keys.table, "_node", how).drop(
            "_node"
        )


class SplitLevel(NamedTuple):
    """One split per oversized block, with the number of divisible blocks and the row count of all oversized blocks."""

    table: DataFrame
    n_divisible: int
    n_rows: int


@dataclass(frozen=True)
class SplitPoints:
    """Split points for a table's skewed keys. Each level is computed lazily and takes one pass over the data."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    limit: int
    key_extents: DataFrame | None = None

    @cached_property
    def of_whole_keys(self) -> SplitLevel:
        return self._next_level([])

    @cached_property
    def levels(self) -> list[SplitLevel]:
        levels, level = [], self.of_whole_keys
        while level.n_divisible:
            levels.append(level)
            level = self._next_level(levels)
        return levels or [level]

    def apply(
        self,
        levels: list[SplitLevel],
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
    ) -> DataFrame:
        for depth, name in enumerate(_slice_columns(len(levels))):
            with_splits = df.withColumn("_node", _node(keys, depth)).join(
                levels[depth].table, "_node", "left"
            )
            df = with_splits.select(*df.columns, self._slice(order).alias(name))
        return df

    def _next_level(self, levels: list[SplitLevel]) -> SplitLevel:
        """Split oversized blocks on the order column, or on the tie-breaker if all of a block's rows are tied."""
        node_id = _node(self.keys, len(levels)).alias("_node")
        if levels or self.key_extents is None:
            extents = (
                self.apply(levels, self.rows, self.keys, self.order)
                .groupBy(node_id)
                .agg(*extent_aggregates(self.order))
            )
        else:
            extents = self.key_extents.select("*", node_id)
        is_tied = col("_least") == col("_greatest")
        low, high = (
            when(is_tied, col(f"{bound}_tie").cast("double")).otherwise(
                col(bound).cast("double")
            )
            for bound in ("_least", "_greatest")
        )
        n_slices = greatest(
            ceil(col("n_rows") / (self.limit * SLICE_FILL_FACTOR)), lit(MIN_SLICES)
        )
        splits = materialize(
            extents.filter(col("n_rows") > self.limit).select(
                "_node",
                "n_rows",
                n_slices.alias("_n_slices"),
                when(is_tied, col("_least")).alias("_tied_at"),
                low.alias("_low"),
                when(high > low, (high - low) / n_slices).alias("_width"),
            )
        )
        n_splits, n_divisible, n_rows = splits.agg(
            count("*"), count("_width"), F.sum("n_rows")
        ).first()
        splits = splits.drop("n_rows")
        return SplitLevel(
            broadcast(splits) if n_splits <= MAX_BROADCAST_SPLITS else splits,
            n_divisible,
            n_rows or 0,
        )

    def _slice(self, order: Sequence[str]) -> Column:
        def to_slice_index(value: Column) -> Column:
            return floor(try_divide(value.cast("double") - col("_low"), "_width"))

        (position, tie_breaker), tied_at = _split_dimensions(
            order[: len(self.order)]
        ), col("_tied_at")
        slice_index = (
            when(isnull("_width"), 0)
            .when(tied_at.isNull(), to_slice_index(position))
            .when(position < tied_at, -LAST_SLICE)
            .when(position == tied_at, to_slice_index(tie_breaker))
        )
        return coalesce(slice_index, lit(LAST_SLICE))


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], blocks: Blocks | None = None
) -> DataFrame:
    """Run ``dropDuplicates`` with partitions sized by row count. Skewed keys are still reduced before the shuffle."""
    subsets = (blocks or Blocks.measure(df, keys)).separate(df, keys)
    return reduce(
        DataFrame.unionByName,
        (
            subset_blocks.gather(subset, *keys).dropDuplicates(list(keys))
            for subset, subset_blocks in subsets
        ),
    )


def extent_aggregates(order: Sequence[str]) -> list[Column]:
    """Return the aggregates needed to split a group: ``n_rows`` and the min and max of its order columns."""
    position, tie_breaker = _split_dimensions(order)
    return [
        count("*").alias("n_rows"),
        F.min(position).alias("_least"),
        F.max(position).alias("_greatest"),
        F.min(tie_breaker).alias("_least_tie"),
        F.max(tie_breaker).alias("_greatest_tie"),
    ]


def _split_dimensions(order: Sequence[str]) -> list[Column]:
    return [*map(col, order), lit(0), lit(0)][:2]


def _slice_columns(depth: int) -> list[str]:
    return [f"_slice{level}" for level in range(depth)]


def _node(keys: Sequence[str], depth: int) -> Column:
    """Return a fixed-width hash that identifies a block. Colliding keys simply share their split points."""
    return xxhash64(lit(0), *keys, *_slice_columns(depth))
