"""Detect redelivered batches and rows so that jobs stay idempotent."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, format_string, lit, xxhash64

from fleetring.scale.blocks import Blocks, extent_aggregates, deduplicate_by_key
from fleetring.scale.joins import find_missing_rows
from fleetring.scale.scratch import materialize
from fleetring.sources.catalog import Transaction

IdRange = tuple[int | None, int | None]


def origin(deliveries: DataFrame, *content_columns: str) -> Column:
    """Hash a delivery's content columns together with its ``file`` column, if present.

    Row ids assigned to file input restart in every directory, so they aren't unique on their own.
    """
    return xxhash64(
        *(name for name in ("file", *content_columns) if name in deliveries.columns)
    )


def _sum_row_hashes(feed: DataFrame) -> Column:
    key_columns = (
        name
        for name in ("seq", "arrival_ts", "devname", "origin")
        if name in feed.columns
    )
    return F.sum(xxhash64(*key_columns).cast("decimal(20,0)"))


def _format_fingerprint(n_rows: Column, hash_sum: Column) -> Column:
    return format_string(
        "%d rows, hash %s", coalesce(n_rows, lit(0)), hash_sum.cast("string")
    )


def fingerprint(feed: DataFrame) -> Column:
    """Return an aggregate expression that identifies a feed regardless of row order."""
    return _format_fingerprint(count("*"), _sum_row_hashes(feed))


@dataclass(frozen=True)
class FeedSummary:
    """Feed statistics needed before a load, computed in a single pass without reading payloads."""

    fingerprint: str
    seqs: IdRange
    names: DataFrame
    blocks: Blocks

    @classmethod
    def of(cls, feed: DataFrame, order_by: Sequence[str] = ()) -> FeedSummary:
        seq_aggs = F.min("seq").alias("lowest"), F.max("seq").alias("highest")
        device_stats = materialize(
            feed.groupBy("devname").agg(
                *extent_aggregates(order_by),
                *seq_aggs,
                _sum_row_hashes(feed).alias("hashes"),
            )
        )
        n_rows = F.sum("n_rows")
        feed_fingerprint, total_rows, max_device_rows, *seq_range = device_stats.agg(
            _format_fingerprint(n_rows, F.sum("hashes")),
            n_rows,
            F.max("n_rows"),
            F.min("lowest"),
            F.max("highest"),
        ).first()
        blocks = Blocks.of_sizes(
            feed,
            ["devname"],
            order_by,
            total_rows or 0,
            max_device_rows or 0,
            device_stats,
        )
        return cls(
            feed_fingerprint, tuple(seq_range), device_stats.select("devname"), blocks
        )


def find_id_overlap(
    txn: Transaction, id_range: IdRange, id_column: str, name: str
) -> Column | None:
    """Return a filter on the batch's id range if it may overlap earlier batches, otherwise None.

    Also advances the high-water mark tracked under ``name``.
    """
    min_id, max_id = id_range
    mark_key = f"highest {id_column} in {name}"
    previous_max_id = txn.base.marks.get(mark_key)
    if max_id is not None:
        txn.marks[mark_key] = max(max_id, txn.marks.get(mark_key, max_id))
    overlaps = None not in (min_id, previous_max_id) and min_id <= previous_max_id
    return col(id_column).between(min_id, max_id) if overlaps else None


def drop_previously_seen(
    txn: Transaction, batch: DataFrame, id_column: str = "seq"
) -> DataFrame:
    """Drop rows whose id appeared in any earlier batch, and record the new ids.

    A streaming watermark would expire old ids, so they are stored in a narrow table instead. That
    table is read only when the batch has ids at or below the high-water mark.
    """
    id_range = batch.agg(F.min(id_column), F.max(id_column)).first()
    table_name = f"delivered_{id_column}s"
    if (
        overlap_filter := find_id_overlap(txn, id_range, id_column, table_name)
    ) is not None:
        seen_ids = txn.base.read(table_name).filter(overlap_filter)
        batch = find_missing_rows(
            seen_ids, deduplicate_by_key(batch, [id_column]), [id_column]
        )
    txn.append(table_name, batch.select(id_column).distinct())
    return batch
