"""Backfill a feed in daily batches, so that a failure loses at most one day's work."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit

from fleetring.functions.times import utc_day
from fleetring.jobs.ingest import with_optional_feed_columns, stage_load
from fleetring.jobs.repeats import fingerprint
from fleetring.operators.rings import attach_device_context
from fleetring.scale.scratch import create_scratch_folder, scratch_scope
from fleetring.scale.shuffles import write_partitioned
from fleetring.sources.catalog import Transaction
from fleetring.sources.store import RingStore, StoreState

DAY_RECEIPT_SCHEMA = "load_date date, devid bigint, n_readings bigint, rrid int, updatetime timestamp, n_occupied bigint"


class DailyBatch(NamedTuple):
    """One UTC day of a feed: its date, the fingerprint used as its idempotency key, and its rows."""

    date: date
    load_id: str
    feed: DataFrame


def split_backlog_by_day(feed: DataFrame) -> list[DailyBatch]:
    """Partition a feed by day in a single scratch write and return the non-empty batches in date order."""
    path = f"{create_scratch_folder(feed.sparkSession)}/days"
    dated_df = with_optional_feed_columns(feed).withColumn("day", utc_day("arrival_ts"))
    write_partitioned(dated_df, "day", "seq", path)
    partitioned_df = feed.sparkSession.read.schema(dated_df.schema).parquet(path)
    day_fingerprints = sorted(
        partitioned_df.groupBy("day").agg(fingerprint(partitioned_df)).collect()
    )
    return [
        DailyBatch(day, load_id, partitioned_df.filter(col("day") == day))
        for day, load_id in day_fingerprints
    ]


def stage_day(store: RingStore, batch: DailyBatch) -> Transaction | None:
    """Write one day's readings and return the uncommitted transaction, or None if the day is already loaded."""
    txn = store.begin()
    if not txn.claim(f"feed:{batch.load_id}"):
        return None
    with scratch_scope():
        stage_load(txn, batch.feed)
        return txn.write()


def load_backlog(store: RingStore, batches: list[DailyBatch]) -> DataFrame:
    """Load daily batches sequentially, skipping those already loaded, and return the receipts for all days.

    Safe to retry after a failure: uncommitted writes are never visible to readers.
    """
    for batch in batches:
        if txn := stage_day(store, batch):
            with scratch_scope():
                txn.append("day_receipts", _build_day_receipt(txn, batch)).commit()
    return store.read("day_receipts", DAY_RECEIPT_SCHEMA)


def _build_day_receipt(txn: Transaction, batch: DailyBatch) -> DataFrame:
    """Return each reporting device's cursor and ring occupancy as they will be after the commit."""
    staged_state = StoreState(txn.preview())
    receipts_df = staged_state.read("receipts").filter(col("version") == txn.version)
    slots_df = attach_device_context(staged_state.tables, receipts_df.select("devid"))
    occupancy_df = slots_df.groupBy("devid").agg(
        count_distinct("rrid").alias("n_occupied")
    )
    return receipts_df.join(occupancy_df, "devid").select(
        lit(batch.date).alias("load_date"),
        "devid",
        "n_readings",
        "rrid",
        "updatetime",
        "n_occupied",
    )
