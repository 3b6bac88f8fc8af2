"""Ingest feeds into the ring buffers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, nullif, when

from fleetring.jobs.repeats import FeedSummary, IdRange, find_id_overlap, origin
from fleetring.operators import admission, framing, placement
from fleetring.operators.rings import StoreTables
from fleetring.scale.joins import find_missing_rows
from fleetring.scale.scratch import materialize, scratch_scope
from fleetring.sources import text
from fleetring.sources.catalog import Catalog, Transaction
from fleetring.sources.store import (
    CURSOR_KEY,
    RingStore,
    StoreState,
    append_readings,
    conform_to_store_table,
)

FEED_COLUMNS = ["seq", "record_no", "devname", "datastring", "arrival_ts", "origin"]
QUARANTINE_KEY = ["source", "seq", "record_no", "arrival_ts", "origin"]


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading a feed.

    source: namespace of the feed's ``seq`` numbers; quarantined rows are tracked per source.
    as_delivered: process rows in delivery order and reject late arrivals, as live loads require.
    keep_expired: also store readings that are immediately overwritten, until the next compaction.
    """

    source: str = "feed"
    as_delivered: bool = False
    keep_expired: bool = False

    @property
    def order(self) -> list[str]:
        return (
            ["seq", "record_no"]
            if self.as_delivered
            else ["arrival_ts", "seq", "record_no"]
        )


def load_feed(
    store: RingStore,
    feed: DataFrame,
    options: LoadOptions = LoadOptions(),
    load_id: str | None = None,
) -> bool:
    """Load a feed atomically. Returns False if the batch was already loaded and is skipped.

    The idempotency key is ``load_id`` if given, otherwise a fingerprint of the batch's rows.
    """
    txn = store.begin()
    feed = with_optional_feed_columns(feed)
    with scratch_scope():
        summary = FeedSummary.of(feed, options.order[:2])
        if not txn.claim(f"{options.source}:{load_id or summary.fingerprint}"):
            return False
        _stage_summarized_feed(txn, feed, summary, options)
        txn.commit()
    return True


def load_captures(store: RingStore, captures: DataFrame) -> bool:
    """Frame raw device output into records and load them. Records that fail either step are quarantined."""
    records_df = framing.tag_device(
        framing.frame_records(
            captures.withColumn("origin", origin(captures, "raw_text"))
        )
    )
    feed = framing.stamp_arrival(records_df, col("received_ts")).withColumns(
        {"seq": col("capture_id"), "defect": nullif("outcome", lit("ok"))}
    )
    return load_feed(store, feed, LoadOptions(source="captures"))


def load_lines(store: RingStore, lines: DataFrame | str) -> bool:
    """Load a DataFrame of feed lines, or a directory of text files, directly into the rings."""
    if isinstance(lines, str):
        with scratch_scope():
            return load_lines(store, text.read_feed(store.spark, lines))
    return load_feed(store, parse_feed_lines(lines), LoadOptions(source="lines"))


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse feed lines into feed rows. Malformed lines get a ``defect`` and keep their raw text as the payload."""
    parsed_df = framing.stamp_arrival(framing.split_lines(lines), col("landed_ts"))
    payload = when(isnull("defect"), col("datastring")).otherwise(col("raw_line"))
    return parsed_df.withColumns(
        {
            "seq": col("line_id"),
            "origin": origin(lines, "raw_line"),
            "datastring": payload,
        }
    )


def with_optional_feed_columns(feed: DataFrame) -> DataFrame:
    """Select the feed columns, filling in defaults for those that only capture or line feeds provide."""
    defaults = {
        "record_no": lit(1),
        "origin": lit(0).cast("long"),
        "defect": lit(None).cast("string"),
    }
    missing_columns = {
        name: value for name, value in defaults.items() if name not in feed.columns
    }
    return feed.withColumns(missing_columns).select(*FEED_COLUMNS, "defect")


def stage_load(
    txn: Transaction, feed: DataFrame, options: LoadOptions = LoadOptions()
) -> None:
    """Stage a feed's readings, cursors, receipt and rejected rows in a transaction."""
    feed = with_optional_feed_columns(feed)
    _stage_summarized_feed(txn, feed, FeedSummary.of(feed, options.order[:2]), options)


def commit_cursors(output: Catalog, tables: StoreTables, feed: DataFrame) -> DataFrame:
    """Write all cursors to ``ring_cursors`` after applying the feed, and the updated ones to ``receipt``.

    Intended for externally stored rings; for a ring store, ``load_feed`` commits cursors along with the readings.
    """
    moves_df = placement.compute_cursor_moves(
        admission.filter_admitted(placement.assign_feed_slots(feed, tables.rings))
    )
    cursors_df = materialize(placement.commit_cursors(tables.cursors, moves_df))
    txn = output.begin().replace(
        "ring_cursors", cursors_df.select(*tables.cursors.columns)
    )
    txn.replace("receipt", cursors_df.filter("n_readings > 0")).commit()
    return cursors_df


def archive_evictions(store: RingStore, feed: DataFrame) -> None:
    """Upsert the stored payloads that a feed will evict into ``archive``. Call this before loading the feed."""
    txn = store.begin()
    with scratch_scope():
        tables = StoreState(txn.base).tables
        assigned_df = materialize(
            admission.filter_admitted(placement.assign_feed_slots(feed, tables.rings))
        )
        evicted_df = placement.find_evicted_slots(tables, assigned_df)
        txn.upsert(
            "archive", evicted_df, ["devid", "rrid", "datastring", "updatetime"]
        ).commit()


def quarantine_rejects(store: RingStore, feed: DataFrame, source: str = "feed") -> None:
    """Quarantine the rows that a load would reject, without loading the valid rows."""
    txn = store.begin()
    feed = with_optional_feed_columns(feed)
    with scratch_scope():
        summary = FeedSummary.of(feed)
        if txn.claim(f"rejects of {source}:{summary.fingerprint}"):
            rejected_df = admission.rejects(
                feed, StoreState(txn.base).rings, summary.blocks
            )
            stage_quarantine(txn, rejected_df, source, summary.seqs)
            txn.commit()


def replay_quarantine(store: RingStore, source: str = "feed") -> DataFrame:
    """Retry rows quarantined as ``unknown_device``, removing those that load from the quarantine.

    Returns each retried row's ``outcome`` and, if it was loaded, its slot.
    """
    txn = store.begin()
    quarantine_df = StoreState(txn.base).read("quarantine")
    is_retryable = (col("source") == source) & (col("reason") == "unknown_device")
    feed = quarantine_df.filter(is_retryable).select(*FEED_COLUMNS)
    options = LoadOptions(source)
    validated_df = _stage_readings(
        txn, feed, FeedSummary.of(feed, options.order[:2]), options
    )
    if not validated_df.filter(isnotnull("devid")).isEmpty():
        rejected_df = admission.filter_rejected(validated_df).withColumn(
            "source", lit(source)
        )
        txn.replace(
            "quarantine",
            quarantine_df.filter(~is_retryable).union(
                conform_to_store_table("quarantine", rejected_df)
            ),
        )
        txn.commit()
    outcome = coalesce("reason", lit("loaded")).alias("outcome")
    return validated_df.select("seq", "record_no", "devname", "devid", outcome, "rrid")


def stage_quarantine(
    txn: Transaction, rejected_df: DataFrame, source: str, seq_range: IdRange
) -> None:
    """Append rows that aren't already quarantined. Existing rows are scanned only if ``seq_range`` overlaps theirs."""
    new_df = conform_to_store_table(
        "quarantine", rejected_df.withColumn("source", lit(source))
    )
    if (
        overlap := find_id_overlap(txn, seq_range, "seq", f"quarantine of {source}")
    ) is not None:
        existing_df = StoreState(txn.base).read("quarantine").filter(overlap)
        new_df = find_missing_rows(existing_df, new_df, QUARANTINE_KEY)
    txn.append("quarantine", new_df)


def _stage_summarized_feed(
    txn: Transaction, feed: DataFrame, summary: FeedSummary, options: LoadOptions
) -> None:
    validated_df = _stage_readings(txn, feed, summary, options)
    stage_quarantine(
        txn, admission.filter_rejected(validated_df), options.source, summary.seqs
    )


def _stage_readings(
    txn: Transaction, feed: DataFrame, summary: FeedSummary, options: LoadOptions
) -> DataFrame:
    """Stage a feed's readings, cursor updates and receipt. Returns every row's validation result and slot."""
    state = StoreState(txn.base)
    # Filter rings by device name for live loads, which touch few devices; bulk loads touch most of the fleet.
    rings = state.rings_named(summary.names) if options.as_delivered else state.rings
    reason = when(col("overtaken"), "late").otherwise(col("reason"))
    should_store = col("retained") | lit(options.keep_expired)
    assigned_df = placement.assign_slots_with_payloads(
        feed, rings, options.order, summary.blocks, should_store | reason.isNotNull()
    )
    validated_df = materialize(assigned_df.withColumn("reason", reason))

    moves_df = placement.compute_cursor_moves(
        admission.filter_admitted(validated_df),
        F.min("swept_from").alias("swept_before"),
    )
    cursors_df = moves_df.withColumn(
        "swept_from", coalesce("swept_before", "swept_from")
    )
    txn.upsert(
        "moved_cursors", conform_to_store_table("moved_cursors", cursors_df), CURSOR_KEY
    )
    txn.append(
        "receipts",
        conform_to_store_table(
            "receipts", moves_df.withColumn("version", lit(txn.version))
        ),
    )
    append_readings(txn, admission.filter_admitted(validated_df).filter(should_store))
    return validated_df
