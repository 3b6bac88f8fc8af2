"""Streaming delivery checks: device reporting sessions and reconciliation against the main feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from fleetring.functions.times import add_seconds
from fleetring.jobs.repeats import drop_previously_seen
from fleetring.operators import delivery
from fleetring.operators.framing import split_lines
from fleetring.scale.scratch import materialize
from fleetring.schemas import FEED_SCHEMA, FEED_LINES_SCHEMA
from fleetring.sources.catalog import Catalog, Transaction
from fleetring.sources.landing import Landing, read_landing
from fleetring.sources.tables import get_time_bounds
from fleetring.streaming.batches import start_micro_batch_query

SESSIONS_SCHEMA = "devname string, first_ts timestamp, last_ts timestamp, n_rows bigint"
RECONCILED_LINES_SCHEMA = "line_id bigint, devname string, landed_ts timestamp, content binary, seq bigint, lag_s double"
DELIVERIES_SCHEMA = "content binary, arrival_ts timestamp, seq bigint"


def stream_reporting_sessions(
    landing: Landing | str,
    output: Catalog,
    checkpoint: str,
    max_gap_s: int = 7200,
    **trigger: bool | str,
) -> StreamingQuery:
    """Upsert reporting sessions per device name into ``sessions``. Late rows can extend or merge sessions."""

    def stage_batch(txn: Transaction, batch: DataFrame) -> None:
        new_rows = drop_previously_seen(txn, batch).distinct()
        min_ts, max_ts = get_time_bounds(batch, "arrival_ts", margin_s=max_gap_s)
        overlapping_sessions = txn.base.read("sessions", SESSIONS_SCHEMA).filter(
            (col("last_ts") >= min_ts) & (col("first_ts") <= max_ts)
        )
        affected_sessions = overlapping_sessions.join(
            batch.select("devname").distinct(), "devname", "left_semi"
        )
        partial_sessions = materialize(
            delivery.build_partial_sessions(new_rows, max_gap_s).unionByName(
                affected_sessions.withColumn("stored", lit(True)),
                allowMissingColumns=True,
            )
        )
        merged_sessions = delivery.merge_sessions(partial_sessions, max_gap_s)
        txn.upsert(
            "sessions",
            merged_sessions,
            ["devname", "first_ts"],
            delete=partial_sessions.filter("stored"),
        )

    feed = read_landing(output.spark, landing, FEED_SCHEMA).drop("datastring")
    return start_micro_batch_query(feed, output, checkpoint, stage_batch, **trigger)


def stream_reconcile_lines(
    lines_landing: Landing | str,
    feed_landing: Landing | str,
    output: Catalog,
    checkpoint: str,
    tolerance_s: int = 5,
    **trigger: bool | str,
) -> StreamingQuery:
    """Upsert each standby line and its best-matching feed row into ``reconciled_lines``.

    Either stream may lag by any amount, so both sides are stored in tables as content hashes.
    A batch re-evaluates only the hashes it contains, within its own time range.
    """

    def stage_batch(txn: Transaction, batch: DataFrame) -> None:
        min_ts, max_ts = get_time_bounds(
            batch, coalesce("landed_ts", "arrival_ts"), tolerance_s
        )
        prev_lines = txn.base.read("reconciled_lines", RECONCILED_LINES_SCHEMA).filter(
            col("landed_ts").between(min_ts, max_ts)
        )
        prev_feed = txn.base.read("deliveries", DELIVERIES_SCHEMA).filter(
            col("arrival_ts").between(
                add_seconds(min_ts, -tolerance_s), add_seconds(max_ts, tolerance_s)
            )
        )
        hashes = batch.select("content").distinct()
        prev_lines, prev_feed = (
            df.join(hashes, "content", "left_semi").select(*df.columns)
            for df in (prev_lines, prev_feed)
        )
        new_feed = batch.filter(isnotnull("seq")).select(*prev_feed.columns).distinct()
        lines = (
            prev_lines.withColumn("stored", struct("seq"))
            .unionByName(batch.filter(isnotnull("line_id")), allowMissingColumns=True)
            .groupBy("line_id", "devname", "landed_ts", "content")
            .agg(F.max("stored").alias("stored"))
        )
        matched = delivery.match_nearest_deliveries(
            lines, prev_feed.union(new_feed), tolerance_s
        )
        changed = matched.filter(~col("stored").eqNullSafe(struct("seq")))
        txn.upsert(
            "reconciled_lines",
            changed.select(*prev_lines.columns),
            ["line_id", "landed_ts"],
        )
        txn.append("deliveries", new_feed)

    spark = output.spark
    lines = split_lines(read_landing(spark, lines_landing, FEED_LINES_SCHEMA))
    combined = lines.unionByName(
        read_landing(spark, feed_landing, FEED_SCHEMA), allowMissingColumns=True
    )
    hashed = combined.dropna(subset=["devname", "datastring"]).select(
        "line_id",
        "devname",
        "landed_ts",
        "seq",
        "arrival_ts",
        _content_hash().alias("content"),
    )
    return start_micro_batch_query(hashed, output, checkpoint, stage_batch, **trigger)


def _content_hash() -> Column:
    """Return the SHA-256 of the device name and payload. A length prefix makes their boundary unambiguous."""
    name_length = octet_length("devname").cast("string")
    return unhex(sha2(concat_ws(":", name_length, "devname", "datastring"), 256))
