"""Streaming table of status events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, isnull, max_by
from pyspark.sql.streaming import StreamingQuery

from fleetring.operators import status
from fleetring.operators.admission import deduplicate_feed, add_latest_arrival
from fleetring.operators.decoding import FLAG_FIELDS, decode_payloads
from fleetring.operators.status import DEVICE_STATE_KEY
from fleetring.scale.blocks import Blocks
from fleetring.scale.joins import salted_join
from fleetring.scale.scratch import materialize
from fleetring.schemas import FEED_SCHEMA
from fleetring.sources.catalog import Catalog, Transaction
from fleetring.sources.landing import Landing, read_landing
from fleetring.streaming.batches import start_micro_batch_query

STATUS_EVENTS_SCHEMA = "devname string, state string, start_time timestamp, end_time timestamp, status string"
EVENT_KEY = [*DEVICE_STATE_KEY, "start_time"]
DEVICE_CLOCKS_SCHEMA = "devname string, clock timestamp"
LAST_FLAGS_SCHEMA = "devname string, state string, ts timestamp, active int"


def stream_status_events(
    landing: Landing | str, output: Catalog, checkpoint: str, **trigger: bool | str
) -> StreamingQuery:
    """Maintain ``status_events``, inserting each event when it starts and updating it when it ends.

    State tables track each device's latest timestamp, last flags and open events between batches.
    A batch shuffles and rewrites that state only for the devices it contains.
    """
    feed = read_landing(output.spark, landing, FEED_SCHEMA)
    return start_micro_batch_query(feed, output, checkpoint, _stage_events, **trigger)


def _stage_events(change: Transaction, batch: DataFrame) -> None:
    readings = _filter_in_order_readings(change, batch)
    blocks = Blocks.measure(readings, ["devname"], ["ts"]).lazy()
    flags = status.decode_flags(readings)
    prev_flags = _filter_to_batch_devices(
        change.base.read("last_flags", LAST_FLAGS_SCHEMA), readings
    )
    combined_flags = blocks.gather(
        flags.unionByName(prev_flags, allowMissingColumns=True), "devname"
    )
    edges = materialize(status.status_edges(combined_flags, blocks))
    last_flags = flags.groupBy(*DEVICE_STATE_KEY).agg(
        F.max("ts").alias("ts"), max_by("active", "ts").alias("active")
    )

    end_times = (
        status.filter_falling_edges(edges)
        .groupBy(*DEVICE_STATE_KEY)
        .agg(F.min("ts").alias("end_time"))
    )
    open_events = _filter_to_batch_devices(
        change.base.read("open_events", STATUS_EVENTS_SCHEMA), readings
    )
    closed_events = open_events.drop("end_time").join(end_times, DEVICE_STATE_KEY)
    new_events = status.pair_edges(edges, blocks)
    change.upsert("status_events", new_events.unionByName(closed_events), EVENT_KEY)
    change.upsert(
        "open_events",
        new_events.filter(isnull("end_time")),
        EVENT_KEY,
        delete=closed_events,
    )
    change.upsert("last_flags", last_flags, DEVICE_STATE_KEY)


def _filter_in_order_readings(change: Transaction, batch: DataFrame) -> DataFrame:
    """Return decoded rows newer than all prior deliveries for their device name, and upsert ``device_clocks``."""
    named_rows = batch.filter(isnotnull("devname"))
    blocks = Blocks.measure(named_rows, ["devname"], ["seq"])
    decoded = decode_payloads(deduplicate_feed(named_rows), *FLAG_FIELDS)
    with_latest_arrival = add_latest_arrival(blocks.gather(decoded, "devname"), blocks)
    watermarks = blocks.gather(
        _filter_to_batch_devices(
            change.base.read("device_clocks", DEVICE_CLOCKS_SCHEMA), named_rows
        ),
        "devname",
    )
    is_late = col("arrival_ts") <= greatest("latest_arrival", "clock")
    readings = materialize(
        salted_join(
            with_latest_arrival,
            watermarks,
            ["devname"],
            "left",
            salt_by="seq",
            blocks=blocks,
        )
        .filter(~is_late.eqNullSafe(True))
        .select("devname", col("arrival_ts").alias("ts"), *FLAG_FIELDS)
    )
    new_watermarks = readings.groupBy("devname").agg(F.max("ts").alias("clock"))
    change.upsert("device_clocks", new_watermarks, ["devname"])
    return readings


def _filter_to_batch_devices(state_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter state rows to the devices in the batch, deduplicating the join keys first."""
    return state_df.join(batch.select("devname").distinct(), "devname", "left_semi")
