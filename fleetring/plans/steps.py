"""Individual steps of the larger plans, exposed for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, to_json

from fleetring.functions import slots
from fleetring.operators import (
    admission,
    audit,
    framing,
    history,
    placement,
    registration,
    rings,
    status,
)
from fleetring.operators import metrics as flattening
from fleetring.operators.decoding import FLAG_FIELDS, decode_payloads
from fleetring.plans import inputs, store
from fleetring.scale import joins
from fleetring.scale.scratch import materialize, create_scratch_folder
from fleetring.schemas import PRIMARY_KEYS, STORE_TABLE_SCHEMAS
from fleetring.sources import text
from fleetring.sources.tables import read_table


def frame_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw captures into records, flagging any that are incomplete or too long."""
    return framing.frame_records(read_table(spark, data_dir, "captures"))


def tag_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each valid record with its collector's device name, or the default name."""
    return framing.tag_device(
        frame_records(spark, data_dir).filter("outcome = 'ok'").drop("outcome")
    )


def stamp_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert tagged records to feed rows, using each capture's receive time as the arrival time."""
    feed = framing.stamp_arrival(tag_device(spark, data_dir), col("received_ts"))
    return feed.drop("received_ts", "n_bytes")


def write_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the tagged records as text files in a new directory and return the lines read back."""
    feed_dir = out_dir or f"{create_scratch_folder(spark)}/lines"
    text.write_feed(tag_device(spark, data_dir), feed_dir)
    return text.read_feed(spark, feed_dir).select("raw_line")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the spooled feed lines into payload and device name."""
    return framing.split_lines(read_table(spark, data_dir, "feed_lines")).drop(
        "raw_line"
    )


def open_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Open a store on the four tables without copying them, and summarise its contents."""
    snapshot = inputs.open_working_store(spark, data_dir, out_dir).state()
    return audit.summarize_tables(
        {name: snapshot.read(name) for name in STORE_TABLE_SCHEMAS}
    )


def retention_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the number of slots each request requires, or null if its settings are invalid."""
    numrows = slots.retention_capacity("retention_h", "interval_s")
    return read_table(spark, data_dir, "device_requests").withColumn("numrows", numrows)


def allocate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary keys that would be allocated to valid requests."""
    return _build_new_registrations(spark, data_dir).select(
        "request_id", "devname", *PRIMARY_KEYS.values()
    )


def init_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial cursors that would be created for valid requests."""
    return _build_new_registrations(spark, data_dir).select(
        "rrcid", "rrid", "devid", "updatetime"
    )


def slot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every slot of every ready ring, with a null payload for empty slots."""
    return rings.densify_rings(inputs.read_store_tables(spark, data_dir))


def insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slot table with an empty row added for each missing position."""
    tables = inputs.read_store_tables(spark, data_dir)
    grid = rings.build_slot_grid(tables.rings.filter(slots.has_valid_capacity()))
    return joins.insert_missing(tables.slots, grid, ["devid", "rrid"])


def resolve_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the device for each deduplicated feed row, giving null for unregistered names."""
    deduplicated_feed = admission.deduplicate_feed(
        read_table(spark, data_dir, "feed").select("seq", "devname")
    )
    return admission.resolve_devices(
        deduplicated_feed, read_table(spark, data_dir, "devices")
    )


def elapsed_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of slots by which each admitted reading advances its cursor."""
    return inputs.load_placed_readings(spark, data_dir).select(
        "seq", "devid", "interval_s", "step"
    )


def wrap_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admitted reading's cumulative position (tick) and the slot it wraps to."""
    return inputs.load_placed_readings(spark, data_dir).select(
        "seq", "devid", "numrows", "tick", "rrid"
    )


def latest_per_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last admitted reading written to each slot before the cursor advances."""
    latest_readings = placement.get_latest_per_slot(
        inputs.load_placed_readings(spark, data_dir)
    )
    return latest_readings.select("devid", "tick", "rrid", "seq", "arrival_ts")


def next_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cursor position each reporting device would have after ingesting the feed."""
    return placement.compute_cursor_moves(inputs.load_placed_readings(spark, data_dir))


def clear_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored slots, clearing those a cursor would pass over when ingesting the feed."""
    cursor_moves = materialize(next_cursors(spark, data_dir))
    return rings.clear_gaps(inputs.read_store_tables(spark, data_dir), cursor_moves)


def occupied_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored slots that contain a payload."""
    return rings.filter_occupied_slots(read_table(spark, data_dir, "ring_slots"))


def attach_device_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the occupied slots of ready devices with device name, ring settings and cursor."""
    context_columns = ["devname", "numrows", "interval_s", "cursor_rrid", "cursor_time"]
    enriched_slots = rings.attach_device_context(
        inputs.read_store_tables(spark, data_dir)
    )
    return enriched_slots.select(*rings.SLOT_COLUMNS, *context_columns)


def slot_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age and timestamp of each occupied slot."""
    enriched_slots = rings.attach_device_context(
        inputs.read_store_tables(spark, data_dir)
    )
    return enriched_slots.select("devid", "rrid", "age", "updatetime")


def sort_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the retained history by device name and time."""
    return history.sort_history(store.unroll_ring(spark, data_dir))


def explode_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode retained payloads into one row per sensor, with its measurement count."""
    n_measurements = size("data").alias("n_measurements")
    return _explode_retained_sensors(spark, data_dir).select(
        "devname", "updatetime", "sensorname", n_measurements
    )


def explode_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode retained payloads into one row per measurement, with its position and metric name."""
    measurements = flattening.explode_measurements(
        _explode_retained_sensors(spark, data_dir)
    )
    return measurements.withColumn("metric", col("item.name")).drop("item")


def type_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the measurements in each retained payload to typed columns, keeping their positions."""
    return flattening.cast_metrics(
        flattening.explode_measurements(_explode_retained_sensors(spark, data_dir))
    )


def sort_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the metrics view by device name, time, sensor and metric."""
    return flattening.sort_metrics(store.metrics_view(spark, data_dir))


def with_status_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained payloads that define states, with their status word and JSON-encoded masks."""
    with_masks = status.with_status_masks(_decode_retained_status(spark, data_dir))
    return with_masks.withColumn("masks", to_json("masks"))


def explode_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode retained payloads into one row per state and bitmask."""
    return status.explode_masks(_decode_retained_status(spark, data_dir))


def rising_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rising edges (off to on) in the retained history."""
    return status.filter_rising_edges(split_edges(spark, data_dir))


def falling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the falling edges (on to off) in the retained history."""
    return status.filter_falling_edges(split_edges(spark, data_dir))


def split_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect edges in the retained history and label each as rising or falling."""
    tables = inputs.read_store_tables(spark, data_dir)
    return status.detect_history_edges(
        history.get_timestamped_slots(tables), history.build_history_blocks(tables)
    )


def earliest_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each rising edge in the retained history with the next falling edge."""
    tables = inputs.read_store_tables(spark, data_dir)
    blocks = history.build_history_blocks(tables)
    return status.add_event_end_times(
        status.detect_history_edges(history.get_timestamped_slots(tables), blocks),
        blocks,
    )


def sort_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the status events of the retained history by device name and start time."""
    return status.sort_status_events(store.status_events(spark, data_dir))


def _build_new_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    existing_tables = {
        key: read_table(spark, data_dir, name) for name, key in PRIMARY_KEYS.items()
    }
    validated = registration.validate_requests(
        read_table(spark, data_dir, "device_requests"), existing_tables["devid"]
    )
    return registration.build_new_registrations(validated, existing_tables)


def _explode_retained_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return flattening.explode_sensors(
        decode_payloads(store.unroll_ring(spark, data_dir), "sensors")
    )


def _decode_retained_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_payloads(store.unroll_ring(spark, data_dir), *FLAG_FIELDS)
