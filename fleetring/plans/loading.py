"""Plans that ingest captures, lines and feeds into the rings and the reading log."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetring.jobs import (
    backlog,
    collection,
    ingest,
    logbook,
    maintenance,
    onboarding,
    publishing,
)
from fleetring.operators import history, metrics, rings
from fleetring.plans import inputs
from fleetring.scale.scratch import materialize
from fleetring.sources.landing import batch_number
from fleetring.sources.store import RingStore
from fleetring.sources.tables import read_table

LOG_BATCHES = 3


def collect_captures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split raw device output into records and write the valid ones as feed lines."""
    captures = read_table(spark, data_dir, "captures")
    records = collection.collect_captures(captures, inputs.output(spark, out_dir))
    return records.select(
        "capture_id", "record_no", "devname", "n_bytes", "outcome", "feed_line"
    )


def load_feed_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse, validate and stage the spooled feed lines."""
    lines, devices = (
        read_table(spark, data_dir, name) for name in ("feed_lines", "devices")
    )
    return collection.stage_lines(lines, devices, inputs.output(spark, out_dir))


def validate_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each payload as strict JSON and normalize the valid ones."""
    validated = collection.screen_payloads(
        inputs.feed(spark, data_dir), inputs.output(spark, out_dir)
    )
    return validated.select("seq", "verdict", "root_type", "normalized")


def ingest_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the feed rows that can't be loaded, with the rejection reason."""
    store = inputs.open_working_store(spark, data_dir, out_dir)
    ingest.quarantine_rejects(store, inputs.feed(spark, data_dir))
    return store.read("quarantine").drop("source", "record_no", "origin")


def assign_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the step, cumulative position and slot of each admitted reading."""
    placed_readings = inputs.load_placed_readings(spark, data_dir)
    return placed_readings.select("seq", "devid", "arrival_ts", "step", "tick", "rrid")


def ingest_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the feed, and return the occupied slots of all ready devices."""
    tables = _build_loaded_store(spark, data_dir, out_dir).tables()
    return tables.distinct(
        rings.attach_device_context(tables), "devid", "rrid", "datastring"
    )


def commit_cursors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cursor table that results from applying the feed, with how far each cursor advanced."""
    tables = inputs.read_store_tables(spark, data_dir)
    feed = inputs.feed(spark, data_dir)
    cursors = ingest.commit_cursors(inputs.output(spark, out_dir), tables, feed)
    return cursors.select(
        "rrcid", "devid", "rrid", "updatetime", "n_readings", "slots_advanced"
    )


def apply_retention(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store all admitted readings, then compact the store to those that the rings retain."""
    store = _build_loaded_store(
        spark, data_dir, out_dir, ingest.LoadOptions(keep_expired=True)
    )
    maintenance.compact_readings(store)
    return store.state().retained_readings.select(
        "seq", "devid", "tick", "rrid", "arrival_ts", "updatetime", "datastring"
    )


def archive_evicted_slots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the stored payloads that loading the feed overwrites or clears."""
    store = inputs.open_working_store(spark, data_dir, out_dir)
    ingest.archive_evictions(store, inputs.feed(spark, data_dir))
    return store.read("archive")


def ingest_to_status_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the feed, and return the status events of the updated rings."""
    return history.get_retained_events(
        _build_loaded_store(spark, data_dir, out_dir).tables()
    )


def captures_to_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split raw device output into records, load them, and return the metrics of the updated rings."""
    store = inputs.open_working_store(spark, data_dir, out_dir)
    ingest.load_captures(store, read_table(spark, data_dir, "captures"))
    return metrics.metrics(history.unroll_ring(store.tables()))


def ingest_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Exercise failure recovery: load the feed day by day, interrupt the last load, and resume."""
    store = inputs.open_working_store(spark, data_dir, out_dir)
    daily_batches = backlog.split_backlog_by_day(inputs.feed(spark, data_dir))
    backlog.load_backlog(store, daily_batches[:-1])
    if daily_batches:
        # Simulate a crash: write the last day's readings without committing the load.
        backlog.stage_day(store, daily_batches[-1])
    return backlog.load_backlog(store, daily_batches)


def lines_to_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the spooled lines directly into the rings, and return the resulting history."""
    store = inputs.open_working_store(spark, data_dir, out_dir)
    ingest.load_lines(store, read_table(spark, data_dir, "feed_lines"))
    return history.unroll_ring(store.tables())


def backfill_rings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the feed, backfill its gaps from the standby lines, and return the outcome of each line."""
    lines = read_table(spark, data_dir, "feed_lines")
    outcomes = maintenance.backfill_rings(
        _build_loaded_store(spark, data_dir, out_dir), lines
    )
    return outcomes.select("line_id", "devid", "rrid", "outcome")


def live_dashboard_views(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the views once, load the feed day by day, and snapshot the fleet overview at each stage."""
    dashboard_store = inputs.open_working_store(spark, data_dir, out_dir)
    publishing.publish_views(dashboard_store)

    def snapshot_overview(stage: str) -> DataFrame:
        return materialize(
            publishing.get_fleet_overview(spark).select(lit(stage).alias("stage"), "*")
        )

    snapshots = [snapshot_overview("initial")]
    for day in backlog.split_backlog_by_day(inputs.feed(spark, data_dir)):
        # Use a separate store instance, so the loader shares only the path with the dashboard.
        ingest.load_feed(RingStore(spark, dashboard_store.folder.path), day.feed)
        snapshots.append(snapshot_overview(day.date.isoformat()))
    return reduce(DataFrame.union, snapshots)


def onboard_and_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register the requested devices, then replay their rows that were quarantined before registration."""
    store = inputs.open_working_store(spark, data_dir, out_dir)
    ingest.quarantine_rejects(store, inputs.feed(spark, data_dir))
    onboarding.register_devices(store, read_table(spark, data_dir, "device_requests"))
    return ingest.replay_quarantine(store).drop("record_no")


def ingest_legacy_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the feed under the legacy loader's rules, and return the occupied slots."""
    store = inputs.open_working_store(spark, data_dir, out_dir)
    maintenance.replay_under_legacy_rules(store, inputs.feed(spark, data_dir))
    return rings.filter_occupied_slots(store.tables().slots).select(
        "devid", "rrid", "datastring"
    )


def merge_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the main feed and the standby lines into one deduplicated history."""
    lines = read_table(spark, data_dir, "feed_lines")
    return history.merge_histories(inputs.feed(spark, data_dir), lines)


def reading_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the stored reading log, batch by batch, and return the log."""
    feed = inputs.feed(spark, data_dir)
    catalog = inputs.output(spark, out_dir)
    batch_col = batch_number(feed, "seq", LOG_BATCHES)
    for batch_id in range(LOG_BATCHES):
        logbook.merge_into_log(catalog, feed.filter(batch_col == batch_id))
    return logbook.read_log(catalog)


def _build_loaded_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    options: ingest.LoadOptions = ingest.LoadOptions(),
) -> RingStore:
    store = inputs.open_working_store(spark, data_dir, out_dir)
    ingest.load_feed(store, inputs.feed(spark, data_dir), options)
    return store
