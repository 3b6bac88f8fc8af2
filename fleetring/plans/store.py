"""Plans that create, read and maintain the ring store."""

from pyspark.sql import DataFrame, SparkSession

from fleetring.jobs import creation, maintenance, onboarding, publishing
from fleetring.operators import (
    audit,
    history,
    legacy,
    metrics,
    registration,
    rings,
    status,
)
from fleetring.plans import inputs
from fleetring.scale.scratch import create_scratch_folder
from fleetring.schemas import STORE_TABLE_SCHEMAS
from fleetring.sources.tables import read_table, table_path


def create_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create a store, import the four tables, then reopen it and summarise its contents."""
    root = out_dir or create_scratch_folder(spark)
    raw_tables = {
        name: spark.read.parquet(table_path(data_dir, name))
        for name in STORE_TABLE_SCHEMAS
    }
    creation.import_tables(
        creation.open_store(spark, root), raw_tables, import_id=str(data_dir)
    )
    snapshot = creation.open_store(spark, root).state()
    return audit.summarize_tables(
        {name: snapshot.read(name) for name in STORE_TABLE_SCHEMAS}
    )


def register_devices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register the requested devices and return the outcome of each request."""
    store = inputs.open_working_store(spark, data_dir, out_dir)
    return onboarding.register_devices(
        store, read_table(spark, data_dir, "device_requests")
    )


def repair_registrations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the missing cursors and empty slots for partially registered devices."""
    return onboarding.repair_registrations(
        inputs.open_working_store(spark, data_dir, out_dir)
    )


def upsert_slots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert staged payloads into their target slots."""
    store = inputs.open_working_store(spark, data_dir, out_dir)
    return maintenance.restore_slots(store, read_table(spark, data_dir, "slot_writes"))


def resize_rings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the rings of existing devices whose requests specify different settings."""
    store = inputs.open_working_store(spark, data_dir, out_dir)
    return maintenance.resize_rings(
        store, read_table(spark, data_dir, "device_requests")
    )


def clean_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine orphaned rows, extra cursors and out-of-range or duplicate slots, and wrap out-of-range cursors."""
    actions = maintenance.clean_store(
        inputs.open_working_store(spark, data_dir, out_dir)
    )
    return actions.select(
        "table_name", "row_id", "devid", "rrid", "datastring", "action"
    )


def unroll_ring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained history: every stored payload with its timestamp and device name."""
    return history.unroll_ring(inputs.read_store_tables(spark, data_dir))


def metrics_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per measurement in the retained history."""
    return metrics.metrics(unroll_ring(spark, data_dir))


def status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end times of each named state per device in the retained history."""
    return history.get_retained_events(inputs.read_store_tables(spark, data_dir))


def publish_views(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish history, metrics and status events as SQL views, and return a per-device summary."""
    publishing.publish_views(inputs.open_working_store(spark, data_dir, out_dir))
    return publishing.get_fleet_overview(spark)


def export_sorted_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the metrics view as sorted files, with each row's rank."""
    metrics_df = metrics_view(spark, data_dir)
    return publishing.export_sorted_metrics(metrics_df, inputs.output(spark, out_dir))


def unroll_legacy_ring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy store's history view."""
    return legacy.unroll_legacy_ring(inputs.read_store_tables(spark, data_dir))


def status_events_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy store's status events."""
    return legacy.build_legacy_status_events(unroll_legacy_ring(spark, data_dir))


def legacy_event_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legacy events of named devices that were wrong because edge detection was not partitioned by device."""
    legacy_history = unroll_legacy_ring(spark, data_dir)
    legacy_events = legacy.build_legacy_status_events(legacy_history).filter(
        "devname IS NOT NULL"
    )
    return legacy.diff_events(legacy_events, status.status_events(legacy_history))


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report store inconsistencies per device."""
    return audit.audit_store(inputs.read_store_tables(spark, data_dir))


def ring_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive empty slots in each ring."""
    return rings.find_ring_gaps(inputs.read_store_tables(spark, data_dir))


def device_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group registrations that belong to the same installation, across board swaps and renames."""
    return registration.group_linked_devices(read_table(spark, data_dir, "devices"))
