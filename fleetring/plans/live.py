"""Plans that run backfills through the streaming jobs.

Each plan replays its input tables into landing folders in several batches, ordered by ID. The
stream is stopped before the last batch and resumed from its checkpoint.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetring.operators import history
from fleetring.plans import inputs
from fleetring.scale.scratch import materialize, create_scratch_folder
from fleetring.sources.catalog import Catalog
from fleetring.sources.landing import TableReplayer
from fleetring.sources.tables import read_table, spread
from fleetring.streaming import delivery, metrics, rings, status
from fleetring.streaming.batches import drain_and_stop

N_BATCHES = 3
DELIVERY_ORDER = {"feed": "seq", "feed_lines": "line_id"}


def stream_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the feed into the store, and return the final history."""
    store = inputs.open_working_store(spark, data_dir, out_dir)
    _backfill(rings.stream_ingest, data_dir, ["feed"], store)
    return history.unroll_ring(store.tables())


def stream_lines_to_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the spooled lines into the rings, and return the final history."""
    store = inputs.open_working_store(spark, data_dir, out_dir)
    _backfill(
        partial(rings.stream_lines, as_text=False), data_dir, ["feed_lines"], store
    )
    return history.unroll_ring(store.tables())


def stream_cursors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each device's cursor, and return the slot assigned to each reading on arrival."""
    catalog = inputs.output(spark, out_dir)
    stored_rings = materialize(inputs.read_store_tables(spark, data_dir).rings)
    _backfill(rings.stream_cursors, data_dir, ["feed"], catalog, rings=stored_rings)
    return catalog.read("placements", rings.PLACEMENTS_SCHEMA)


def stream_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the spooled lines and append them to the measurements table."""
    catalog = inputs.output(spark, out_dir)
    devices = read_table(spark, data_dir, "devices")
    _backfill(
        metrics.stream_metrics, data_dir, ["feed_lines"], catalog, devices=devices
    )
    return catalog.read("measurements", metrics.MEASUREMENTS_SCHEMA)


def stream_status_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a continuously updated table of status events."""
    catalog = inputs.output(spark, out_dir)
    _backfill(status.stream_status_events, data_dir, ["feed"], catalog)
    return catalog.read("status_events", status.STATUS_EVENTS_SCHEMA)


def stream_metric_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain fleet-wide statistics for each metric over one-hour sliding windows."""
    catalog = inputs.output(spark, out_dir)
    _backfill(metrics.stream_metric_windows, data_dir, ["feed"], catalog)
    return catalog.read("metric_windows", metrics.METRIC_WINDOWS_SCHEMA)


def stream_latest_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest value of each series."""
    catalog = inputs.output(spark, out_dir)
    _backfill(metrics.stream_latest_values, data_dir, ["feed"], catalog)
    return catalog.read("latest_values", metrics.LATEST_VALUES_SCHEMA)


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each device's sessions of continuous reporting."""
    catalog = inputs.output(spark, out_dir)
    _backfill(delivery.stream_reporting_sessions, data_dir, ["feed"], catalog)
    return catalog.read("sessions", delivery.SESSIONS_SCHEMA)


def stream_reconcile_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the standby collectors' lines with the main feed."""
    catalog = inputs.output(spark, out_dir)
    _backfill(
        delivery.stream_reconcile_lines, data_dir, ["feed_lines", "feed"], catalog
    )
    return catalog.read("reconciled_lines", delivery.RECONCILED_LINES_SCHEMA).drop(
        "content"
    )


def _backfill(
    start_query: Callable[..., StreamingQuery],
    data_dir: str,
    table_names: list[str],
    catalog: Catalog,
    **lookups: DataFrame,
) -> None:
    spark = catalog.spark
    work_dir = create_scratch_folder(spark)
    replayers = []
    for name in table_names:
        df = spread(read_table(spark, data_dir, name))
        replayers.append(
            TableReplayer(df, DELIVERY_ORDER[name], N_BATCHES, f"{work_dir}/{name}")
        )
    landings = [replayer.landing for replayer in replayers]

    *initial_batches, last_batch = range(N_BATCHES)
    for batches in (initial_batches, [last_batch]):
        query = start_query(*landings, catalog, f"{work_dir}/checkpoint", **lookups)
        try:
            for batch in batches:
                for replayer in replayers:
                    replayer.land(batch)
                query.processAllAvailable()
        finally:
            drain_and_stop(query)
