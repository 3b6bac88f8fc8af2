"""Publish a store's data as SQL views and as a sorted export."""

from collections.abc import Callable
from contextvars import Context
from functools import partial
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from fleetring.operators import history, metrics, status
from fleetring.scale.scratch import scratch_scope
from fleetring.sources.catalog import Catalog, Snapshot
from fleetring.sources.store import RingStore, StoreState

EXPORT_TABLE = "sorted_metrics"
# Spark pads part file numbers to five digits; beyond that, file name order would not match row order.
MAX_EXPORT_FILES = 100_000

FLEET_OVERVIEW_SQL = """
WITH readings AS (
    SELECT devname, count(*) AS n_readings,
           min(updatetime) AS first_time, max(updatetime) AS last_time
    FROM history WHERE devname IS NOT NULL GROUP BY devname
), measured AS (
    SELECT devname, count(*) AS n_measurements, count(value) AS n_values
    FROM metrics GROUP BY devname
), flagged AS (
    SELECT devname, count(*) AS n_events, count_if(end_time IS NULL) AS n_open
    FROM status_events GROUP BY devname
)
SELECT devname, n_readings, first_time, last_time,
       coalesce(n_measurements, 0) AS n_measurements, coalesce(n_values, 0) AS n_values,
       coalesce(n_events, 0) AS n_events, coalesce(n_open, 0) AS n_open
FROM readings LEFT JOIN measured USING (devname) LEFT JOIN flagged USING (devname)
"""


class LiveViews:
    """Manages the ``history``, ``metrics`` and ``status_events`` temp views in a store's Spark session."""

    def __init__(self, store: RingStore):
        self._store = store
        self._shown: Snapshot | None = None
        self._lock = RLock()

    def refresh(self) -> None:
        """Update all three views to the latest commit. Costs one file lookup if they are already current."""
        with self._lock:
            if self._shown is None or not self._shown.is_newest():
                # Run in a fresh context so that the views' scratch tables outlive the caller's scope.
                Context().run(self._show, self._store.snapshot())

    def before(self, query_fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        """Wrap ``query_fn`` to refresh first, so that all views in its query read the same commit."""

        def wrapper(*args, **kwargs) -> DataFrame:
            with self._lock:
                self.refresh()
                return query_fn(*args, **kwargs)

        return wrapper

    def _show(self, snapshot: Snapshot) -> None:
        tables = StoreState(snapshot).tables
        history_df = history.unroll_ring(tables)
        events_df = status.status_events(
            history.get_timestamped_slots(tables),
            history.build_history_blocks(tables).lazy(),
        )
        history_df.createOrReplaceTempView("history")
        metrics.metrics(history_df).createOrReplaceTempView("metrics")
        events_df.createOrReplaceTempView("status_events")
        self._shown = snapshot


def publish_views(store: RingStore) -> LiveViews:
    """Create or replace the session's views and keep them up to date with commits from any writer.

    Spark resolves a view's files when the view is defined, so this session object's ``sql`` and
    ``table`` methods are wrapped to check for a newer commit first. This adds no overhead for
    writers. Code that accesses the views any other way must call ``refresh`` on the returned object.
    """
    views, spark = LiveViews(store), store.spark
    views.refresh()
    spark.sql, spark.table = (
        views.before(partial(method, spark))
        for method in (type(spark).sql, type(spark).table)
    )
    return views


def get_fleet_overview(spark: SparkSession) -> DataFrame:
    """Summarize the published views by device name."""
    return spark.sql(FLEET_OVERVIEW_SQL)


def export_sorted_metrics(metrics_df: DataFrame, output_catalog: Catalog) -> DataFrame:
    """Overwrite the export with ranked metrics, globally sorted so that file name order matches row order.

    The files are written under ``output_catalog.snapshot().paths(EXPORT_TABLE)``.
    """
    n_files = min(
        int(output_catalog.spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_EXPORT_FILES,
    )
    with scratch_scope():
        ranked = metrics.rank_metrics(metrics_df)
        ordered = ranked.repartitionByRange(n_files, "position").sortWithinPartitions(
            "position"
        )
        return output_catalog.save(EXPORT_TABLE, ordered.drop("position"))
