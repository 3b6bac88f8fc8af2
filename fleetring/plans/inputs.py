"""Shared input and output helpers for the plans."""

from pyspark.sql import DataFrame, SparkSession

from fleetring.jobs.creation import open_store
from fleetring.operators import admission, placement
from fleetring.operators.readings import ReadingLog
from fleetring.operators.rings import StoreTables
from fleetring.scale.scratch import create_scratch_folder
from fleetring.schemas import STORE_TABLE_SCHEMAS
from fleetring.sources.catalog import Catalog
from fleetring.sources.store import RingStore
from fleetring.sources.tables import read_table, table_path


def read_store_tables(spark: SparkSession, data_dir: str) -> StoreTables:
    return StoreTables(
        *(read_table(spark, data_dir, name) for name in STORE_TABLE_SCHEMAS)
    )


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed")


def load_validated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return admission.validate_feed(
        feed(spark, data_dir), read_store_tables(spark, data_dir).rings
    )


def load_placed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    rings = read_store_tables(spark, data_dir).rings
    return admission.filter_admitted(
        placement.assign_feed_slots(feed(spark, data_dir), rings)
    )


def load_reading_log(spark: SparkSession, data_dir: str) -> ReadingLog:
    return ReadingLog.of(feed(spark, data_dir))


def output(spark: SparkSession, out_dir: str | None) -> Catalog:
    return Catalog(spark, out_dir or create_scratch_folder(spark))


def open_working_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> RingStore:
    """Open the store at ``out_dir``. A new store is initialized from the store tables in ``data_dir``."""
    source_paths = {name: table_path(data_dir, name) for name in STORE_TABLE_SCHEMAS}
    return open_store(
        spark, out_dir or create_scratch_folder(spark), adopt=source_paths
    )
