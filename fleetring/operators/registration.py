"""Validate registration requests, allocate IDs and repair partial registrations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    max_by,
    posexplode,
    timestamp_seconds,
    when,
)

from fleetring.functions.slots import retention_capacity, has_valid_capacity
from fleetring.operators.rings import StoreTables, get_lowest_per_key, build_slot_grid
from fleetring.scale.components import find_connected_components
from fleetring.scale.joins import salted_join, find_missing_rows
from fleetring.scale.numbering import add_row_numbers


def validate_requests(requests: DataFrame, devices: DataFrame) -> DataFrame:
    """Add the requested ``numrows`` and an ``outcome``.

    The outcome is ``incomplete`` if a required field is null and ``bad_capacity`` if the ring size
    is invalid. The first valid request for a new name is ``registered``; any other valid request
    is a ``duplicate``.
    """
    is_incomplete = expr(
        "serialnum IS NULL OR devname IS NULL OR interval_s IS NULL OR retention_h IS NULL"
    )
    rejection_reason = when(is_incomplete, "incomplete").when(
        isnull("numrows"), "bad_capacity"
    )
    with_capacity = requests.withColumn(
        "numrows", retention_capacity("retention_h", "interval_s")
    )
    accepted = (
        with_capacity.filter(rejection_reason.isNull())
        .groupBy("devname")
        .agg(F.min("request_id").alias("request_id"))
        .join(devices.select("devname").distinct(), "devname", "left_anti")
        .select("request_id", lit("registered").alias("outcome"))
    )
    outcome = coalesce(rejection_reason, "outcome", lit("duplicate"))
    return with_capacity.join(accepted, "request_id", "left").withColumn(
        "outcome", outcome
    )


def allocate_keys(
    df: DataFrame, order_col: str, tables_by_key: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a sequential ID column per entry of ``tables_by_key``, starting after that table's maximum ID."""
    max_ids = {
        key: table.agg(coalesce(F.max(key), lit(0)))
        for key, table in tables_by_key.items()
    }
    id_cols = {key: col("_number") + max_id.scalar() for key, max_id in max_ids.items()}
    return (
        add_row_numbers(df, [order_col], "_number").withColumns(id_cols).drop("_number")
    )


def init_cursors(df: DataFrame, start_time: Column) -> DataFrame:
    """Add the initial ``rrid`` and ``updatetime`` of a new cursor."""
    return df.withColumns({"rrid": lit(1), "updatetime": start_time})


def build_new_registrations(
    validated: DataFrame, tables_by_key: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the accepted requests with all columns needed for their device, metadata and cursor rows."""
    with_ids = allocate_keys(
        validated.filter("outcome = 'registered'"), "request_id", tables_by_key
    )
    return init_cursors(with_ids, col("requested_ts"))


def build_missing_cursors(tables: StoreTables) -> DataFrame:
    """Create a cursor at the store's last write time for each device with a valid capacity but no cursor."""
    without_cursor = tables.rings.filter(has_valid_capacity() & isnull("rrcid")).select(
        "devid"
    )
    last_write = tables.cursors.agg(
        coalesce(F.max("updatetime"), timestamp_seconds(lit(0)))
    )
    with_ids = allocate_keys(without_cursor, "devid", {"rrcid": tables.cursors})
    return init_cursors(with_ids, last_write.scalar())


def missing_slots(tables: StoreTables) -> DataFrame:
    """Return the ring positions that have no slot row, for devices with a valid capacity."""
    grid = build_slot_grid(tables.rings.filter(has_valid_capacity()))
    return find_missing_rows(tables.slots, grid, ["devid", "rrid"])


def get_requested_sizes(requests: DataFrame, tables: StoreTables) -> DataFrame:
    """Return the new ring size for each ready device with a duplicate request, using its latest request."""
    latest_requests = (
        validate_requests(requests, tables.devices)
        .filter("outcome = 'duplicate'")
        .groupBy("devname")
        .agg(
            *(
                max_by(name, "request_id").alias(name)
                for name in ("numrows", "interval_s")
            )
        )
    )
    canonical_devices = get_lowest_per_key(tables.rings, "devname", "devid").filter(
        "ready"
    )
    return latest_requests.join(
        canonical_devices.select("devname", "devid", "dmid", "rrcid"), "devname"
    ).drop("devname")


def group_linked_devices(devices: DataFrame) -> DataFrame:
    """Group registrations into connected components, linked by a shared name or serial number."""
    identifiers = devices.select(
        "devid", posexplode(array("devname", "serialnum")).alias("kind", "label")
    ).filter(col("label") != "")
    shared_identifiers = (
        identifiers.groupBy("kind", "label")
        .agg(F.min("devid").alias("low"), count("*").alias("n"))
        .filter("n > 1")
    )
    edges = salted_join(
        identifiers, shared_identifiers, ["kind", "label"], salt_by="devid"
    ).filter("devid > low")
    components = find_connected_components(
        edges.select(col("devid").alias("high"), "low")
    ).toDF("devid", "root")
    members = devices.join(components, "devid", "left").select(
        "devid", coalesce("root", "devid").alias("group_id")
    )
    group_stats = members.groupBy("group_id").agg(
        F.max("devid").alias("newest_devid"), count("*").alias("group_size")
    )
    with_stats = salted_join(members, group_stats, ["group_id"], salt_by="devid")
    return with_stats.select("devid", "group_id", "newest_devid", "group_size")
