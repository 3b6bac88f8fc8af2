"""Jobs that register devices in a store and repair incomplete registrations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fleetring.operators import registration
from fleetring.scale.joins import find_missing_rows
from fleetring.scale.scratch import materialize
from fleetring.schemas import PRIMARY_KEYS
from fleetring.sources.catalog import Transaction
from fleetring.sources.store import RingStore, StoreState, conform_to_store_table

ALLOCATED_COLUMNS = ["devid", "dmid", "rrcid", "numrows", "rrid", "updatetime"]


def register_devices(store: RingStore, requests: DataFrame) -> DataFrame:
    """Register valid requests for new device names and return the outcome of every request.

    Device, metadata and cursor rows are committed atomically, so a device is never partially
    registered. A new ring needs no slot rows, because a missing row means an empty slot. Rejected
    requests are upserted into the ``refused_requests`` table.
    """
    txn = store.begin()
    state = StoreState(txn.base)
    validated = materialize(
        registration.validate_requests(requests, state.read("devices"))
    )
    existing = {key: state.read(table_name) for table_name, key in PRIMARY_KEYS.items()}
    new_registrations = materialize(
        registration.build_new_registrations(validated, existing)
    )

    _isolate_orphaned_rows(
        txn, *new_registrations.agg(F.min("devid"), F.max("devid")).first()
    )
    for table_name, key in PRIMARY_KEYS.items():
        txn.append(
            table_name,
            find_missing_rows(
                existing[key],
                conform_to_store_table(table_name, new_registrations),
                [key],
            ),
        )
    rejected = validated.filter("outcome <> 'registered'").drop("numrows")
    txn.upsert("refused_requests", rejected, ["request_id"]).commit()

    allocated = new_registrations.select("request_id", *ALLOCATED_COLUMNS)
    return validated.select("request_id", "devname", "outcome").join(
        allocated, "request_id", "left"
    )


def repair_registrations(store: RingStore) -> DataFrame:
    """Insert missing cursors and empty slots for devices with a ring size, and return the inserted rows."""
    txn = store.begin()
    tables = StoreState(txn.base).tables
    cursors = materialize(registration.build_missing_cursors(tables))
    slots = materialize(registration.missing_slots(tables))
    txn.append("ring_cursors", conform_to_store_table("ring_cursors", cursors))
    txn.append("ring_slots", conform_to_store_table("ring_slots", slots)).commit()
    inserted = cursors.withColumn("table_name", lit("ring_cursors")).unionByName(
        slots.withColumn("table_name", lit("ring_slots")), allowMissingColumns=True
    )
    return inserted.select("table_name", "devid", "rrid", "rrcid", "updatetime")


def _isolate_orphaned_rows(
    txn: Transaction, min_id: int | None, max_id: int | None
) -> None:
    """Prevent new devices from inheriting the orphaned rows of deleted devices whose ids they reuse.

    Orphaned rows are copied to ``<table>_leftovers`` and soft-deleted, so no table is rewritten.
    """
    if min_id is None:
        return
    state = StoreState(txn.base)
    id_predicate = f"devid BETWEEN {min_id} AND {max_id}"
    orphans = {
        name: state.read(name).filter(id_predicate)
        for name in ("device_metadata", "ring_cursors", "ring_slots")
    }
    affected_tables = reduce(
        DataFrame.union, (df.select(lit(name)) for name, df in orphans.items())
    )
    for (name,) in affected_tables.distinct().collect():
        txn.append(f"{name}_leftovers", orphans[name]).hide(name, id_predicate)
