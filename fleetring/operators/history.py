"""Build and merge payload histories with the schema ``(updatetime, datastring, devname)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, isnotnull, isnull, when

from fleetring.functions import strict_json
from fleetring.functions.slots import slot_age, slot_time
from fleetring.operators.decoding import decode_payloads
from fleetring.operators.framing import split_lines
from fleetring.operators.rings import StoreTables, attach_device_context
from fleetring.operators.status import status_events
from fleetring.scale.blocks import Blocks
from fleetring.scale.joins import salted_join
from fleetring.scale.scratch import materialize
from fleetring.sources.tables import spread

HISTORY_COLUMNS = ["updatetime", "datastring", "devname"]


def get_timestamped_slots(
    tables: StoreTables, slot_seconds: int | None = None
) -> DataFrame:
    """Return the history without deduplication, for consumers that tolerate duplicate rows."""
    return _get_slots_with_updatetime(tables, slot_seconds).select(*HISTORY_COLUMNS)


def unroll_ring(tables: StoreTables, slot_seconds: int | None = None) -> DataFrame:
    """Return the deduplicated retained history, timestamping each payload by its offset from the cursor.

    ``slot_seconds`` overrides the devices' intervals, for rings written at one fixed slot width.
    """
    return tables.distinct(
        _get_slots_with_updatetime(tables, slot_seconds), *HISTORY_COLUMNS
    )


def build_history_blocks(tables: StoreTables) -> Blocks:
    """Compute time blocks for skewed device names. Empty slots are counted too, to avoid reading payloads."""
    slots = tables.places.filter(isnotnull("devname"))
    timestamped = slots.withColumn(
        "updatetime", slot_time("cursor_time", slot_age("rrid", "cursor_rrid"))
    )
    return Blocks.measure(timestamped, ["devname"], ["updatetime"])


def get_retained_events(tables: StoreTables) -> DataFrame:
    """Return the status events in the retained history."""
    return status_events(get_timestamped_slots(tables), build_history_blocks(tables))


def sort_history(history: DataFrame) -> DataFrame:
    return history.orderBy(asc_nulls_last("devname"), asc_nulls_last("updatetime"))


def merge_histories(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Union both sources and deduplicate by device name, time and JSON value, keeping each source's first id.

    Normalization is slow and grouping holds the payloads in memory, so both are applied only where a
    device name has multiple payloads at the same timestamp.
    """
    parsed_lines = split_lines(lines).select(
        "line_id", "devname", "datastring", "landed_ts"
    )
    combined = (
        feed.withColumnRenamed("arrival_ts", "updatetime")
        .unionByName(
            parsed_lines.withColumnRenamed("landed_ts", "updatetime"),
            allowMissingColumns=True,
        )
        .filter(isnotnull("devname"))
    )
    key_cols = ["devname", "updatetime"]
    duplicate_keys = materialize(
        combined.groupBy(*key_cols).count().filter("count > 1")
    )
    with_ids = spread(combined).withColumn("id", coalesce("seq", "line_id"))
    with_counts = salted_join(
        with_ids,
        duplicate_keys,
        key_cols,
        "left",
        salt_by="id",
        blocks=Blocks.measure(combined, key_cols),
    )
    is_unique = isnull("count") & isnotnull("updatetime")
    unique_rows, dedup_candidates = (
        decode_payloads(with_counts.filter(condition), "datastring")
        for condition in (is_unique, ~is_unique)
    )
    payload = col("datastring")
    return (
        strict_json.with_variant_envelope(
            dedup_candidates, when(isnotnull("count"), payload)
        )
        .withColumn(
            "datastring", coalesce(strict_json.normalized("datastring"), payload)
        )
        .groupBy(*key_cols, "datastring")
        .agg(F.min("seq").alias("first_seq"), F.min("line_id").alias("first_line_id"))
        .union(unique_rows.select(*key_cols, "datastring", "seq", "line_id"))
    )


def _get_slots_with_updatetime(
    tables: StoreTables, slot_seconds: int | None
) -> DataFrame:
    slots = attach_device_context(tables)
    return (
        slots.withColumn("updatetime", slot_time("cursor_time", "age", slot_seconds))
        if slot_seconds
        else slots
    )
