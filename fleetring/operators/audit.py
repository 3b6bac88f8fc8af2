"""Integrity checks for a store, whose tables have no foreign key constraints."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)

from fleetring.functions.slots import is_slot_in_range, has_valid_capacity
from fleetring.operators.rings import StoreTables, get_lowest_per_key
from fleetring.scale.joins import salted_join


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its number of rows, devices, payloads and payload bytes."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        payload_size = (
            octet_length("datastring") if "datastring" in df.columns else lit(None)
        )
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            count_distinct("devid").alias("n_devices"),
            count(payload_size).alias("n_payloads"),
            coalesce(F.sum(payload_size.cast("long")), lit(0)).alias("payload_bytes"),
        )

    return reduce(
        DataFrame.union, (summarize_table(name, df) for name, df in tables.items())
    )


def audit_store(tables: StoreTables) -> DataFrame:
    """Return one row per device and problem with its count. A consistent store returns no rows.

    Ring buffer checks apply only to devices with a valid capacity. Rows whose ``devid`` is not in
    the devices table are reported only as ``orphan_rows``.
    """
    metadata_df = get_lowest_per_key(tables.metadata, "devid", "dmid")
    name_counts_df = tables.devices.groupBy("devname").agg(count("*").alias("n_named"))
    device_stats_df = (
        salted_join(
            tables.devices, name_counts_df, ["devname"], "left", salt_by="devid"
        )
        .join(metadata_df, "devid", "left")
        .join(
            _count_slot_positions(tables.cursors, metadata_df, "cursors"),
            "devid",
            "left",
        )
        .join(
            _count_slot_positions(tables.slots, metadata_df, "slots"), "devid", "left"
        )
    )
    ring_checks = {
        "cursor_outside": expr("cursors.rows - cursors.inside"),
        "missing_slots": expr("numrows - coalesce(slots.positions, 0)"),
        "repeated_slots": expr("slots.inside - slots.positions"),
        "stray_slots": expr("slots.rows - slots.inside"),
    }
    checks = {
        "shared_name": col("n_named") - 1,
        "no_metadata": isnull("dmid"),
        "no_cursor": isnull("cursors"),
        "extra_cursors": col("cursors.rows") - 1,
        "bad_capacity": ~has_valid_capacity(),
        **{
            name: when(has_valid_capacity(), check)
            for name, check in ring_checks.items()
        },
    }
    problem_counts_df = device_stats_df.select(
        "devid", *(check.cast("long").alias(name) for name, check in checks.items())
    )
    problems_df = problem_counts_df.unpivot(
        "devid", list(checks), "problem", "n"
    ).filter("n > 0")
    return problems_df.unionByName(_count_orphans(tables))


def _count_slot_positions(
    df: DataFrame, metadata_df: DataFrame, output_col: str
) -> DataFrame:
    """Return a struct per device counting all ``rows``, in-range rows (``inside``) and their distinct ``positions``."""
    position_counts_df = df.groupBy("devid", "rrid").count()
    counts = struct(
        F.sum("count").alias("rows"),
        F.sum(when(is_slot_in_range(), col("count")).otherwise(0)).alias("inside"),
        count_if(is_slot_in_range()).alias("positions"),
    )
    joined_df = salted_join(
        position_counts_df, metadata_df, ["devid"], "left", salt_by="rrid"
    )
    return joined_df.groupBy("devid").agg(counts.alias(output_col))


def _count_orphans(tables: StoreTables) -> DataFrame:
    device_id_dfs = (
        df.select("devid") for df in (tables.metadata, tables.cursors, tables.slots)
    )
    return (
        reduce(DataFrame.union, device_id_dfs)
        .filter(isnotnull("devid"))
        .groupBy("devid")
        .agg(lit("orphan_rows").alias("problem"), count("*").alias("n"))
        .join(tables.devices, "devid", "left_anti")
    )
