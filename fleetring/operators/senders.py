"""Identify the individual collectors that send under a shared device name.

A device's boot time is derived from its uptime counter and stays constant, apart from delivery
delays, until it restarts. The boot time, sensors and masks together form the device's fingerprint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_min,
    col,
    count,
    explode,
    flatten,
    isnotnull,
    isnull,
    least,
    lit,
    map_entries,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    try_subtract,
    unhex,
    when,
)

from fleetring.functions.integers import floor_div
from fleetring.functions.times import to_micros
from fleetring.operators.decoding import decode_payloads
from fleetring.operators.framing import DEFAULT_NAME
from fleetring.operators.rings import get_lowest_per_key
from fleetring.scale.blocks import Blocks
from fleetring.scale.joins import as_of, salted_join
from fleetring.scale.scans import last_seen, previous, scan
from fleetring.scale.scratch import materialize
from fleetring.sources.tables import spread

CELL_KEY = ["signature", "cell"]


def extract_sender_fingerprints(
    primary_feed: DataFrame, secondary_feed: DataFrame, devname: str = DEFAULT_NAME
) -> DataFrame:
    """Return the ``boot_ms`` and ``signature`` of each valid row sent under ``devname``.

    Rows are deduplicated by ``seq``, with ``primary_feed`` taking precedence.
    """
    combined = primary_feed.withColumn("rank", lit(1)).unionByName(
        secondary_feed.withColumn("rank", lit(2))
    )
    decoded = decode_payloads(
        spread(combined.filter(col("devname") == devname)), "masks", "sensors"
    )
    uptime_ms = array_min(
        F.filter(flatten("sensors.data")["timemillis"], lambda millis: millis >= 0)
    )
    boot_ms = try_subtract(floor_div(to_micros("arrival_ts"), 1000), uptime_ms)
    fingerprints = decoded.select(
        "seq",
        "rank",
        "arrival_ts",
        boot_ms.alias("boot_ms"),
        _payload_signature().alias("signature"),
    )
    return get_lowest_per_key(fingerprints, "seq", "rank").drop("rank")


def _payload_signature() -> Column:
    """Return a SHA-256 digest of the set of sensors that have measurements and the set of masks."""
    sensors_with_data = F.filter("sensors", lambda entry: size(entry["data"]) > 0)
    sensors = sort_array(array_distinct(array_compact(sensors_with_data["sensor"])))
    masks = when(size("masks") > 0, sort_array(map_entries("masks")))
    return unhex(
        sha2(to_json(struct(sensors.alias("sensors"), masks.alias("masks"))), 256)
    )


def assign_sender_ids(
    fingerprints: DataFrame, tolerance_ms: int = 10_000, min_rows: int = 5
) -> DataFrame:
    """Assign each fingerprint a ``sender_id`` and record the match type in ``basis``.

    Rows with the same signature form a cluster when consecutive boot times are within the tolerance.
    A cluster of at least ``min_rows`` rows is ``linked`` to a sender identified by its lowest ``seq``.
    Any other row takes the sender of the ``nearest`` linked row within the tolerance, or is ``unknown``.

    Boot times are bucketed into cells as wide as the tolerance. Rows with the same signature and
    cell always belong to the same cluster, so only cells need to be compared.
    """
    fingerprints = materialize(
        fingerprints.withColumn("cell", floor_div("boot_ms", tolerance_ms))
    )
    with_boot_time = fingerprints.filter(isnotnull("boot_ms"))
    clustered = materialize(
        salted_join(
            with_boot_time,
            _map_cells_to_senders(with_boot_time, tolerance_ms, min_rows),
            CELL_KEY,
            "left",
            salt_by="seq",
        )
    )
    linked = clustered.filter(isnotnull("sender_id")).withColumn("basis", lit("linked"))

    sender_lookup = linked.groupBy("boot_ms").agg(F.min("sender_id").alias("sender_id"))
    # Replicate each lookup row to both adjacent cells so that every cell can be searched independently.
    cell = floor_div("boot_ms", tolerance_ms)
    sender_lookup = sender_lookup.withColumn(
        "cell", explode(sequence(cell - 1, cell + 1))
    )
    candidates = []
    for side in ("before", "after"):
        distance = F.abs(col("boot_ms") - col(f"{side}.boot_ms"))
        candidates.append(
            when(
                distance <= tolerance_ms,
                struct(distance.alias("distance"), f"{side}.sender_id"),
            )
        )
    unlinked = as_of(
        clustered.filter(isnull("sender_id")), sender_lookup, ["cell"], "boot_ms"
    )
    unlinked = unlinked.withColumn("sender_id", least(*candidates)["sender_id"])
    unlinked = unlinked.withColumn(
        "basis", when(isnotnull("sender_id"), "nearest")
    ).select(*linked.columns)

    combined = linked.union(unlinked).unionByName(
        fingerprints.filter(isnull("boot_ms")), allowMissingColumns=True
    )
    return combined.fillna({"basis": "unknown"}).select(
        "seq", "arrival_ts", "boot_ms", "sender_id", "basis"
    )


def _map_cells_to_senders(
    fingerprints: DataFrame, tolerance_ms: int, min_rows: int
) -> DataFrame:
    cells = materialize(
        fingerprints.groupBy(*CELL_KEY).agg(
            F.min("boot_ms").alias("earliest"),
            F.max("boot_ms").alias("latest"),
            F.min("seq").alias("seq"),
            count("*").alias("n_traces"),
        )
    )
    window_args = (
        ["signature"],
        ["cell"],
        Blocks.measure(cells, ["signature"], ["cell"]),
    )
    within_tolerance = try_subtract("earliest", "reached") <= tolerance_ms
    cluster_start = when(within_tolerance, None).otherwise(col("cell"))
    clustered = materialize(
        scan(
            scan(cells, *window_args, reached=previous("latest")),
            *window_args,
            chain=last_seen(cluster_start),
        )
    )
    sender_id = when(F.sum("n_traces") >= min_rows, F.min("seq")).alias("sender_id")
    senders = clustered.groupBy("signature", "chain").agg(sender_id).dropna()
    return salted_join(
        clustered, senders, ["signature", "chain"], salt_by="cell"
    ).select(*CELL_KEY, "sender_id")
