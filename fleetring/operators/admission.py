"""Feed validation: deduplicate rows, resolve their devices and assign reject reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from fleetring.functions import strict_json
from fleetring.operators.decoding import parse_payloads
from fleetring.operators.framing import split_lines, stamp_arrival
from fleetring.operators.rings import get_lowest_per_key
from fleetring.scale.blocks import Blocks, deduplicate_by_key
from fleetring.scale.joins import salted_join
from fleetring.scale.scans import running_aggregate, scan


def delivery_key(feed_df: DataFrame) -> list[str]:
    """Return the feed's key columns: ``seq``, plus ``record_no`` for multi-record deliveries."""
    return [name for name in ("seq", "record_no") if name in feed_df.columns]


def deduplicate_feed(
    feed_df: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Deduplicate the feed by delivery key.

    If ``feed_df`` is expensive to count, pass the ``source_df`` it was filtered from to measure instead.
    """
    key_cols = delivery_key(feed_df)
    if feed_df.isStreaming:
        return feed_df.dropDuplicates(key_cols)
    return deduplicate_by_key(
        feed_df,
        key_cols,
        Blocks.measure(feed_df if source_df is None else source_df, key_cols),
    )


def validate_payloads(feed_df: DataFrame) -> DataFrame:
    """Add a ``verdict`` and, for strict JSON, the ``root_type`` and the ``normalized`` text."""
    payload = col("datastring")
    is_valid = isnotnull("envelope")
    return strict_json.with_variant_envelope(feed_df, payload).select(
        *feed_df.columns,
        _payload_reject_reason(is_valid).otherwise("valid").alias("verdict"),
        when(is_valid, strict_json.root_type(payload)).alias("root_type"),
        strict_json.normalized("datastring").alias("normalized"),
    )


def resolve_devices(
    df: DataFrame,
    devices_df: DataFrame,
    id_column: str = "seq",
    blocks: Blocks | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Left join each row to the first device (lowest ``devid``) registered under its ``devname``.

    Set ``gathered`` if ``blocks.gather`` has already partitioned ``df``. The devices are then
    co-partitioned with it, which avoids shuffling ``df`` again.
    """
    lookup_df = get_lowest_per_key(devices_df, "devname", "devid")
    lookup_df = blocks.gather(lookup_df, "devname") if gathered else lookup_df
    return salted_join(
        df, lookup_df, ["devname"], "left", salt_by=id_column, blocks=blocks
    )


def validate_feed(
    feed_df: DataFrame,
    rings_df: DataFrame,
    blocks: Blocks | None = None,
    keep_payloads: bool = False,
) -> DataFrame:
    """Return each distinct feed row with its device's ring state and a reject ``reason``, null if admitted.

    The first matching reason applies: the row's ``defect`` (if the feed has that column),
    ``null_payload``, ``invalid_json``, ``unknown_device``, ``not_ready``, then ``late`` (older than
    the stored cursor).

    Payloads are validated on the map side and dropped by default to avoid shuffling them.
    """
    blocks = blocks or Blocks.measure(feed_df, ["devname"])
    validated_df = _validate_payloads(feed_df, blocks)
    validated_df = validated_df if keep_payloads else validated_df.drop("datastring")
    return _validate_devices(
        blocks.gather(validated_df, "devname").distinct(),
        rings_df,
        blocks,
        gathered=True,
    )


def rejects(feed_df: DataFrame, rings_df: DataFrame, blocks: Blocks) -> DataFrame:
    """Return the rows that ``validate_feed`` rejects, with their payloads."""
    return deduplicate_feed(
        filter_rejected(
            _validate_devices(_validate_payloads(feed_df, blocks), rings_df, blocks)
        ),
        feed_df,
    )


def filter_admitted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(isnull("reason")).drop("reason")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(isnotnull("reason"))


def with_payloads(df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Add each row's ``datastring`` by joining back to the feed on the delivery key."""
    key_cols = delivery_key(feed_df)
    return df.join(deduplicate_feed(feed_df.select(*key_cols, "datastring")), key_cols)


def add_latest_arrival(df: DataFrame, blocks: Blocks) -> DataFrame:
    """Add ``latest_arrival``, the maximum ``arrival_ts`` of earlier deliveries with the same ``devname``.

    ``blocks`` must be split by ``seq``.
    """
    running_max = running_aggregate(F.max, "arrival_ts", strictly=True)
    return scan(df, ["devname"], delivery_key(df), blocks, latest_arrival=running_max)


def validate_lines(lines_df: DataFrame, devices_df: DataFrame) -> DataFrame:
    """Split feed lines and resolve their devices. ``outcome`` is ``staged`` or the reject reason."""
    fields_df = stamp_arrival(split_lines(lines_df), col("landed_ts"))
    blocks = Blocks.measure(fields_df, ["devname"])
    resolved_df = resolve_devices(
        parse_payloads(fields_df), devices_df, "line_id", blocks
    )
    reject_reason = _payload_reject_reason(col("is_json")).when(
        isnull("devid"), "unknown_device"
    )
    return resolved_df.withColumn(
        "outcome", coalesce("defect", reject_reason, lit("staged"))
    ).drop("defect", "is_json")


def _validate_payloads(feed_df: DataFrame, blocks: Blocks) -> DataFrame:
    defect = col("defect") if "defect" in feed_df.columns else lit(None)
    reason = coalesce(defect, _payload_reject_reason(col("is_json"))).alias("reason")
    passthrough_cols = [
        name
        for name in ("devname", "datastring", "arrival_ts", "origin")
        if name in feed_df.columns
    ]
    return parse_payloads(blocks.spread(feed_df, "devname")).select(
        *delivery_key(feed_df), *passthrough_cols, reason
    )


def _validate_devices(
    df: DataFrame, rings_df: DataFrame, blocks: Blocks, gathered: bool = False
) -> DataFrame:
    reject_reason = (
        when(isnull("devid"), "unknown_device")
        .when(~col("ready"), "not_ready")
        .when(col("arrival_ts") < col("cursor_time"), "late")
    )
    resolved_df = resolve_devices(
        df, rings_df.drop("serialnum", "dmid"), blocks=blocks, gathered=gathered
    )
    return resolved_df.withColumn("reason", coalesce("reason", reject_reason))


def _payload_reject_reason(is_json: Column) -> Column:
    return when(isnull("datastring"), "null_payload").when(~is_json, "invalid_json")
