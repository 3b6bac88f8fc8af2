"""Batch queries for dashboard panel series and annotations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least

from fleetring.functions.integers import as_long, floor_div
from fleetring.functions.times import (
    MICROS_PER_SECOND,
    interval_end_micros,
    to_micros,
    period_start,
)
from fleetring.operators.status import DEVICE_STATE_KEY
from fleetring.scale import intervals
from fleetring.scale.blocks import Blocks
from fleetring.scale.joins import salted_join
from fleetring.schemas import SERIES_KEY


def panel_series(panels: DataFrame, points: DataFrame, blocks: Blocks) -> DataFrame:
    """Aggregate each panel's metric over its time range into buckets of ``bucket_s`` seconds."""
    join_keys = ["devname", "metric"]
    ranges = _add_time_ranges(panels.dropna().filter("bucket_s >= 1"))
    requested_points = salted_join(
        points,
        ranges.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
        salt_by="ts",
        blocks=blocks,
    )
    bucket_micros = as_long("bucket_s") * MICROS_PER_SECOND
    bucket = floor_div("item_from", bucket_micros)
    in_one_bucket = bucket == floor_div(col("item_to") - 1, bucket_micros)
    partial_stats = intervals.compute_range_statistics(
        ranges, requested_points, join_keys, SERIES_KEY, blocks, in_one_bucket
    )
    by_bucket = partial_stats.groupBy(
        "panel_id",
        "sensorname",
        "unit",
        period_start(bucket, "bucket_s").alias("bucket_start"),
    )
    return by_bucket.agg(*intervals.merge_range_statistics()).drop("value_before")


def panel_annotations(
    panels: DataFrame, events: DataFrame, blocks: Blocks
) -> DataFrame:
    """Return the events that overlap each panel's time range, with display bounds clipped to that range."""
    ranges = _add_time_ranges(
        panels.select("panel_id", "devname", "from_ts", "to_ts").dropna()
    )
    event_intervals = events.withColumns(
        {
            "item_from": to_micros("start_time"),
            "item_to": interval_end_micros("end_time"),
        }
    )
    return intervals.overlap_join(
        ranges, event_intervals, ["devname"], DEVICE_STATE_KEY, blocks
    ).select(
        "panel_id",
        "state",
        "start_time",
        "end_time",
        "status",
        greatest("start_time", "from_ts").alias("shown_from"),
        least("end_time", "to_ts").alias("shown_to"),
    )


def _add_time_ranges(panels: DataFrame) -> DataFrame:
    return intervals.add_range_bounds(
        panels.filter("from_ts < to_ts"), to_micros("from_ts"), to_micros("to_ts")
    )
