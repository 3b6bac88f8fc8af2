"""Device-level and fleet-level analytics on status events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    max_by,
    sort_array,
    try_divide,
    when,
)

from fleetring.functions import times
from fleetring.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    interval_end_micros,
    to_micros,
    seconds_between,
)
from fleetring.operators.metrics import extract_metric_points
from fleetring.operators.status import DEVICE_STATE_KEY
from fleetring.scale import intervals
from fleetring.scale.blocks import Blocks
from fleetring.scale.scans import last_seen, previous, running_aggregate, scan
from fleetring.scale.scratch import materialize
from fleetring.scale.shuffles import repartition_by_keys
from fleetring.schemas import QUANTITY_KEY, SERIES_KEY


def current_states(flags: DataFrame, blocks: Blocks) -> DataFrame:
    """Return the latest known value per device and state, and the time since which it has been unchanged."""
    known_flags = flags.filter(isnotnull("active")).select(
        *DEVICE_STATE_KEY, "ts", "active"
    )
    with_previous = scan(
        known_flags, DEVICE_STATE_KEY, ["ts"], blocks, was=previous("active")
    )
    last_change = F.max(when(expr("active <> was"), col("ts")))
    return with_previous.groupBy(*DEVICE_STATE_KEY).agg(
        max_by("active", "ts").alias("active"),
        F.max("ts").alias("as_of"),
        coalesce(last_change, F.min("ts")).alias("since_ts"),
        last_change.isNotNull().alias("change_seen"),
    )


def compute_state_reliability(events: DataFrame) -> DataFrame:
    """Compute event counts, durations and mean time between starts per device and state."""
    duration = seconds_between("start_time", "end_time")
    span = seconds_between(F.min("start_time"), F.max("start_time"))
    return events.groupBy(*DEVICE_STATE_KEY).agg(
        count("*").alias("n_events"),
        count_if(isnull("end_time")).alias("n_open"),
        avg(duration).alias("mean_duration_s"),
        F.max(duration).alias("max_duration_s"),
        try_divide(span, count("*") - 1).alias("mean_between_s"),
    )


def state_daily_duration(
    bounded_events: DataFrame, blocks: Blocks | None = None
) -> DataFrame:
    """Compute the time each device spent in each state per UTC day.

    Events of one state overlap only when they share an end time, so the longest covers the others.
    Given the readings' ``blocks``, partitions are sized by row count; under skew, end time is added to the key.
    """
    if blocks:
        keys = [*DEVICE_STATE_KEY, "until_time"] if blocks.crowded else DEVICE_STATE_KEY
        bounded_events = repartition_by_keys(bounded_events, blocks.n_rows, *keys)
    start = to_micros("start_time")
    end = to_micros("until_time")
    day = col("day_index")
    daily_intervals = (
        bounded_events.withColumn(
            "day_index", explode(when(end > start, times.overlapping_days(start, end)))
        )
        .groupBy(*DEVICE_STATE_KEY, day, "until_time")
        .agg(
            F.max(times.day_overlap_micros(start, end, day)).alias("covered"),
            count("*").alias("n"),
        )
    )
    return daily_intervals.groupBy(
        *DEVICE_STATE_KEY, times.day_index_to_date(day).alias("day")
    ).agg(
        (F.sum("covered") / MICROS_PER_SECOND).alias("active_s"),
        F.sum("n").alias("n_events"),
    )


def assign_incidents(events: DataFrame, blocks: Blocks) -> DataFrame:
    """Add ``chain``, the start of the incident that each event belongs to."""
    return intervals.group_overlapping_intervals(
        events, ["devname"], "start_time", interval_end_micros("end_time"), blocks
    )


def device_incidents(events: DataFrame, blocks: Blocks) -> DataFrame:
    """Merge each device's overlapping or adjacent events into incidents, regardless of state."""
    incidents = (
        assign_incidents(events, blocks)
        .groupBy("devname", "chain")
        .agg(
            F.min("start_time").alias("start_time"),
            max_by("end_time", interval_end_micros("end_time")).alias("end_time"),
            count("*").alias("n_events"),
            sort_array(collect_set("state")).alias("states"),
        )
    )
    return incidents.drop("chain")


def count_concurrent_events(events: DataFrame) -> DataFrame:
    """Return the number of devices in each state at every timestamp where that number changes."""
    active_intervals = events.groupBy(*DEVICE_STATE_KEY, "end_time").agg(
        F.min("start_time").alias("start_time")
    )
    deltas = active_intervals.selectExpr(
        "state", "stack(2, start_time, 1, end_time, -1) AS (ts, delta)"
    )
    changes = materialize(
        deltas.dropna()
        .groupBy("state", "ts")
        .agg(F.sum("delta").alias("delta"))
        .filter("delta <> 0")
    )
    blocks = Blocks.measure(changes, ["state"], ["ts"]).lazy()
    running_counts = scan(
        changes, ["state"], ["ts"], blocks, n_devices=running_aggregate(F.sum, "delta")
    )
    return running_counts.select("state", "ts", "n_devices", "delta")


def flapping_states(
    events: DataFrame, blocks: Blocks, max_gap_s: int = 7200, min_events: int = 4
) -> DataFrame:
    """Find bursts of at least ``min_events`` events per device and state, starting at most ``max_gap_s`` apart."""
    gap_end = to_micros("start_time") + max_gap_s * MICROS_PER_SECOND
    sessionized = intervals.group_overlapping_intervals(
        events, DEVICE_STATE_KEY, "start_time", gap_end, blocks
    )
    bursts = sessionized.groupBy(*DEVICE_STATE_KEY, "chain").agg(
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        max_by("end_time", "start_time").alias("end_time"),
        count("*").alias("n_events"),
    )
    return bursts.filter(col("n_events") >= min_events).drop("chain")


def metrics_during_events(
    events: DataFrame, readings: DataFrame, blocks: Blocks
) -> DataFrame:
    """Aggregate each of a device's series over each event, and include its last value before the event.

    Points between two consecutive event boundaries all belong to the same events. Without skew, a device
    is in one partition, so each such segment is pre-aggregated there and its points are never shuffled.
    """
    event_ranges = intervals.add_range_bounds(
        materialize(events.drop("status")),
        to_micros("start_time"),
        interval_end_micros("end_time"),
    )
    segment_cols = [] if blocks.crowded else ["stretch"]
    if segment_cols:
        boundaries = event_ranges.select(
            "devname", explode(array("start_time", "end_time")).alias("border")
        ).dropna()
        combined = readings.unionByName(
            boundaries.withColumn("ts", col("border")), allowMissingColumns=True
        )
        combined = blocks.gather(combined, "devname")
        segmented = scan(
            combined, ["devname"], ["ts", "border"], blocks, stretch=last_seen("border")
        )
        readings = segmented.filter(isnull("border"))
    points = extract_metric_points(readings, *segment_cols)
    partial_stats = intervals.compute_range_statistics(
        event_ranges, points, ["devname"], SERIES_KEY, blocks, together=segment_cols
    )
    by_event = partial_stats.groupBy(*DEVICE_STATE_KEY, "start_time", *QUANTITY_KEY)
    return by_event.agg(*intervals.merge_range_statistics()).drop("min_value")


def fault_free_means(
    readings: DataFrame,
    events: DataFrame,
    blocks: Blocks,
    states: Sequence[str] = ("sensor_fault", "warming_up"),
    settling_s: int = 600,
) -> DataFrame:
    """Compute daily means with and without values measured during ``states`` or ``settling_s`` after them.

    Faults are unioned with the readings in time order, and a running maximum forward-fills the exclusion end.
    """
    faults = events.filter(col("state").isin(*states)).select(
        "devname",
        col("start_time").alias("ts"),
        (interval_end_micros("end_time") + settling_s * MICROS_PER_SECOND).alias(
            "reach"
        ),
    )
    combined = blocks.gather(
        readings.unionByName(faults, allowMissingColumns=True), "devname"
    )
    with_exclusion_end = scan(
        combined,
        ["devname"],
        ["ts", "reach"],
        blocks,
        reached=running_aggregate(F.max, "reach"),
    )
    is_excluded = (col("reached") > to_micros("ts")).eqNullSafe(True)
    points = extract_metric_points(
        with_exclusion_end.filter(isnull("reach")).withColumn("excluded", is_excluded),
        "excluded",
    )
    return points.groupBy(*SERIES_KEY, times.utc_day("ts").alias("day")).agg(
        count("*").alias("n_points"),
        count_if("excluded").alias("n_excluded"),
        avg("value").alias("raw_mean"),
        avg(when(~col("excluded"), col("value"))).alias("clean_mean"),
    )


def count_state_follow_ups(
    events: DataFrame, within_s: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Count, fleet-wide, how often one state is followed by another on the same device within ``within_s``."""
    starts = materialize(events.select(*DEVICE_STATE_KEY, "start_time"))
    blocks = Blocks.measure(starts, DEVICE_STATE_KEY, ["start_time"]).lazy()
    # Look back no further than the same state's previous start, so only the earliest follow-up matches.
    lookback_ranges = intervals.add_range_bounds(
        scan(
            starts,
            DEVICE_STATE_KEY,
            ["start_time"],
            blocks,
            since=previous("start_time"),
        ),
        greatest(
            to_micros("since"), to_micros("start_time") - within_s * MICROS_PER_SECOND
        ),
        to_micros("start_time"),
    ).select("devname", col("state").alias("next_state"), "range_from", "range_to")
    follow_up_stats = (
        intervals.overlap_join(
            lookback_ranges,
            intervals.add_instant_bounds(starts, "start_time"),
            ["devname"],
            DEVICE_STATE_KEY,
            blocks,
        )
        .filter("state <> next_state")
        .groupBy("state", "next_state")
        .agg(
            count("*").alias("n_followed"),
            avg(expr("range_to - item_from") / MICROS_PER_SECOND).alias("mean_delay_s"),
        )
    )
    totals = starts.groupBy("state").agg(count("*").alias("n_first"))
    return follow_up_stats.join(totals, "state").select(
        col("state").alias("first_state"),
        "next_state",
        "n_first",
        "n_followed",
        expr("n_followed / n_first").alias("followed_share"),
        "mean_delay_s",
    )
