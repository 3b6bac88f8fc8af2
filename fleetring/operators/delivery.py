"""Device delivery metrics: inactivity, completeness, late arrivals and reporting sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from fleetring.functions.integers import as_long, floor_div
from fleetring.functions.slots import elapsed_slots
from fleetring.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    to_micros,
    period_index,
    seconds_between,
    utc_day,
)
from fleetring.operators.admission import add_latest_arrival
from fleetring.scale.blocks import Blocks
from fleetring.scale.intervals import group_overlapping_intervals
from fleetring.scale.joins import as_of
from fleetring.scale.medians import describe_groups
from fleetring.scale.scans import previous, scan
from fleetring.scale.scratch import materialize


def find_silent_devices(
    rings_df: DataFrame,
    admitted_df: DataFrame,
    feed_df: DataFrame,
    min_missed_slots: int = 3,
) -> DataFrame:
    """Return ready devices that have missed at least ``min_missed_slots`` as of the feed's latest arrival.

    ``history_at_risk`` is true if the next reading would clear the device's entire ring buffer.
    """
    last_arrival_df = admitted_df.groupBy("devid").agg(
        F.max("arrival_ts").alias("heard")
    )
    max_arrival_ts = feed_df.agg(F.max("arrival_ts")).scalar()
    is_at_risk = col("missed_slots") >= col("numrows")
    return (
        rings_df.filter("ready")
        .join(last_arrival_df, "devid", "left")
        .withColumn("last_seen", coalesce("heard", "cursor_time"))
        .withColumn(
            "missed_slots", elapsed_slots("last_seen", max_arrival_ts, "interval_s")
        )
        .filter(col("missed_slots") >= min_missed_slots)
        .select(
            "devid",
            "devname",
            "last_seen",
            "missed_slots",
            is_at_risk.alias("history_at_risk"),
        )
    )


def compute_daily_completeness(
    rings_df: DataFrame, admitted_df: DataFrame
) -> DataFrame:
    """Return the fraction of expected intervals with a reading, per ready device and feed day."""
    device_day_key = ["devid", "day"]
    arrivals_df = materialize(
        admitted_df.groupBy("devid", "interval_s", "arrival_ts").count()
    )
    arrivals_df = arrivals_df.withColumn("day", utc_day("arrival_ts"))
    blocks = Blocks.measure(arrivals_df, device_day_key, ["arrival_ts"])
    lagged_df = scan(
        arrivals_df,
        device_day_key,
        ["arrival_ts"],
        blocks,
        since=previous("arrival_ts"),
    )
    gap_stats_df = describe_groups(
        lagged_df,
        device_day_key,
        seconds_between("since", "arrival_ts"),
        not blocks.crowded,
    )

    interval_index = floor_div(
        pmod(to_micros("arrival_ts"), SECONDS_PER_DAY * MICROS_PER_SECOND),
        as_long("interval_s") * MICROS_PER_SECOND,
    )
    delivered_df = arrivals_df.groupBy(*device_day_key).agg(
        F.sum("count").alias("n_readings"),
        count_distinct(interval_index).alias("n_covered"),
    )
    feed_days = arrivals_df.agg(collect_set("day")).scalar()
    expected_df = rings_df.filter("ready").select(
        "devid",
        explode(feed_days).alias("day"),
        (-floor_div(-SECONDS_PER_DAY, "interval_s")).alias("n_expected"),
    )
    return (
        expected_df.join(delivered_df, device_day_key, "left")
        .join(gap_stats_df, device_day_key, "left")
        .fillna(0, subset=["n_readings", "n_covered"])
        .select(
            *device_day_key,
            "n_readings",
            "n_expected",
            "n_covered",
            (col("n_covered") / col("n_expected")).alias("completeness"),
            col("median_value").alias("median_gap_s"),
        )
    )


def compute_ring_fidelity(slotted_df: DataFrame) -> DataFrame:
    """Return each device's overwritten, expired and retained reading counts and maximum timestamp drift.

    Many overwritten readings or a large drift mean that a device isn't reporting at its registered interval.
    """
    # A reading's timestamp error in the history is the latest reading's slot offset minus its own.
    slot_offset = (
        to_micros("arrival_ts") - col("tick") * col("interval_s") * MICROS_PER_SECOND
    )
    retained_offset = when(col("retained"), slot_offset)
    latest_offset = max_by(slot_offset, "arrival_ts")
    n_ticks = count_if(col("step") > 0) + (F.min("tick") == F.min("cursor_tick")).cast(
        "int"
    )
    max_drift = greatest(
        F.max(retained_offset) - latest_offset, latest_offset - F.min(retained_offset)
    )
    return slotted_df.groupBy("devid", "devname").agg(
        count("*").alias("n_readings"),
        (count("*") - n_ticks).alias("n_overwritten"),
        (n_ticks - count_if("retained")).alias("n_expired"),
        count_if("retained").alias("n_retained"),
        (max_drift / MICROS_PER_SECOND).alias("max_drift_s"),
    )


def summarize_late_arrivals(feed_df: DataFrame) -> DataFrame:
    """Return duplicate and out-of-order row counts per ``devname``, with median and maximum lateness."""
    named_df = feed_df.filter(isnotnull("devname"))
    blocks = Blocks.measure(named_df, ["devname"], ["seq"])
    deduplicated_df = (
        blocks.gather(named_df, "devname")
        .groupBy("devname", "seq", "arrival_ts")
        .count()
    )
    arrivals_df = blocks.share(add_latest_arrival(deduplicated_df, blocks))
    lateness = seconds_between("arrival_ts", "latest_arrival")
    late_stats_df = describe_groups(
        arrivals_df.filter(lateness > 0), ["devname"], lateness, not blocks.crowded
    )
    row_counts_df = arrivals_df.groupBy("devname").agg(
        F.sum("count").alias("n_rows"), F.sum(col("count") - 1).alias("n_repeats")
    )
    return row_counts_df.join(late_stats_df, "devname", "left").select(
        *row_counts_df.columns,
        coalesce("n_points", lit(0)).alias("n_late"),
        col("median_value").alias("median_late_s"),
        col("max_value").alias("max_late_s"),
    )


def build_partial_sessions(feed_df: DataFrame, max_gap_s: int) -> DataFrame:
    """Pre-aggregate rows by ``devname`` and tumbling window of ``max_gap_s``, which cannot span two sessions."""
    grouped_by_period = feed_df.filter(isnotnull("devname")).groupBy(
        "devname", period_index("arrival_ts", max_gap_s).alias("period")
    )
    return grouped_by_period.agg(
        F.min("arrival_ts").alias("first_ts"),
        F.max("arrival_ts").alias("last_ts"),
        count("*").alias("n_rows"),
    ).drop("period")


def merge_sessions(sessions_df: DataFrame, max_gap_s: int) -> DataFrame:
    """Merge partial or existing sessions with the same ``devname`` that are at most ``max_gap_s`` apart."""
    blocks = Blocks.measure(sessions_df, ["devname"], ["first_ts"])
    timeout_micros = to_micros("last_ts") + max_gap_s * MICROS_PER_SECOND
    sessionized_df = group_overlapping_intervals(
        sessions_df, ["devname"], "first_ts", timeout_micros, blocks
    )
    return (
        sessionized_df.groupBy("devname", "chain")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_rows").alias("n_rows"),
        )
        .drop("chain")
    )


def match_nearest_deliveries(
    lines_df: DataFrame, deliveries_df: DataFrame, tolerance_s: int
) -> DataFrame:
    """Add the ``seq`` and ``lag_s`` of the delivery nearest in time with the same ``content`` as each line.

    Both are null if no delivery is within the tolerance. Ties are broken by the lowest ``seq``.
    """
    lookup_df = deliveries_df.groupBy(
        "content", col("arrival_ts").alias("landed_ts")
    ).agg(F.min("seq").alias("seq"))
    candidates = []
    for side in ("before", "after"):
        lag = seconds_between(f"{side}.landed_ts", "landed_ts")
        candidate = struct(
            F.abs(lag).alias("distance"), col(f"{side}.seq"), lag.alias("lag_s")
        )
        candidates.append(when(F.abs(lag) <= tolerance_s, candidate))
    matched_df = as_of(lines_df, lookup_df, ["content"], "landed_ts").withColumn(
        "best", least(*candidates)
    )
    return matched_df.select(*lines_df.columns, "best.seq", "best.lag_s")
