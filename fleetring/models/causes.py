"""Rank the likely root causes of incidents.

A *signal* is a notable device-level or fleet-wide event, such as a restart. Any signal in the hour
before an incident is a candidate cause. Its *lift* is how much more often it precedes incidents of
that kind, across the fleet, than it precedes an arbitrary time bucket with readings. Candidates are
scored by the fraction of their occurrences not explained by chance, decayed by their age.

Signals use only data available at the time: values are compared with their own history, and a fleet
event must have been started by other devices.

The results show association, not causation. Signals are aggregated to one row per device and
15-minute bucket, so the number of candidates doesn't grow with a device's reporting rate.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    timestamp_micros,
    when,
)

from fleetring.functions.times import (
    SECONDS_PER_HOUR,
    to_micros,
    period_index,
    seconds_between,
)
from fleetring.operators.diagnostics import extract_uptimes
from fleetring.operators.events import assign_incidents
from fleetring.operators.readings import ReadingLog
from fleetring.operators.status import DEVICE_STATE_KEY
from fleetring.scale.blocks import Blocks
from fleetring.scale.joins import broadcast_if_small, salted_join
from fleetring.scale.scans import previous, running_aggregate, scan
from fleetring.scale.scratch import materialize
from fleetring.schemas import SERIES_KEY

TIME_BUCKET_S = 900
LOOKBACK_BUCKETS = 4
SIGNAL_KEY = ["cause", "subject"]
INCIDENT_KEY = ["devname", "start_time"]
# Thresholds for jumps (in multiples of a series' mean absolute step) and outliers (in standard deviations).
JUMP_STEPS = 5
OUTLIER_SIGMAS = 2
MIN_BASELINE_POINTS = 8
# A fleet event needs at least this many devices entering a state in one bucket, and well above the baseline count.
MIN_FLEET_DEVICES = 3
FLEET_SIGMAS = 3
# Additive smoothing for the observed and expected counts, so that rare coincidences get little lift.
PRIOR_COUNT = 2
# A signal is significant only if its observed count exceeds the expected count by this many standard deviations.
MIN_EXCESS_SIGMAS = 3


def explain_incidents(log: ReadingLog) -> DataFrame:
    """Return one row per incident and likely cause, with a ``rank``; incidents with none get an ``unexplained`` row."""
    flag_changes = log.flag_changes()
    events = materialize(flag_changes.events())
    incident_parts = (
        assign_incidents(*part) for part in log.blocks.separate(events, ["devname"])
    )
    incidents = materialize(
        reduce(DataFrame.unionByName, incident_parts)
        .groupBy("devname", col("chain").alias("start_time"))
        .agg(F.min(struct("start_time", "state"))["state"].alias("first_state"))
        .withColumn("cell", _time_bucket("start_time"))
    )
    device_buckets = materialize(
        log.readings().select("devname", _time_bucket("ts").alias("cell")).distinct()
    )
    scopes = [
        (_detect_device_signals(log, flag_changes), ["devname", "cell"]),
        (_detect_fleet_signals(events, device_buckets), ["cell"]),
    ]
    candidates = materialize(
        reduce(
            DataFrame.unionByName,
            (
                _find_candidate_causes(incidents, device_buckets, *scope)
                for scope in scopes
            ),
        )
    )

    incident_counts = incidents.groupBy("first_state").agg(
        count("*").alias("n_incidents")
    )
    observed = col("count") + PRIOR_COUNT
    expected = col("n_incidents") * col("usual_share") + PRIOR_COUNT
    lifts = materialize(
        candidates.groupBy("first_state", *SIGNAL_KEY, "usual_share")
        .count()
        .join(incident_counts, "first_state")
        .filter(observed > expected + MIN_EXCESS_SIGMAS * sqrt(expected))
        .select("first_state", *SIGNAL_KEY, (observed / expected).alias("lift"))
    )
    score = (1 - 1 / col("lift")) * F.pow(
        0.5, seconds_between("seen_at", "start_time") / SECONDS_PER_HOUR
    )
    rank_window = Window.partitionBy(*INCIDENT_KEY).orderBy(desc("score"), *SIGNAL_KEY)
    ranked = (
        candidates.join(broadcast_if_small(lifts), ["first_state", *SIGNAL_KEY])
        .select(*INCIDENT_KEY, *SIGNAL_KEY, "seen_at", "lift", score.alias("score"))
        .join(incidents, INCIDENT_KEY, "right")
        .withColumn("rank", row_number().over(rank_window))
    )
    return ranked.fillna({"cause": "unexplained"}).select(
        *INCIDENT_KEY, "first_state", "rank", *SIGNAL_KEY, "seen_at", "lift", "score"
    )


def _find_candidate_causes(
    incidents: DataFrame,
    device_buckets: DataFrame,
    signals: DataFrame,
    join_keys: list[str],
) -> DataFrame:
    """Join each incident to its preceding signals and their base rates.

    The base rate, ``usual_share``, is the fraction of all device buckets that the signal precedes.
    A signal is observed at ``ts`` and can explain incidents that start at or after ``counts_from``.
    """
    bucket = col("cell")
    occurrence = struct("counts_from", "ts")
    expanded_signals = materialize(
        signals.groupBy(*join_keys, *SIGNAL_KEY)
        .agg(F.min(occurrence).alias("first"), F.max(occurrence).alias("last"))
        .withColumn("cell", explode(sequence(bucket, bucket + LOOKBACK_BUCKETS)))
    )
    base_rates = materialize(
        expanded_signals.select(*join_keys, *SIGNAL_KEY)
        .repartition(*join_keys)
        .distinct()
        .join(device_buckets.groupBy(*join_keys).count(), join_keys)
        .groupBy(*SIGNAL_KEY)
        .agg((F.sum("count") / device_buckets.count()).alias("usual_share"))
    )
    seen_at = expr("if(last.counts_from <= start_time, last.ts, first.ts)")
    return (
        salted_join(incidents, expanded_signals, join_keys, salt_by="start_time")
        .filter("first.counts_from <= start_time")
        .groupBy(*INCIDENT_KEY, "first_state", *SIGNAL_KEY)
        .agg(F.max(seen_at).alias("seen_at"))
        .join(broadcast_if_small(base_rates), SIGNAL_KEY)
    )


def _detect_device_signals(log: ReadingLog, flag_changes: ReadingLog) -> DataFrame:
    """Detect restarts, firmware changes and metric anomalies on each device.

    A restart or firmware change happens before the reading that reports it, so it can explain an
    incident with the same timestamp. A metric signal can explain only later incidents.
    """
    restarts = log.per_device(
        lambda part: extract_uptimes(part.readings("sensors"), part.blocks)
    ).filter("restarted")
    masks = flag_changes.over_flags(
        lambda flags, blocks: scan(
            flags.dropna(subset="mask"),
            DEVICE_STATE_KEY,
            ["ts"],
            blocks,
            was=previous("mask"),
        )
    )
    lifecycle_signals = restarts.select(
        "devname", "ts", lit("restart"), lit("uptime")
    ).union(
        masks.filter("mask <> was").select(
            "devname", "ts", lit("firmware_change"), lit("masks")
        )
    )
    metric_signals = log.over_points(_detect_metric_signals).withColumn(
        "counts_from", timestamp_micros(to_micros("ts") + 1)
    )
    return metric_signals.union(
        lifecycle_signals.withColumn("counts_from", col("ts"))
    ).withColumn("cell", _time_bucket("ts"))


def _detect_metric_signals(points: DataFrame, blocks: Blocks) -> DataFrame:
    """Detect jumps and drops in each series, and the points where it leaves its historical range."""
    step = expr("value - was")
    sum_terms = {
        "n": lit(1),
        "total": col("value"),
        "squares": col("value") ** 2,
        "travel": F.abs(step),
    }
    lagged = scan(points, SERIES_KEY, ["ts"], blocks, was=previous("value"))
    running_sums = scan(
        lagged,
        SERIES_KEY,
        ["ts"],
        blocks,
        **{
            name: running_aggregate(F.sum, term, strictly=True)
            for name, term in sum_terms.items()
        }
    )
    mean = expr("total / n")
    threshold = OUTLIER_SIGMAS * sqrt(greatest(expr("squares / n") - mean**2, lit(0.0)))
    deviation = col("value") - mean
    prev_deviation = col("was") - mean
    is_jump = F.abs(step) > JUMP_STEPS * expr("travel / n")
    cause = (
        when(is_jump, when(step > 0, "metric_jump").otherwise("metric_drop"))
        .when((deviation > threshold) & (prev_deviation <= threshold), "metric_high")
        .when((deviation < -threshold) & (prev_deviation >= -threshold), "metric_low")
    )
    subject = concat_ws(".", "sensorname", "metric")
    with_baseline = running_sums.filter(col("n") >= MIN_BASELINE_POINTS)
    return with_baseline.select(
        "devname", "ts", cause.alias("cause"), subject.alias("subject")
    ).dropna()


def _detect_fleet_signals(events: DataFrame, device_buckets: DataFrame) -> DataFrame:
    """Detect time buckets in which far more devices entered a state than in earlier buckets.

    ``ts`` is the onset that reaches the surge threshold, and ``counts_from`` is the next device's
    onset. By then the threshold is met even with any one device excluded, so no incident is
    explained by its own onset.
    """
    group_keys = ["subject", "cell"]
    onsets = events.groupBy(
        col("state").alias("subject"),
        _time_bucket("start_time").alias("cell"),
        "devname",
    )
    onsets = materialize(onsets.agg(F.min("start_time").alias("ts")))
    onset_counts = materialize(onsets.groupBy(*group_keys, "ts").count())
    # There is one row per state and 15-minute bucket, so the window size is bounded by the time range.
    prior_onsets = F.sum("count").over(
        Window.partitionBy("subject").orderBy("cell")
    ) - col("count")
    mean = prior_onsets / greatest(
        col("cell") - device_buckets.agg(F.min("cell")).scalar(), lit(1)
    )
    min_devices = greatest(
        ceil(mean + FLEET_SIGMAS * sqrt(mean)), lit(MIN_FLEET_DEVICES)
    )
    thresholds = (
        onsets.groupBy(*group_keys)
        .count()
        .select(*group_keys, min_devices.alias("needed"))
    )

    blocks = Blocks.measure(onset_counts, group_keys, ["ts"]).lazy()
    running_counts = scan(
        onset_counts,
        group_keys,
        ["ts"],
        blocks,
        so_far=running_aggregate(F.sum, "count"),
    )
    surges = salted_join(
        running_counts, materialize(thresholds), group_keys, salt_by="ts", blocks=blocks
    ).groupBy(*group_keys)
    return surges.agg(
        expr("min(ts) FILTER (WHERE so_far >= needed) AS ts"),
        expr("min(ts) FILTER (WHERE so_far > needed) AS counts_from"),
        lit("fleet_event").alias("cause"),
    ).dropna()


def _time_bucket(ts: str) -> Column:
    return period_index(ts, TIME_BUCKET_S)
