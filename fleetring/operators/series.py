"""Computations along each series in time order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from fleetring.functions import times
from fleetring.functions.integers import floor_div
from fleetring.functions.payloads import is_status_active
from fleetring.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    to_micros,
    seconds_between,
)
from fleetring.operators.metrics import extract_metric_points
from fleetring.scale.blocks import Blocks
from fleetring.scale.joins import broadcast_if_small
from fleetring.scale.scans import (
    next_value,
    last_seen,
    number_runs,
    previous,
    running_aggregate,
    scan,
    add_trailing_sums,
)
from fleetring.schemas import SERIES_KEY

TRAILING_WINDOWS = {"1h": SECONDS_PER_HOUR, "24h": SECONDS_PER_DAY}

# In half-lives: how far weights can grow before doubles overflow, and after how long even the
# largest possible value has decayed below every digit that a result can hold.
EPOCH = 768
MEMORY = 256


def moving_averages(points: DataFrame, blocks: Blocks) -> DataFrame:
    """Each point with the count and mean of its series in every trailing window.

    A sliding frame would add up each window anew, so this subtracts what has left the window from
    what has entered it. The sums are exact decimals, so a spike leaves no residue behind.
    """
    value = col("value")
    huge = F.abs(value) >= 2.0**53
    exact = {
        "n": lit(1).cast("long"),
        "fine": when(~huge, value.cast("decimal(37,12)")),
        "coarse": when(huge, value.cast("decimal(37,0)")),
    }
    results = []
    for label in TRAILING_WINDOWS:
        total = expr(
            f"coalesce(double(fine_{label}), 0) + coalesce(double(coarse_{label}), 0)"
        )
        results += [f"n_{label}", (total / col(f"n_{label}")).alias(f"mean_{label}")]
    summed = add_trailing_sums(
        points, SERIES_KEY, "ts", blocks, exact, TRAILING_WINDOWS
    )
    return summed.select(*SERIES_KEY, "ts", "value", *results)


def resample_series(
    points: DataFrame, blocks: Blocks, step_s: int = 900, max_span_s: int = 7200
) -> DataFrame:
    """Interpolate each series at multiples of ``step_s``, except across longer outages."""
    paired = scan(
        points,
        SERIES_KEY,
        ["ts"],
        blocks,
        next_ts=next_value("ts"),
        next=next_value("value"),
    )
    start = to_micros("ts")
    step = step_s * MICROS_PER_SECOND
    span_s = seconds_between("ts", "next_ts")
    first = floor_div(start + (step - 1), step)
    last = floor_div(
        when(span_s <= max_span_s, to_micros("next_ts") - 1).otherwise(start), step
    )
    grid = paired.withColumn(
        "cell", explode(when(first <= last, sequence(first, last)))
    )
    on_grid = col("grid_ts") == col("ts")
    share = seconds_between("ts", "grid_ts") / span_s
    between = col("value") + (col("next") - col("value")) * share
    return grid.withColumn("grid_ts", times.period_start("cell", step_s)).select(
        *SERIES_KEY,
        "grid_ts",
        when(on_grid, col("value")).otherwise(between).alias("value"),
        when(on_grid, 0.0).otherwise(span_s).alias("span_s"),
    )


def time_weighted_means(
    points: DataFrame, blocks: Blocks, max_hold_s: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Daily means in which each value weighs as long as it held, until the next or a time limit."""
    start = to_micros("ts")
    end = col("held_until")
    day = col("day_index")
    held = (
        scan(points, SERIES_KEY, ["ts"], blocks, next_ts=next_value("ts"))
        .withColumn(
            "held_until",
            least(to_micros("next_ts"), start + max_hold_s * MICROS_PER_SECOND),
        )
        .withColumn("day_index", explode(times.overlapping_days(start, end)))
        .withColumn("held", times.day_overlap_micros(start, end, day))
    )
    return held.groupBy(*SERIES_KEY, times.day_index_to_date(day).alias("day")).agg(
        (F.sum("held") / MICROS_PER_SECOND).alias("covered_s"),
        (F.sum(col("value") * col("held")) / F.sum("held")).alias("weighted_mean"),
    )


def smooth_series(
    points: DataFrame, blocks: Blocks, half_life_s: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Add ``smoothed``, the exponential moving average of an irregular series.

    Unrolled, the recursion is a sum of contributions that each decay with their age. Scaling them
    to the start of an epoch makes that a running sum. Points near the end of an epoch also
    contribute to the next.
    """
    paired = scan(
        points,
        SERIES_KEY,
        ["ts"],
        blocks,
        since=previous("ts"),
        lowest=running_aggregate(F.min, "value"),
        highest=running_aggregate(F.max, "value"),
    )
    epoch_s = EPOCH * half_life_s
    own_epoch = times.period_index("ts", epoch_s)
    last_epoch = times.period_index(
        times.add_seconds("ts", MEMORY * half_life_s), epoch_s
    )
    echoed = paired.withColumn("epoch", explode(sequence(own_epoch, last_epoch)))

    def decay(since: Column | str) -> Column:
        return F.pow(0.5, seconds_between(since, "ts") / half_life_s)

    scaled = echoed.withColumn("scale", decay(times.period_start("epoch", epoch_s)))
    contribution = coalesce(1 - decay("since"), lit(1.0)) * col("value") / col("scale")
    summed = scan(
        scaled,
        [*SERIES_KEY, "epoch"],
        ["ts"],
        blocks,
        total=running_aggregate(F.sum, contribution),
    )
    # Clamping removes rounding error, so that a constant series stays exactly constant.
    smoothed = least(greatest(col("total") * col("scale"), "lowest"), "highest")
    return summed.filter(col("epoch") == own_epoch).select(
        *SERIES_KEY, "ts", "value", smoothed.alias("smoothed")
    )


def number_constant_runs(points: DataFrame, blocks: Blocks) -> DataFrame:
    """Add ``run``, shared by consecutive points of a series with exactly the same value."""
    paired = scan(points, SERIES_KEY, ["ts"], blocks, was=previous("value"))
    return number_runs(paired, SERIES_KEY, ["ts"], blocks, expr("value = was")).drop(
        "was"
    )


def find_stuck_sensors(
    readings: DataFrame,
    blocks: Blocks,
    min_points: int = 6,
    fault_state: str = "sensor_fault",
) -> DataFrame:
    """Long runs of one repeated value, and whether the device ``flagged`` a fault meanwhile."""
    fault = is_status_active(col("masks")[fault_state], col("status"))
    points = extract_metric_points(
        readings.withColumn("fault", fault.eqNullSafe(1)), "fault"
    )
    runs = number_constant_runs(points, blocks).groupBy(*SERIES_KEY, "run")
    described = runs.agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("n_points"),
        F.max("value").alias("value"),
        bool_or("fault").alias("flagged"),
    )
    return described.filter(col("n_points") >= min_points).drop("run")


def threshold_alerts(rules: DataFrame, points: DataFrame, blocks: Blocks) -> DataFrame:
    """Alerts that start above a rule's ``raise_above`` and last until below its ``clear_below``."""
    # NaN counts as the greatest number, so this also drops rules whose lower threshold is NaN.
    usable = rules.filter("clear_below <= raise_above AND NOT isnan(raise_above)")
    watched = points.join(
        broadcast_if_small(usable.fillna("", subset=["unit"])), ["metric", "unit"]
    )
    raises = expr("value > raise_above")
    clears = expr("value < clear_below")
    tracked = scan(
        watched,
        [*SERIES_KEY, "rule_id"],
        ["ts"],
        blocks,
        was_open=last_seen(when(raises | clears, raises), strictly=True),
        episode=last_seen(when(clears, col("ts")), strictly=True),
    )
    alerts = tracked.filter(raises | col("was_open")).groupBy(
        "rule_id", *SERIES_KEY, "episode"
    )
    return alerts.agg(
        F.min("ts").alias("start_time"),
        F.max(when(clears, col("ts"))).alias("end_time"),
        count_if(~clears).alias("n_points"),
        F.max("value").alias("peak_value"),
    ).drop("episode")
