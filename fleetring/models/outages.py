"""Hourly imputation, with prediction intervals, for outages and flatlines in a series.

The model target is a series' standardised hourly first difference (``step``), which a level shift
affects only once. It is predicted from the series' own steps at the same hour on other days, and
from the steps of its peers and of the whole fleet in the same hour. Peers measure the same quantity
and have their daily peak at a similar time.

The cumulative sum of predicted steps gives a path through each gap. The path is anchored to the
observed values at both edges, like a Brownian bridge, whose variance gives the interval.

Observed hours are also interpolated as if they were gaps. For each quantity, these backtests select
the weights for blending linear interpolation with the path, with drift from the nearer edge (for a
quantity that moves in jumps) and with the series' median (for a noisy one). They also calibrate the
interval width. Everything runs on hourly rows, so window sizes are bounded by the time range.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    avg,
    ceil,
    coalesce,
    col,
    cos,
    count_if,
    exp,
    floor,
    greatest,
    hypot,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    log,
    median,
    percentile,
    pmod,
    posexplode,
    regr_slope,
    sequence,
    shiftright,
    sin,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fleetring.functions.times import SECONDS_PER_HOUR, period_index, period_start
from fleetring.models.regression import Loss, clamp, fit_by_group, linear_score
from fleetring.scale.blocks import Blocks
from fleetring.scale.joins import broadcast_if_small
from fleetring.scale.medians import describe_groups
from fleetring.scale.scratch import materialize
from fleetring.scale.shuffles import repartition_by_keys
from fleetring.schemas import QUANTITY_KEY, SERIES_KEY

PEER_GROUP_KEY = [*QUANTITY_KEY, "peak"]
PREDICTORS = ["own_step", "wave_step", "peer_step", "fleet_step"]
MIN_FLATLINE_POINTS = 6
N_PEAK_SECTORS = 6
# In standard deviations: a weaker daily cycle has no peak, and a larger step is clipped as an outlier.
MIN_AMPLITUDE = 0.6
MAX_STEP = 1.0
MAX_MOMENTUM = 0.8
# Prior weight for the regression and variance estimates, in hours of observations.
PRIOR_HOURS = 6
# Z-score of a two-sided 90% normal interval.
INTERVAL_Z_SCORE = 1.645
INTERVAL_COVERAGE = 0.9
# Edge-to-edge backtest gap lengths in hours, one per series. Below MIN_TRIALS samples, the defaults apply.
BACKTEST_SPANS_H = range(5, 14)
MIN_TRIALS = 50
VOLATILITY_WEIGHT = 0.5
CORRECTION_COLUMNS = ["to_path", "to_drift", "to_usual"]
BLEND_WEIGHT_GRID = list(product([0.0, 0.5, 1.0], [0.0, 1.0], [0.0, 0.3, 0.6]))
# Intervals are calibrated separately for hours near an edge, further in, and deep inside a gap.
GAP_DEPTH_BOUNDS_H = [1.5, 3.5]


def fill_long_outages(observed_df: DataFrame, min_outage_h: int = 3) -> DataFrame:
    """Return ``estimate``, ``low`` and ``high`` for each outage or flatline hour in ``observed_hours`` output.

    A series that never resumes is filled up to the last hour in which its quantity was observed.
    Estimates are floored at zero for quantities that were never negative.
    """
    observed_df = materialize(observed_df)
    bounds_df = observed_df.groupBy(*QUANTITY_KEY).agg(
        F.max("hour").alias("last_hour"), when(F.min("value") >= 0, 0.0).alias("floor")
    )
    bounds_df = broadcast_if_small(materialize(bounds_df))
    partitioned_df = repartition_by_keys(
        observed_df.join(bounds_df, QUANTITY_KEY), observed_df.count(), *SERIES_KEY
    )
    features_df = materialize(
        _add_series_features(_build_hourly_timeline(partitioned_df, min_outage_h))
    )
    interpolated_df = _interpolate_gaps(_add_predicted_path(features_df))
    backtest_df = interpolated_df.filter("NOT is_pier").select(
        *QUANTITY_KEY, "value", "line", *CORRECTION_COLUMNS, "sigma", "depth"
    )
    calibration_df = _calibrate_blends(materialize(backtest_df.dropna()))
    gaps_df = (
        interpolated_df.filter(isnull("z"))
        .join(calibration_df, QUANTITY_KEY, "left")
        .join(bounds_df, QUANTITY_KEY)
    )
    estimate = _blend_estimate(coalesce("blend", lit([1.0, 0.0, 0.0])))
    margin = coalesce(col("sigmas")[col("depth")], lit(INTERVAL_Z_SCORE)) * col("sigma")
    output_cols = {
        "estimate": estimate,
        "low": estimate - margin,
        "high": estimate + margin,
    }
    return gaps_df.select(
        *SERIES_KEY,
        period_start("hour", SECONDS_PER_HOUR).alias("hour_start"),
        "cause",
        *(greatest(value, "floor").alias(name) for name, value in output_cols.items()),
        "n_peers",
    )


def _add_predicted_path(features_df: DataFrame) -> DataFrame:
    """Add the cumulative predicted ``path``, the ``left`` and ``right`` gap edges, and residual statistics."""
    hourly_df = materialize(
        _add_peer_step(
            _add_peer_step(features_df, features_df, PEER_GROUP_KEY, "peer"),
            features_df,
            QUANTITY_KEY,
            "fleet",
        )
    )
    train_df = hourly_df.filter(isnotnull("step"))
    features = {name: col(name) for name in PREDICTORS}
    squared_loss = Loss(
        pull=F.expr("step - score"), weight=lit(1.0), prior_rows=PRIOR_HOURS
    )
    model_df = fit_by_group(
        train_df,
        train_df.select(*PEER_GROUP_KEY).distinct(),
        PEER_GROUP_KEY,
        features,
        squared_loss,
        1,
    )

    series_window = Window.partitionBy(*SERIES_KEY)
    ordered_window = series_window.orderBy("hour")
    predicted_step = coalesce(linear_score(features), "wave_step")
    residual = col("surprise")

    def build_edge(outward_slope: Column) -> Column:
        slope = coalesce(outward_slope, lit(0.0)).alias("slope")
        return when(
            isnotnull("z"), struct("hour", "z", F.expr("z - path AS offset"), slope)
        )

    def find_nearest_edge(window_func: str, side: str) -> Column:
        """Return the nearest observed edge for a real gap, or the nearest anchor (``is_pier``) for a backtest."""
        observed_sql, anchor_sql = (
            f"{window_func}({expr}) IGNORE NULLS"
            for expr in (side, f"if(is_pier, {side}, NULL)")
        )
        return when(isnull("z"), F.expr(observed_sql).over(ordered_window)).otherwise(
            F.expr(anchor_sql).over(ordered_window)
        )

    def aggregate_holdout(aggregate: Column) -> Column:
        """Aggregate over the row's backtest gap, whose residuals must not leak into its variance estimate."""
        return when(
            isnotnull("z"), aggregate.over(Window.partitionBy(*SERIES_KEY, "trial"))
        ).otherwise(0)

    series_hash = pmod(xxhash64(*SERIES_KEY), 1 << 30)
    phase = col("hour") + shiftright(series_hash, 8)
    span = BACKTEST_SPANS_H[0] + series_hash % len(BACKTEST_SPANS_H)
    path_df = materialize(
        repartition_by_keys(
            hourly_df.join(broadcast_if_small(model_df), PEER_GROUP_KEY, "left"),
            hourly_df.count(),
            *SERIES_KEY,
        )
        .withColumns(
            {
                "path": F.sum(predicted_step).over(ordered_window),
                "surprise": col("step") - predicted_step,
            }
        )
        .withColumns(
            {
                "left": build_edge(residual),
                "right": build_edge(-lead(residual).over(ordered_window)),
            }
        )
        .withColumns({"is_pier": pmod(phase, span) == 0, "trial": ceil(phase / span)})
        .withColumns(
            {
                "left": find_nearest_edge("lag", "left"),
                "right": find_nearest_edge("lead", "right"),
                "drift": coalesce(median("step").over(series_window), lit(0.0)),
                "usual": median("z").over(series_window),
                "last_surprise": lag(residual).over(ordered_window),
                "own_squares": F.sum(residual**2).over(series_window)
                - aggregate_holdout(F.sum(residual**2)),
                "n_steps": F.count(residual).over(series_window)
                - aggregate_holdout(F.count(residual)),
            }
        )
    )
    residual_stats_df = path_df.groupBy(*PEER_GROUP_KEY).agg(
        avg(residual**2).alias("usual_variance"),
        clamp(regr_slope(residual, "last_surprise"), 0, MAX_MOMENTUM).alias("momentum"),
    )
    path_df = path_df.join(
        broadcast_if_small(materialize(residual_stats_df)), PEER_GROUP_KEY
    )
    return path_df.fillna(
        {"usual_variance": MAX_STEP**2, "momentum": 0.0, "own_squares": 0.0}
    )


def _blend_estimate(weights: Column | Sequence[float]) -> Column:
    return sum(
        (
            col(correction) * weights[i]
            for i, correction in enumerate(CORRECTION_COLUMNS)
        ),
        col("line"),
    )


def _calibrate_blends(backtest_df: DataFrame) -> DataFrame:
    """Return each quantity's ``blend`` with the lowest absolute error and interval multipliers (``sigmas``) by depth."""

    def absolute_error(weights: Column | Sequence[float]) -> Column:
        return F.abs(col("value") - _blend_estimate(weights))

    candidates = (
        struct(
            F.sum(absolute_error(weights)).alias("error"),
            lit(list(weights)).alias("blend"),
        )
        for weights in BLEND_WEIGHT_GRID
    )
    best_blend = when(F.count("*") >= MIN_TRIALS, least(*candidates)["blend"])
    blends_df = materialize(
        backtest_df.groupBy(*QUANTITY_KEY).agg(best_blend.alias("blend")).dropna()
    )
    # Round up in 2% increments to limit the distinct values that the exact percentile must hold.
    scaled_error = exp(
        ceil(log(try_divide(absolute_error(col("blend")), "sigma") + 1e-3) * 50) / 50
    )

    def interval_multiplier(depth: int) -> Column:
        depth_error = when(col("depth") == depth, col("miss"))
        overall_percentile = percentile("miss", INTERVAL_COVERAGE)
        return when(
            F.count(depth_error) >= MIN_TRIALS,
            percentile(depth_error, INTERVAL_COVERAGE),
        ).otherwise(overall_percentile)

    grouped_errors = (
        backtest_df.join(broadcast_if_small(blends_df), QUANTITY_KEY)
        .withColumn("miss", scaled_error)
        .groupBy(*QUANTITY_KEY, "blend")
    )
    return broadcast_if_small(
        materialize(
            grouped_errors.agg(
                array(
                    *map(interval_multiplier, range(len(GAP_DEPTH_BOUNDS_H) + 1))
                ).alias("sigmas")
            )
        )
    )


def observed_hours(points: DataFrame, blocks: Blocks) -> DataFrame:
    """Return each series' hourly median ``value``, or null for hours that continue a flatline."""
    bucketed_df = points.withColumn("hour", period_index("ts", SECONDS_PER_HOUR))
    hourly_df = describe_groups(
        bucketed_df, [*SERIES_KEY, "hour"], col("value"), fits_task=not blocks.crowded
    ).withColumns(
        {
            "value": col("median_value"),
            "constant": F.expr("if(min_value = max_value, min_value, NULL)"),
        }
    )
    ordered_window = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    run_point_count = F.sum("n_points").over(Window.partitionBy(*SERIES_KEY, "spell"))
    return (
        hourly_df.withColumn(
            "repeats",
            (col("constant") == lag("constant").over(ordered_window)).eqNullSafe(True),
        )
        .withColumn("spell", count_if(~col("repeats")).over(ordered_window))
        .withColumn("frozen", col("repeats") & (run_point_count >= MIN_FLATLINE_POINTS))
        .select(*SERIES_KEY, "hour", when(~col("frozen"), col("value")).alias("value"))
    )


def _build_hourly_timeline(observed_df: DataFrame, min_outage_h: int) -> DataFrame:
    """Add a row for each hour of a long outage and label gap hours with their ``cause``."""
    last_missing_hour = coalesce(
        lead("hour").over(Window.partitionBy(*SERIES_KEY).orderBy("hour")) - 1,
        "last_hour",
    )
    end_hour = when(
        last_missing_hour - col("hour") >= min_outage_h, last_missing_hour
    ).otherwise(col("hour"))
    hourly_df = observed_df.withColumn("until", end_hour).select(
        *SERIES_KEY,
        "value",
        posexplode(sequence("hour", "until")).alias("silent_h", "hour"),
    )
    is_outage = col("silent_h") > 0
    cause = when(is_outage, "outage").when(isnull("value"), "frozen")
    return hourly_df.select(
        *SERIES_KEY,
        "hour",
        cause.alias("cause"),
        when(~is_outage, col("value")).alias("value"),
    )


def _add_series_features(timeline_df: DataFrame) -> DataFrame:
    """Add the standardised value ``z``, its ``step``, the daily ``peak`` and the per-series predictors."""
    series_window = Window.partitionBy(*SERIES_KEY)
    hour_of_day_window = Window.partitionBy(*SERIES_KEY, "angle")
    z, radians_per_hour = col("z"), 2 * math.pi / 24
    previous_hour_z = F.max(z).over(series_window.orderBy("hour").rangeBetween(-1, -1))
    steps_df = (
        timeline_df.withColumn("level", avg("value").over(series_window))
        .withColumn("scale", stddev_pop("value").over(series_window))
        .withColumn("z", F.expr("(value - level) / if(scale > 0, scale, 1)"))
        .withColumn("angle", pmod("hour", 24) * radians_per_hour)
        .withColumns(
            {
                "step": clamp(z - previous_hour_z, -MAX_STEP, MAX_STEP),
                "sine": 2 * avg(z * sin("angle")).over(series_window),
                "cosine": 2 * avg(z * cos("angle")).over(series_window),
            }
        )
    )

    def daily_harmonic(angle: Column) -> Column:
        return col("sine") * sin(angle) + col("cosine") * cos(angle)

    peak_sector = pmod(
        floor(atan2("sine", "cosine") / (2 * math.pi) * N_PEAK_SECTORS), N_PEAK_SECTORS
    )
    return steps_df.withColumns(
        {
            "peak": when(
                hypot("sine", "cosine") >= MIN_AMPLITUDE, peak_sector
            ).otherwise(-1),
            "wave_step": daily_harmonic(col("angle"))
            - daily_harmonic(col("angle") - radians_per_hour),
            "own_step": _leave_one_out_mean(
                F.sum("step").over(hour_of_day_window),
                F.count("step").over(hour_of_day_window),
            ),
        }
    )


def _add_peer_step(
    hourly_df: DataFrame, all_series_df: DataFrame, group_keys: list[str], prefix: str
) -> DataFrame:
    """Add ``<prefix>_step``, the mean step of the group's other series in the same hour."""
    group_totals_df = all_series_df.groupBy(*group_keys, "hour").agg(
        F.sum("step").alias("total"), F.count("step").alias("n")
    )
    return (
        hourly_df.join(materialize(group_totals_df), [*group_keys, "hour"])
        .withColumn(f"{prefix}_step", _leave_one_out_mean(col("total"), col("n")))
        .withColumnRenamed("n", f"n_{prefix}s")
        .drop("total")
    )


def _leave_one_out_mean(total: Column, count: Column) -> Column:
    """Return the group's mean step excluding the current row, so training rows match gap rows.

    One pseudo-observation at zero shrinks the means of small groups.
    """
    current_step = coalesce("step", lit(0.0))
    return (coalesce(total, lit(0.0)) - current_step) / (
        count + isnull("step").cast("int")
    )


def _interpolate_gaps(gaps_df: DataFrame) -> DataFrame:
    """Add the linear interpolation ``line``, its ``CORRECTION_COLUMNS``, and the path's ``sigma``.

    A gap at the end of a series has only a left edge.
    """
    momentum = col("momentum")

    def extrapolate_offset(edge: str) -> Column:
        distance = F.abs(col(f"{edge}.hour") - col("hour"))
        damped_distance = momentum * (1 - F.pow(momentum, distance)) / (1 - momentum)
        return col(f"{edge}.offset") + col(f"{edge}.slope") * damped_distance

    elapsed_h = F.expr("hour - left.hour")
    gap_fraction = coalesce(elapsed_h / F.expr("right.hour - left.hour"), lit(0.0))
    offset = (1 - gap_fraction) * extrapolate_offset("left") + gap_fraction * coalesce(
        extrapolate_offset("right"), lit(0.0)
    )
    linear_z = (1 - gap_fraction) * col("left.z") + gap_fraction * coalesce(
        "right.z", lit(0.0)
    )
    step_variance = F.expr(
        f"(own_squares + {PRIOR_HOURS} * usual_variance) / (n_steps + {PRIOR_HOURS})"
    )
    depth_h = elapsed_h * (1 - gap_fraction)
    path_correction = col("path") + offset - linear_z
    # Errors grow with volatility, for example during a smoke episode.
    volatility = VOLATILITY_WEIGHT * (
        F.abs(path_correction) + F.abs(linear_z - col("usual"))
    )
    variance = (
        step_variance
        * (1 + momentum)
        / (1 - momentum)
        * depth_h
        * (1 + volatility) ** 2
    )
    scale = col("scale")
    nearest_edge = when(gap_fraction > 0.5, col("right")).otherwise(col("left"))
    return gaps_df.withColumns(
        {
            "line": col("level") + scale * linear_z,
            "to_path": scale * path_correction,
            "to_drift": scale
            * (
                nearest_edge["z"]
                + col("drift") * (col("hour") - nearest_edge["hour"])
                - linear_z
            ),
            "to_usual": scale * (col("usual") - linear_z),
            "sigma": scale * sqrt(F.abs(variance)),
            "depth": sum((depth_h > bound).cast("int") for bound in GAP_DEPTH_BOUNDS_H),
        }
    )
