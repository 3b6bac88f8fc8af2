"""Piecewise-constant and piecewise-linear approximation of time series."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    least,
    lit,
    max_by,
    struct,
    timestamp_micros,
    when,
)

from fleetring.functions.times import to_micros
from fleetring.scale.blocks import Blocks
from fleetring.scale.joins import salted_join
from fleetring.scale.scans import group_aggregate, running_aggregate, scan
from fleetring.scale.scratch import materialize
from fleetring.schemas import SERIES_KEY

# Added to the allowed error so that floating-point rounding never retains interior points of a constant series.
TOLERANCE = 1e-6
# Weights a point's error by up to 20% more near the middle of its segment. This is too small to
# miss a corner, but it bisects a long zigzag, which would otherwise shrink by one point per split.
CENTRE_BONUS = 0.8
SEGMENT_COLUMNS = [*SERIES_KEY, "left", "right", "allowed"]


def level_shifts(
    points: DataFrame, blocks: Blocks, min_points: int = 12, min_gain_share: float = 0.2
) -> DataFrame:
    """Split each series at sustained level shifts using binary segmentation.

    With prefix sums, the gain of each candidate split depends only on its own row and its segment's
    boundaries, so all active segments of all series are split in one pass. Each split removes at
    least a fixed fraction of the series' variance, so there are at most ``1 / min_gain_share`` passes.
    """
    window_args = (SERIES_KEY, ["ts"], blocks)
    with_stats = scan(
        points,
        *window_args,
        n=group_aggregate(F.sum, 1),
        total=group_aggregate(F.sum, "value"),
        low=group_aggregate(F.min, "value"),
        high=group_aggregate(F.max, "value"),
    )
    centred = expr("if(low < high, value - total / n, 0)")
    ranked = scan(
        with_stats,
        *window_args,
        rank=running_aggregate(F.sum, 1),
        prefix=running_aggregate(F.sum, centred),
        cost=group_aggregate(F.sum, centred * centred),
    )
    ranked = materialize(ranked.drop("total", "low", "high"))

    def get_segment_points(segments: DataFrame) -> DataFrame:
        joined = salted_join(ranked, segments, SERIES_KEY, salt_by="ts", blocks=blocks)
        return joined.filter("rank > left.rank AND rank <= right.rank")

    def build_boundary(rank: Column, prefix: Column) -> Column:
        return struct(rank.cast("long").alias("rank"), prefix.alias("prefix"))

    row_boundary = build_boundary(col("rank"), col("prefix"))
    start_boundary = build_boundary(lit(0), lit(0.0))
    n_left = expr("rank - left.rank")
    n_right = expr("right.rank - rank")
    mean_diff = (
        expr("prefix - left.prefix") / n_left - expr("right.prefix - prefix") / n_right
    )
    gain = when(
        least(n_left, n_right) >= min_points,
        n_left / (n_left + n_right) * n_right * mean_diff * mean_diff,
    )
    split_expr = "stack(2, left, cut, cut, right) AS (left, right)"

    segments = active_segments = ranked.filter("rank = n").select(
        *SERIES_KEY, start_boundary.alias("left"), row_boundary.alias("right")
    )
    while True:
        splits = materialize(
            get_segment_points(active_segments)
            .filter(gain > min_gain_share * col("cost"))
            .groupBy(*SERIES_KEY, "left", "right")
            .agg(max_by(row_boundary, struct(gain, -col("rank"))).alias("cut"))
        )
        if splits.isEmpty():
            break
        active_segments = splits.selectExpr(*SERIES_KEY, split_expr)
        segments = segments.union(active_segments)

    leaf_segments = segments.groupBy(*SERIES_KEY, "right").agg(
        F.max("left").alias("left")
    )
    grouped = get_segment_points(leaf_segments).groupBy(*SERIES_KEY, "right.rank")
    return grouped.agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("n_points"),
        avg("value").alias("mean_value"),
    ).drop("rank")


def compress_series(
    points: DataFrame, blocks: Blocks, error_share: float = 0.05
) -> DataFrame:
    """Downsample each series while bounding the linear interpolation error at the dropped points.

    The allowed error is ``error_share`` times the series' value range. As in Ramer-Douglas-Peucker,
    each segment is split at its worst-fitting point until all points are within the bound. A skewed
    series is first split with aggregations until each segment fits in a task, with identical results.
    """
    points = points.select(
        *SERIES_KEY, struct(to_micros("ts").alias("at"), "value").alias("point")
    )
    max_error = (
        error_share * (F.max("point.value") - F.min("point.value")) + TOLERANCE
    ).alias("allowed")
    if blocks.crowded:
        simplified = _simplify_skewed_series(materialize(points), blocks, max_error)
    else:
        simplified = _simplify_segments(
            points.groupBy(*SERIES_KEY).agg(
                collect_list("point").alias("piece"), max_error
            )
        )
    return simplified.select(
        *SERIES_KEY, timestamp_micros("point.at").alias("ts"), "point.value"
    )


def _error_and_priority(point, left, right):
    """Return the interpolation error and split priority of ``point`` between ``left`` and ``right``.

    Each argument is a (time, value) pair of Columns or NumPy arrays. Both types go through the same
    operations, so they round identically.
    """
    fraction = (point[0] - left[0]) / (right[0] - left[0])
    residual = point[1] - left[1] - (right[1] - left[1]) * fraction
    error = F.abs(residual) if isinstance(residual, Column) else np.abs(residual)
    return error, error * (1 + CENTRE_BONUS * fraction * (1 - fraction))


def _simplify_skewed_series(
    points: DataFrame, blocks: Blocks, max_error: Column
) -> DataFrame:
    endpoints = F.min("point").alias("left"), F.max("point").alias("right")
    root_segments = materialize(points.groupBy(*SERIES_KEY).agg(*endpoints, max_error))
    retained = root_segments.select(
        *SERIES_KEY, explode(array("left", "right")).alias("point")
    )
    interior = salted_join(
        points, root_segments, SERIES_KEY, salt_by="point", blocks=blocks
    )

    point_ts = col("point.at")
    error, priority = _error_and_priority(
        *(
            (col(f"{name}.at"), col(f"{name}.value"))
            for name in ("point", "left", "right")
        )
    )
    pivot = max_by(
        "point", when(error > col("allowed"), struct(priority, -point_ts))
    ).alias("pivot")
    new_bounds = {
        "left": when(point_ts > col("pivot.at"), col("pivot")).otherwise(col("left")),
        "right": when(point_ts > col("pivot.at"), col("right")).otherwise(col("pivot")),
    }
    fits_in_task = col("n_inner") <= blocks.limit
    small_segment_dfs = []
    while True:
        interior = materialize(
            interior.filter("left.at < point.at AND point.at < right.at").select(
                *SEGMENT_COLUMNS, "point"
            )
        )
        splits = materialize(
            interior.groupBy(*SEGMENT_COLUMNS)
            .agg(pivot, count("*").alias("n_inner"))
            .dropna(subset="pivot")
        )
        small_segment_dfs.append(
            salted_join(
                interior,
                splits.filter(fits_in_task),
                SEGMENT_COLUMNS,
                salt_by="point",
                blocks=blocks.lazy(),
            )
        )
        if splits.filter(~fits_in_task).isEmpty():
            break
        interior = salted_join(
            interior,
            splits.filter(~fits_in_task),
            SEGMENT_COLUMNS,
            salt_by="point",
            blocks=blocks.lazy(),
        ).withColumns(new_bounds)
        retained = retained.union(
            splits.filter(~fits_in_task).select(*SERIES_KEY, "pivot")
        )
    segment_points = concat(collect_list("point"), array("left", "right")).alias(
        "piece"
    )
    return retained.union(
        _simplify_segments(
            reduce(DataFrame.union, small_segment_dfs)
            .groupBy(*SEGMENT_COLUMNS)
            .agg(segment_points)
        )
    ).distinct()


def _simplify_segments(segments: DataFrame) -> DataFrame:
    @arrow_udf("array<struct<at:bigint,value:double>>")
    def simplify_batch(segments: pa.Array, max_error: pa.Array) -> pa.Array:
        """Simplify a batch of segments, splitting all active subsegments in one vectorized step per iteration."""
        lengths = segments.value_lengths().to_numpy()
        segment_ids = np.repeat(np.arange(len(lengths)), lengths)
        ends = np.cumsum(lengths)
        flat_points = segments.flatten()
        flat_points = flat_points.take(
            np.lexsort((flat_points.field("at").to_numpy(), segment_ids))
        )
        times, values = (field.to_numpy() for field in flat_points.flatten())
        keep_mask = np.zeros(len(times), bool)
        keep_mask[ends - lengths] = keep_mask[ends - 1] = True

        interior = np.flatnonzero(~keep_mask)
        left, right = (ends - lengths)[segment_ids[interior]], ends[
            segment_ids[interior]
        ] - 1
        while len(interior):
            error, priority = _error_and_priority(
                *((times[idx], values[idx]) for idx in (interior, left, right))
            )
            priority[error <= max_error.to_numpy()[segment_ids[interior]]] = -1
            is_start = np.diff(left, prepend=-1) != 0
            starts = np.flatnonzero(is_start)
            subsegment_ids = np.cumsum(is_start) - 1
            max_priority = np.maximum.reduceat(priority, starts)[subsegment_ids]
            needs_split = max_priority >= 0
            pivot = np.minimum.reduceat(
                np.where(priority == max_priority, interior, len(times)), starts
            )[subsegment_ids]
            keep_mask[pivot[needs_split]] = True
            left, right = np.where(interior > pivot, pivot, left), np.where(
                interior < pivot, pivot, right
            )
            is_pending = needs_split & (interior != pivot)
            interior, left, right = (
                interior[is_pending],
                left[is_pending],
                right[is_pending],
            )
        offsets = np.concatenate(([0], np.cumsum(keep_mask)[ends - 1])).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, flat_points.filter(keep_mask))

    return segments.select(
        *SERIES_KEY, explode(simplify_batch("piece", "allowed")).alias("point")
    )
