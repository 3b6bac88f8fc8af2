"""Per-series baselines, computed by sigma clipping until convergence."""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count_distinct,
    expr,
    greatest,
    least,
    lit,
    stddev_pop,
    struct,
)

from fleetring.scale.blocks import Blocks
from fleetring.scale.joins import salted_join
from fleetring.scale.scratch import materialize
from fleetring.schemas import SERIES_KEY

# Added to the clipping threshold so that rounding error never clips a constant series.
TOLERANCE = 1e-6
BASELINE_SCHEMA = (
    "n_points bigint, n_kept bigint, n_rounds int, baseline double, low_value double, "
    "high_value double"
)


def clipped_baselines(
    points: DataFrame, blocks: Blocks, sigmas: float = 3.0
) -> DataFrame:
    """Return the mean and range of each series after iteratively removing outliers.

    Sensor values are quantised, so even a long series has few distinct values and its histogram can
    be clipped in one task. Series with more than ``blocks.limit`` distinct values use distributed
    aggregations instead.
    """
    if not blocks.crowded:
        return _clip_histograms(points, sigmas)
    points = materialize(points)
    cardinality_df = points.groupBy(*SERIES_KEY).agg(count_distinct("value").alias("n"))
    high_cardinality_keys_df = materialize(
        cardinality_df.filter(col("n") > blocks.limit).select(*SERIES_KEY)
    )
    low_cardinality_df, high_cardinality_df = (
        salted_join(
            points,
            high_cardinality_keys_df,
            SERIES_KEY,
            how,
            salt_by="ts",
            blocks=blocks,
        )
        for how in ("left_anti", "left_semi")
    )
    baselines_df = _clip_histograms(low_cardinality_df, sigmas)
    if high_cardinality_keys_df.isEmpty():
        return baselines_df
    return baselines_df.unionByName(
        _clip_iteratively(materialize(high_cardinality_df), blocks, sigmas)
    )


def _clip_histograms(points: DataFrame, sigmas: float) -> DataFrame:
    @arrow_udf(BASELINE_SCHEMA)
    def sigma_clip(histograms: pa.Array) -> pa.Array:
        """Apply vectorised sigma clipping to all series in an Arrow batch."""
        values, weights = (field.to_numpy() for field in histograms.flatten().flatten())
        lengths = histograms.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        series_index = np.repeat(np.arange(len(lengths)), lengths)
        n_points = np.add.reduceat(weights, offsets)
        n_rounds = np.zeros(len(lengths), np.int32)
        while True:
            n_kept = np.add.reduceat(weights, offsets)
            mean = np.add.reduceat(values * weights, offsets) / n_kept
            distance = np.abs(values - mean[series_index])
            stddev = np.sqrt(np.add.reduceat(distance**2 * weights, offsets) / n_kept)
            is_outlier = (weights > 0) & (
                distance > sigmas * stddev[series_index] + TOLERANCE
            )
            if not is_outlier.any():
                break
            n_rounds += np.logical_or.reduceat(is_outlier, offsets)
            weights = np.where(is_outlier, 0, weights)
        inliers = np.where(weights > 0, values, np.nan)
        return pa.RecordBatch.from_pydict(
            {
                "n_points": n_points,
                "n_kept": n_kept,
                "n_rounds": n_rounds,
                "baseline": mean,
                "low_value": np.fmin.reduceat(inliers, offsets),
                "high_value": np.fmax.reduceat(inliers, offsets),
            }
        ).to_struct_array()

    bins_df = points.groupBy(*SERIES_KEY, "value").count()
    histograms_df = bins_df.groupBy(*SERIES_KEY).agg(
        collect_list(struct("value", "count")).alias("bins")
    )
    return histograms_df.withColumn("clipped", sigma_clip("bins")).select(
        *SERIES_KEY, "clipped.*"
    )


def _clip_iteratively(points: DataFrame, blocks: Blocks, sigmas: float) -> DataFrame:
    """Sigma-clip with one aggregation per round. Inliers always form a range, so points are never rewritten."""
    has_converged = expr(
        "greatest(high_value - baseline, baseline - low_value) <= reach"
    )
    converged_dfs, remaining_df = [], points
    for n_rounds in count():
        stats_df = materialize(
            remaining_df.groupBy(*SERIES_KEY)
            .agg(
                F.count("*").alias("n_kept"),
                avg("value").alias("baseline"),
                F.min("value").alias("low_value"),
                F.max("value").alias("high_value"),
                (sigmas * stddev_pop("value") + TOLERANCE).alias("reach"),
            )
            .withColumn(
                "baseline", least(greatest("baseline", "low_value"), "high_value")
            )
        )
        converged_dfs.append(
            stats_df.filter(has_converged).withColumn("n_rounds", lit(n_rounds))
        )
        if stats_df.filter(~has_converged).isEmpty():
            break
        remaining_df = salted_join(
            points,
            stats_df.filter(~has_converged),
            SERIES_KEY,
            salt_by="ts",
            blocks=blocks,
        ).filter(
            "value BETWEEN low_value AND high_value AND abs(value - baseline) <= reach"
        )
    point_counts_df = points.groupBy(*SERIES_KEY).agg(F.count("*").alias("n_points"))
    return (
        reduce(DataFrame.union, converged_dfs)
        .drop("reach")
        .join(point_counts_df, SERIES_KEY)
    )
