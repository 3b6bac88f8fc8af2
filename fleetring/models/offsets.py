"""Estimate each sensor's bias relative to the fleet.

Each hourly mean is modelled as the fleet's level in that hour plus the series' bias, with a ridge
penalty on the biases. Given the levels, a bias is the sum of its series' residuals divided by
``n_hours + 1``. Substituting this leaves one linear equation per hour, regardless of fleet size::

    n_series[h] * level[h] - sum over series in h of shrunk(level) = target[h]

where ``shrunk(x)`` is the sum of ``x`` over a series' hours, divided by ``n_hours + 1``, and
``target[h]`` is the sum of ``mean - shrunk(mean)`` over the series in hour ``h``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, lit

from fleetring.operators.statistics import compute_hourly_means
from fleetring.scale.scratch import materialize
from fleetring.schemas import QUANTITY_KEY, SERIES_KEY

FLEET_HOUR_KEY = [*QUANTITY_KEY, "hour"]
MAX_DIRECT_HOURS = 1024
RELATIVE_TOLERANCE = 1e-12


def sensor_offsets(
    points: DataFrame, max_direct_hours: int = MAX_DIRECT_HOURS
) -> DataFrame:
    """Estimate the ``bias`` of every series. Time ranges too long for a dense hour matrix are solved iteratively."""
    means = materialize(compute_hourly_means(points))
    # The levels absorb any per-hour shift, so subtract each hour's minimum to keep the biases precise for large values.
    hourly_minimums = materialize(
        means.groupBy(*FLEET_HOUR_KEY).agg(F.min("mean").alias("floor"))
    )
    hours = materialize(
        means.join(hourly_minimums, FLEET_HOUR_KEY)
        .select(*SERIES_KEY, "hour", (col("mean") - col("floor")).alias("mean"))
        .withColumn("n_hours", count("*").over(Window.partitionBy(*SERIES_KEY)))
        .withColumn("target", _subtract_shrunk_mean(col("mean")))
    )
    equations = materialize(
        hours.groupBy(*FLEET_HOUR_KEY).agg(
            count("*").alias("n_series"), F.sum("target").alias("target")
        )
    )
    max_hours = (
        equations.groupBy(*QUANTITY_KEY).count().agg(F.max("count")).first()[0] or 0
    )
    solve = (
        _solve_directly
        if max_hours <= max_direct_hours
        else partial(_solve_iteratively, n_unknowns=max_hours)
    )
    fitted = hours.join(materialize(solve(hours, equations)), FLEET_HOUR_KEY)
    bias = F.sum(col("mean") - col("level")) / (col("n_hours") + 1)
    return fitted.groupBy(*SERIES_KEY, "n_hours").agg(bias.alias("bias"))


def _subtract_shrunk_mean(value: Column) -> Column:
    """Subtract the series' shrunk mean. With one row per hour, the window size is bounded by the time range."""
    return value - F.sum(value).over(Window.partitionBy(*SERIES_KEY)) / (
        col("n_hours") + 1
    )


def _solve_directly(hours: DataFrame, equations: DataFrame) -> DataFrame:
    """Compute partial hour matrices in each task, then sum them and solve one small dense system per quantity."""

    def compute_gram_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for quantity, series in batch.groupby(QUANTITY_KEY):
                lengths = series["hours"].map(len).to_numpy()
                unique_hours, hour_idx = np.unique(
                    np.concatenate(list(series["hours"])), return_inverse=True
                )
                indicator = np.zeros((len(series), len(unique_hours)))
                indicator[np.repeat(np.arange(len(series)), lengths), hour_idx] = 1
                gram = (indicator.T / (lengths + 1)) @ indicator
                row_idx, col_idx = np.nonzero(gram)
                entries = {
                    "hour": unique_hours[row_idx],
                    "other": unique_hours[col_idx],
                    "weight": -gram[row_idx, col_idx],
                }
                yield pd.DataFrame(dict(zip(QUANTITY_KEY, quantity)) | entries)

    def solve_levels(entries: pd.DataFrame) -> pd.DataFrame:
        matrix = entries.pivot(index="hour", columns="other", values="weight").fillna(0)
        diagonal = entries[entries["hour"] == entries["other"]].sort_values("hour")
        return diagonal[FLEET_HOUR_KEY].assign(
            level=np.linalg.solve(matrix, diagonal["target"])
        )

    key_schema = "sensorname string, metric string, unit string, hour bigint"
    hours_by_series = hours.groupBy(*SERIES_KEY).agg(
        collect_list("hour").alias("hours")
    )
    gram_entries = hours_by_series.sortWithinPartitions(*QUANTITY_KEY).mapInPandas(
        compute_gram_entries, f"{key_schema}, other bigint, weight double"
    )
    diagonal_entries = equations.withColumn("other", col("hour")).withColumnRenamed(
        "n_series", "weight"
    )
    return (
        gram_entries.unionByName(diagonal_entries, allowMissingColumns=True)
        .groupBy(*FLEET_HOUR_KEY, "other")
        .agg(F.sum("weight").alias("weight"), F.sum("target").alias("target"))
        .groupBy(*QUANTITY_KEY)
        .applyInPandas(solve_levels, f"{key_schema}, level double")
    )


def _solve_iteratively(
    hours: DataFrame, equations: DataFrame, n_unknowns: int
) -> DataFrame:
    """Solve all quantities at once by preconditioned conjugate gradients, with one pass over the data per iteration."""

    def sum_per_quantity(expression: str) -> Column:
        return F.sum(expr(expression)).over(Window.partitionBy(*QUANTITY_KEY))

    residual_norm_sq = sum_per_quantity("residual * residual / n_series")
    is_unconverged = col("energy") > col("goal")
    state = (
        equations.withColumns({"level": lit(0.0), "residual": col("target")})
        .withColumns(
            {"direction": expr("residual / n_series"), "energy": residual_norm_sq}
        )
        .withColumn("goal", col("energy") * RELATIVE_TOLERANCE**2)
    )
    # Exact arithmetic needs at most one iteration per unknown; far more means rounding error has stalled convergence.
    for _ in range(4 * n_unknowns + 20):
        if (state := materialize(state)).where(is_unconverged).isEmpty():
            return state.select(*FLEET_HOUR_KEY, "level")
        matvec_products = (
            hours.join(
                state.where(is_unconverged).select(*FLEET_HOUR_KEY, "direction"),
                FLEET_HOUR_KEY,
            )
            .withColumn("image", _subtract_shrunk_mean(col("direction")))
            .groupBy(*FLEET_HOUR_KEY)
            .agg(F.sum("image").alias("image"))
        )
        next_state = (
            state.join(matvec_products, FLEET_HOUR_KEY)
            .withColumn("stride", col("energy") / sum_per_quantity("direction * image"))
            .withColumn("level", expr("level + stride * direction"))
            .withColumn("residual", expr("residual - stride * image"))
            .withColumns(
                {"turn": residual_norm_sq / col("energy"), "energy": residual_norm_sq}
            )
            .withColumn("direction", expr("residual / n_series + turn * direction"))
        )
        state = state.where(~is_unconverged).union(next_state.select(*state.columns))
    raise ArithmeticError("the fleet's hourly levels don't converge")
