"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    lit,
    percentile,
    shiftright,
    size,
    sort_array,
    when,
)

from fleetring.functions.integers import Operand, as_long
from fleetring.scale.blocks import Blocks
from fleetring.scale.scans import group_aggregate, running_aggregate, scan
from fleetring.scale.scratch import materialize


def describe_groups(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    fits_task: bool = False,
    repeats: Operand = 1,
) -> DataFrame:
    """Compute ``n_points`` and the minimum, maximum, mean and median of each group's non-null values.

    ``repeats`` is each row's frequency weight. Spark's built-in median holds a group's distinct values
    in one task's memory, so it is used only if the caller sets ``fits_task`` or every group is measured
    to fit in a task. Otherwise the middle values are selected by a rank computed block by block.
    """
    values_df = df.select(
        *keys, value.alias("_value"), as_long(repeats).alias("_n")
    ).dropna(subset="_value")
    built_in_median = percentile("_value", 0.5, col("_n"))
    if fits_task:
        return _summarize_value_counts(values_df, keys, built_in_median)

    counts_df = materialize(
        values_df.groupBy(*keys, "_value").agg(F.sum("_n").alias("_n"))
    )
    blocks = Blocks.measure(counts_df, keys, ["_value"])
    if not blocks.crowded:
        return _summarize_value_counts(counts_df, keys, built_in_median)

    ranked_df = scan(
        counts_df,
        keys,
        ["_value"],
        blocks.lazy(),
        _upto=running_aggregate(F.sum, "_n"),
        _all=group_aggregate(F.sum, "_n"),
    )
    middle_value = when(
        expr("2 * _upto >= _all AND 2 * (_upto - _n) <= _all"), col("_value")
    )
    return _summarize_value_counts(
        ranked_df, keys, (F.min(middle_value) + F.max(middle_value)) / 2
    )


def describe_arrays(df: DataFrame, keys: Sequence[str], array_col: str) -> DataFrame:
    """Compute the ``describe_groups`` statistics when each row holds all of its group's values in an array."""
    n = size(array_col)
    sorted_values = col("_ordered")
    total = aggregate(array_col, lit(0.0), lambda acc, x: acc + x)
    return df.withColumn("_ordered", sort_array(array_col)).select(
        *keys,
        n.cast("long").alias("n_points"),
        sorted_values[0].alias("min_value"),
        sorted_values[n - 1].alias("max_value"),
        (total / n).alias("mean_value"),
        (
            (sorted_values[shiftright(n - 1, 1)] + sorted_values[shiftright(n, 1)]) / 2
        ).alias("median_value"),
    )


def _summarize_value_counts(
    counts_df: DataFrame, keys: Sequence[str], median: Column
) -> DataFrame:
    return counts_df.groupBy(*keys).agg(
        F.sum("_n").alias("n_points"),
        F.min("_value").alias("min_value"),
        F.max("_value").alias("max_value"),
        (F.sum(col("_value") * col("_n")) / F.sum("_n")).alias("mean_value"),
        median.alias("median_value"),
    )
