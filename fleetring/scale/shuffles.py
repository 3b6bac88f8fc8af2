"""Shuffles whose partition count scales with the row count, keeping the rows per task bounded.

Spark sizes partitions by compressed bytes. Readings are so repetitive that they take tens of times
more space once decompressed and sorted.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fleetring.session import MAX_SHUFFLE_PARTITIONS

TASK_ROWS_SETTING = "spark.fleetring.taskRows"
TASK_ROWS = 100_000


def repartition_by_keys(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Hash-partition about ``n_rows`` rows by key.

    Windows and aggregations that include the keys need no further shuffle.
    """
    n_partitions = _compute_partition_count(df.sparkSession, n_rows)
    return (
        df.repartition(n_partitions, *keys) if n_partitions else df.repartition(*keys)
    )


def repartition_by_range(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition a materialized DataFrame, unless all of its rows fit in one task."""
    n_partitions = _compute_partition_count(df.sparkSession, df.count())
    return df.repartitionByRange(n_partitions, *order_by) if n_partitions else df


def union_without_partitioning(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames, keeping their partitions but hiding their output partitioning from the planner.

    Spark 4.1 may plan a join on a partitioning that all inputs share, then run the union without it, which fails.
    """
    if len(dfs) == 1:
        return dfs[0]
    return reduce(
        DataFrame.unionByName, (df.coalesce(MAX_SHUFFLE_PARTITIONS) for df in dfs)
    )


def write_partitioned(
    df: DataFrame, partition_col: str, id_col: str, path: str
) -> None:
    """Write a materialized DataFrame as Parquet, partitioned by ``partition_col``.

    The writer sorts all rows in a task, so the data is first range-partitioned by partition value and ID.
    """
    repartition_by_range(df, partition_col, id_col).write.partitionBy(
        partition_col
    ).parquet(path)


def _compute_partition_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return a partition count rounded up to a multiple of the cores, or None to defer to Spark if one is enough."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, None) or TASK_ROWS)
    if n_rows <= rows_per_task:
        return None
    n_cores = spark.sparkContext.defaultParallelism
    return min(
        math.ceil(n_rows / (rows_per_task * n_cores)) * n_cores, MAX_SHUFFLE_PARTITIONS
    )
