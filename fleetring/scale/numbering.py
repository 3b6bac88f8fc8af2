"""Consecutive global row numbers, without shuffling all rows into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from fleetring.scale.scratch import materialize


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers, starting at 1 and ordered by ``order_by``.

    The sorted rows are materialized with Spark's monotonically increasing IDs, which are consecutive
    within a partition. Materializing keeps the IDs stable even if an executor is lost later.
    """
    id_columns = {
        "_partition": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(id_columns)
    )
    # One row per shuffle partition, which bounds the size of both the window and the broadcast.
    partition_sizes_df = sorted_df.groupBy("_partition").agg(
        count("*").alias("_n"), F.max("_id").alias("_last")
    )
    offset = F.sum("_n").over(Window.orderBy("_partition")) - col("_last")
    offsets_df = broadcast(
        partition_sizes_df.select("_partition", offset.alias("_offset"))
    )
    return sorted_df.join(offsets_df, "_partition").select(
        *df.columns, (col("_id") + col("_offset")).alias(output_col)
    )
