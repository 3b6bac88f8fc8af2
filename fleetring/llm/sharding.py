"""Split documents into contiguous shards of nearly equal byte size using a global prefix sum."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, call_function, col, count, octet_length

from fleetring.llm.columns import text_or_empty
from fleetring.llm.frames import restore_columns, stash_columns, stored
from fleetring.llm.ordering import order_keys, range_partition_id


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Add ``size``, ``byte_offset``, ``shard`` and ``slot`` to each document.

    Documents are ordered by ``doc_id``, and each occupies its UTF-8 length plus one byte. The total
    byte range is split into ``n_shards`` equal parts, and each document is assigned to the part
    containing its midpoint. A shard therefore deviates from the target size by less than the size
    of the largest document. ``slot`` is the zero-based position within the shard.

    Null text has size 1. Null ids sort first, ties on id are broken by a checksum of the text, and
    duplicate rows get consecutive positions. A text larger than the target shard size may leave
    some shards empty. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    size = octet_length(text_or_empty()).cast("long") + 1
    rows = stash_columns(docs, part=range_partition_id(docs), size=size, **order_keys())
    sizes = stored(rows.select("part", "size", *order_keys()))

    # One row per range partition (at most ordering.MAX_RANGES), which bounds the global window and the broadcast.
    partition_totals = sizes.groupBy("part").agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    cumulative_window = Window.orderBy("part")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_offsets = partition_totals.select(
        "part",
        (F.sum("bytes").over(cumulative_window) - col("bytes")).alias("bytes_before"),
        (F.sum("rows").over(cumulative_window) - col("rows")).alias("rows_before"),
        F.sum("bytes").over(full_window).alias("all_bytes"),
    )
    first_ranks = (
        _with_offsets_and_shards(sizes, partition_offsets, n_shards)
        .groupBy("shard")
        .agg(F.min("rank").alias("first_rank"))
    )
    sharded = _with_offsets_and_shards(rows, partition_offsets, n_shards).join(
        broadcast(first_ranks), "shard"
    )
    sharded = sharded.withColumn("slot", col("rank") - col("first_rank"))
    return restore_columns(docs, sharded, "size", "byte_offset", "shard", "slot")


def _with_offsets_and_shards(
    rows: DataFrame, partition_offsets: DataFrame, n_shards: int
) -> DataFrame:
    cumulative_window = (
        Window.partitionBy("part")
        .orderBy(*order_keys(), "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = rows.join(broadcast(partition_offsets), "part").withColumns(
        {
            "byte_offset": col("bytes_before")
            + F.sum("size").over(cumulative_window)
            - col("size"),
            "rank": col("rows_before") + count("*").over(cumulative_window),
        }
    )
    doubled_midpoint = (2 * col("byte_offset") + col("size")).cast("decimal(20,0)")
    shard = call_function("div", doubled_midpoint * n_shards, 2 * col("all_bytes"))
    return with_offsets.withColumn("shard", shard.cast("int"))


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write the documents to a new directory as Parquet, with one ``shard=N`` partition per shard.

    Each shard is written by multiple tasks, so its size isn't limited by the capacity of one task.
    """
    sharded = assign_shards(docs, n_shards).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)
