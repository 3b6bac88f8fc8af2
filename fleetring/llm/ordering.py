"""Corpus sort order and range partitioning, so that no window has to process the whole corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    get,
    lit,
    percentile_approx,
    shiftright,
    when,
)

from fleetring.llm.columns import constant_array, text_or_empty
from fleetring.llm.frames import get_shuffle_partitions

# Ranges are hash-partitioned across tasks, so each task needs several to keep the load balanced.
RANGES_PER_PARTITION = 8
MAX_RANGES = 1 << 17
NULL_ID_SENTINEL = -(1 << 63)


def order_keys() -> dict[str, Column]:
    """Return the document sort keys: ``doc_id`` (nulls first), then the CRC-32 of the text as a tiebreaker."""
    return {
        "order_id": coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)),
        "order_tie": crc32(text_or_empty().cast("binary")),
    }


def range_partition_id(docs: DataFrame) -> Column:
    """Return a range id that is monotonic in ``order_keys`` and splits the documents into ranges of similar count.

    Range boundaries are quantiles of the ids, embedded as literals so that task retries are
    deterministic. An id that spans several quantiles is spread across those ranges by text checksum.
    """
    doc_id, tiebreaker = order_keys().values()
    n_ranges = min(
        get_shuffle_partitions(docs.sparkSession) * RANGES_PER_PARTITION, MAX_RANGES
    )
    probabilities = constant_array([i / n_ranges for i in range(1, n_ranges)], "double")
    quantiles = docs.agg(
        percentile_approx(doc_id, probabilities, 4 * n_ranges)
    ).first()[0]
    bounds = constant_array(quantiles or [], "long")
    steps = constant_array(
        [1 << bit for bit in reversed(range(n_ranges.bit_length()))], "int"
    )

    def bisect_bounds(predicate) -> Column:
        return aggregate(
            steps,
            lit(0),
            lambda acc, step: when(
                predicate(get(bounds, acc + step - 1)), acc + step
            ).otherwise(acc),
        )

    first_range = bisect_bounds(lambda bound: bound < doc_id)
    last_range = bisect_bounds(lambda bound: bound <= doc_id)
    return first_range + shiftright(tiebreaker * (last_range - first_range + 1), 32)
