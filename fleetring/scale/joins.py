"""Equi-joins and as-of joins whose left side may be heavily skewed toward one key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from fleetring.scale.blocks import Blocks
from fleetring.scale.scans import last_seen, next_non_null, scan
from fleetring.scale.shuffles import repartition_by_keys

MAX_BROADCAST_BYTES = 16 << 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its JSON size is within ``MAX_BROADCAST_BYTES``.

    Intended for joins on low-cardinality keys, such as states or metrics, which a shuffle cannot distribute evenly.
    """
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    salt_by: str,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Join a DataFrame with many rows per key to a lookup table with few rows per key.

    Only hot keys are salted, in proportion to their row count. The salt is a hash of the ``salt_by``
    column, so a retried task sends each row to the same partition. Spark still broadcasts the lookup
    table if its measured size allows, and its adaptive skew join handles large numbers of identical
    rows, which hashing cannot split.
    """
    blocks = blocks or Blocks.measure(df, on)
    if not blocks.crowded:
        return df.join(lookup_df, list(on), how)
    salted_df = blocks.with_salt_count(df, on).select(
        *df.columns, pmod(xxhash64(salt_by), "_salts").alias("_salt")
    )
    replicated_df = blocks.with_salt_count(lookup_df, on).select(
        *lookup_df.columns, explode(sequence(lit(0), col("_salts") - 1)).alias("_salt")
    )
    return salted_df.join(blocks.share(replicated_df), [*on, "_salt"], how).drop(
        "_salt"
    )


def repartition_join(
    df: DataFrame, lookup_df: DataFrame, key: str, *, salt_by: str, blocks: Blocks
) -> DataFrame:
    """Join one split from ``Blocks.separate``, partitioning the result by key or, if skewed, by ``salt_by``.

    Partitions are sized by row count. Both sides are repartitioned, because Spark would otherwise
    shuffle ``df`` to match the lookup table's partitioning.
    """
    joined_df = blocks.gather(df, key).join(blocks.bring(lookup_df, key), key)
    return (
        repartition_by_keys(joined_df, blocks.n_rows, salt_by)
        if blocks.crowded
        else joined_df
    )


def find_missing_rows(
    target_df: DataFrame, source_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target. The source must be unique by key."""
    return source_df.join(
        target_df.select(*key).distinct(), list(key), "left_anti"
    ).select(*source_df.columns)


def insert_missing(
    target_df: DataFrame, source_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    return target_df.unionByName(
        find_missing_rows(target_df, source_df, key), allowMissingColumns=True
    )


def as_of(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Add the nearest ``right_df`` rows with the same key as struct columns, null where there is no match.

    ``before`` is the last right row strictly before the left row's ``time_col``, and ``after`` is the
    first one at or after it. ``right_df`` must be unique per key and ``time_col``. Both sides are
    unioned and sorted together, which avoids a range join.
    """
    right_struct = struct(*(name for name in right_df.columns if name not in keys))
    union_df = left_df.withColumn("_is_mark", lit(0)).unionByName(
        right_df.select(
            *keys, time_col, lit(1).alias("_is_mark"), right_struct.alias("_mark")
        ),
        allowMissingColumns=True,
    )
    blocks = blocks or Blocks.measure(union_df, keys, [time_col])
    matched_df = scan(
        union_df,
        keys,
        [time_col, "_is_mark"],
        blocks,
        before=last_seen("_mark"),
        after=next_non_null("_mark"),
    )
    return matched_df.filter("_is_mark = 0").drop("_is_mark", "_mark")
