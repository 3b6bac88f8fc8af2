"""DataFrame helpers shared by the corpus operators: column name collisions, scratch tables and joins."""

import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline_outer, lit

from fleetring.scale.scratch import create_scratch_folder, scratch_scope

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_BROADCAST_BYTES = 16 << 20


def stash_columns(df: DataFrame, **input_cols: Column) -> DataFrame:
    """Add the named input columns and give the original columns temporary names to avoid collisions."""
    stashed_names = (f"_held_{i}" for i in range(len(df.columns)))
    return df.select("*", *input_cols.values()).toDF(*stashed_names, *input_cols)


def restore_columns(
    original_df: DataFrame, stashed_df: DataFrame, *result_names: str
) -> DataFrame:
    """Undo ``stash_columns``. Each result column replaces the original column of the same name, or is appended."""
    result_cols = {name.lower(): col(name) for name in result_names}
    cols = [
        result_cols.pop(name.lower(), col(f"_held_{i}").alias(name))
        for i, name in enumerate(original_df.columns)
    ]
    return stashed_df.select(*cols, *result_cols.values())


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into columns. Using a generator stops downstream filters from recomputing it."""
    return df.select("*", inline_outer(array(struct_col)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_without_coalescing(df: DataFrame, key: str) -> GroupedData:
    """Group by ``key`` without letting AQE coalesce partitions, for rows that are small but expensive to process."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), key).groupBy(key)


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    spark, path = df.sparkSession, f"{folder}/rows"
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch folder, clean up its shuffle files, and read it back."""
    return _write_and_reload(df, create_scratch_folder(df.sparkSession))


def materialize_result(
    spark: SparkSession, compute_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute_fn`` and delete the intermediate scratch tables it created."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return _write_and_reload(compute_fn(), folder)


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough; otherwise leave it to a shuffle join."""
    total_bytes = df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle, including its class definitions, and unpickles as that value."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
