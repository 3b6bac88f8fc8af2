"""Input tables: one Parquet file or directory per table, named ``<table>.parquet``."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros
from pyspark.sql.types import StructType

from fleetring.functions.times import add_seconds, to_micros
from fleetring.schemas import INPUT_TABLE_SCHEMAS

# Spark's minimum scan split size, and the input size that a single task processes quickly.
MIN_SPLIT_BYTES = 4 << 20
SMALL_INPUT_BYTES = 1 << 20


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


@cache
def column_types(schema: str) -> dict[str, str]:
    """Map each column of a DDL schema to its type, formatted as in ``DataFrame.dtypes``."""
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of a DDL schema, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in existing_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in column_types(schema).items()
        )
    )


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(0).drop("id"), schema).limit(0)


def get_time_bounds(
    df: DataFrame, ts_col: Column | str, margin_s: int = 0
) -> list[Column]:
    """Return the min and max timestamps, padded by ``margin_s``, as literals that enable file skipping."""
    min_micros, max_micros = df.agg(
        F.min(to_micros(ts_col)), F.max(to_micros(ts_col))
    ).first()
    bounds = ((min_micros, -margin_s), (max_micros, margin_s))
    return [
        add_seconds(timestamp_micros(lit(micros).cast("long")), offset_s)
        for micros, offset_s in bounds
    ]


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate total input size from plan statistics without running a job. The result is very large if unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def spread(df: DataFrame, *keys: str, min_bytes: int = SMALL_INPUT_BYTES) -> DataFrame:
    """Repartition a scan with too few splits to use all cores. Tiny and large inputs are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    has_few_splits = (
        min_bytes < estimate_input_bytes(df) < num_cores * MIN_SPLIT_BYTES / 2
    )
    return df.repartition(num_cores, *keys) if has_few_splits else df
