"""Spark session creation and tuning for fleetring jobs."""

from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96 encoding, this one has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Loads and micro-batches rerun the same plans, so cache the generated code to compile each only once.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Payloads compress about 10x in Parquet, so this is roughly 300 MB of uncompressed data per task.
PARQUET_BYTES_PER_PARTITION = 32 << 20
MAX_SHUFFLE_PARTITIONS = 400_000


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The settings only affect performance; any session gives the same results."""
    builder = SparkSession.builder.appName("fleetring").config(
        map=SPARK_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, parquet_bytes: int) -> None:
    """Set the number of shuffle partitions from the input size, unless it is already configured."""
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        n_partitions = min(
            parquet_bytes // PARQUET_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
        )
        spark.conf.set(
            "spark.sql.shuffle.partitions",
            max(n_partitions, spark.sparkContext.defaultParallelism),
        )
