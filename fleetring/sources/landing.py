"""Landing zones, where collectors write files for streaming jobs to ingest."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamReader

from fleetring.scale.shuffles import write_partitioned
from fleetring.sources.files import Folder
from fleetring.sources.text import read_file_lines


class Landing(NamedTuple):
    """A landing folder. Each micro-batch reads up to ``max_files`` unprocessed files, oldest first.

    Streams also accept a plain path, which uses the default limit.
    """

    path: str
    max_files: int | None = 1000


def _create_stream_reader(
    spark: SparkSession, landing: Landing | str
) -> tuple[DataStreamReader, str]:
    path, max_files = landing if isinstance(landing, Landing) else Landing(landing)
    return (
        spark.readStream.options(
            **{"maxFilesPerTrigger": max_files} if max_files else {}
        ),
        path,
    )


def read_landing(spark: SparkSession, landing: Landing | str, schema: str) -> DataFrame:
    """Stream the Parquet files that arrive in the landing folder or its subfolders."""
    reader, path = _create_stream_reader(spark, landing)
    return reader.schema(schema).parquet(path, recursiveFileLookup=True)


def read_text_landing(spark: SparkSession, landing: Landing | str) -> DataFrame:
    """Stream the text files that arrive in the landing folder or its subfolders, using ``text.read_file_lines``."""
    return read_file_lines(*_create_stream_reader(spark, landing))


def batch_number(df: DataFrame, by: str, n_batches: int) -> Column:
    """Return a zero-based batch number that splits the rows into similar-sized ranges of the ID column ``by``."""
    quantiles = [k / n_batches for k in range(1, n_batches + 1)]
    bounds = df.agg(percentile_approx(by, quantiles)).first()[0] or []
    return sum(((col(by) > bound).cast("int") for bound in bounds[:-1]), lit(0))


class TableReplayer:
    """Replays a stored table into a landing folder batch by batch, to backfill through a stream."""

    def __init__(self, df: DataFrame, by: str, n_batches: int, root: str):
        self._folder = Folder(df.sparkSession, root)
        # Files within a batch are unordered, so they must be read in the same micro-batch.
        self.landing = Landing(f"{self._folder.path}/landing", max_files=None)
        self._folder.make("landing")
        batched_df = df.withColumn("batch", batch_number(df, by, n_batches))
        write_partitioned(batched_df, "batch", by, f"{self._folder.path}/waiting")

    def land(self, batch: int) -> None:
        """Atomically move all files of one batch into the landing folder."""
        if self._folder.exists(f"waiting/batch={batch}"):
            self._folder.rename(f"waiting/batch={batch}", f"landing/{batch:06d}")
