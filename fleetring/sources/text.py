"""Text file I/O for raw device output and the tab-separated lines spooled by collectors."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from fleetring.operators.framing import feed_line
from fleetring.scale.numbering import add_row_numbers


def write_feed(records: DataFrame, path: str) -> None:
    """Write one UTF-8 line per record, without a header. The output directory must not exist."""
    records.select(feed_line()).write.text(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the feed lines in a directory as ``(line_id, landed_ts, raw_line, file)``."""
    return number_lines(read_file_lines(spark.read, path))


def read_file_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read unnumbered text lines. They have no timestamp, so the file modification time is used."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_modification_time").alias("landed_ts"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("raw_line"),
    )


def number_lines(lines: DataFrame, after: int = 0) -> DataFrame:
    """Assign a ``line_id`` to unshuffled ``read_file_lines`` output, by modification time and then file order."""
    indexed = lines.withColumn("in_split", monotonically_increasing_id())
    numbered = add_row_numbers(
        indexed, ["landed_ts", "file", "split", "in_split"], "line_id"
    )
    return numbered.select(
        (col("line_id") + after).alias("line_id"), "landed_ts", "raw_line", "file"
    )


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of raw output, one file per connection, as a captures table with a ``file`` column.

    Files in a subdirectory named ``devname=<name>`` belong to that device; others have no device name.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    file_path = col("_metadata.file_path")
    encoded_name = regexp_extract(file_path, r"/devname=([^/]*)/[^/]*$", 1)
    captures = files.select(
        col("_metadata.file_modification_time").alias("received_ts"),
        file_path.alias("file"),
        url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias("devname"),
        col("value").alias("raw_text"),
    )
    numbered = add_row_numbers(captures, ["received_ts", "file"], "capture_id")
    return numbered.select("capture_id", "received_ts", "devname", "raw_text", "file")
