"""Split raw device output into records, and serialize and parse tab-separated feed lines."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    isnull,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    rtrim,
    substring_index,
    when,
)

# Wire format: the maximum record size a collector accepts, its fallback device name, and
# the null marker used in feed lines.
MAX_RECORD_BYTES = 10_239
DEFAULT_NAME = "default"
NULL_FIELD = r"\N"


def frame_records(captures: DataFrame, max_bytes: int = MAX_RECORD_BYTES) -> DataFrame:
    """Split ``raw_text`` on CR and LF into numbered records, with the text of each in ``datastring``.

    ``outcome`` is ``oversized``, ``unterminated`` (the connection ended mid-record) or ``ok``.
    """
    raw_records = regexp_extract_all("raw_text", lit(r"[^\r\n]++[\r\n]?"), 0)
    passthrough_cols = [name for name in captures.columns if name != "raw_text"]
    record = rtrim("piece", lit("\r\n"))
    outcome = (
        when(octet_length(record) > max_bytes, "oversized")
        .when(octet_length(record) == octet_length("piece"), "unterminated")
        .otherwise("ok")
    )
    return captures.select(
        *passthrough_cols, posexplode(raw_records).alias("index", "piece")
    ).select(
        *passthrough_cols,
        (col("index") + 1).alias("record_no"),
        record.alias("datastring"),
        octet_length(record).alias("n_bytes"),
        outcome.alias("outcome"),
    )


def tag_device(records: DataFrame, default: str = DEFAULT_NAME) -> DataFrame:
    """Replace a null or empty ``devname`` with the default name."""
    name = col("devname")
    return records.withColumn("devname", when(name != "", name).otherwise(default))


def stamp_arrival(
    records: DataFrame, arrival_ts: Column | datetime | None = None
) -> DataFrame:
    """Add the ingestion time as ``arrival_ts``, defaulting to now. The device clock is never used."""
    return records.withColumn(
        "arrival_ts", current_timestamp() if arrival_ts is None else lit(arrival_ts)
    )


def feed_line() -> Column:
    """Serialize the payload and device name as a tab-separated line, without escaping."""
    payload, name = (
        coalesce(field, lit(NULL_FIELD)) for field in ("datastring", "devname")
    )
    return concat(payload, lit("\t"), name)


def split_lines(lines: DataFrame) -> DataFrame:
    """Split ``raw_line`` at its last tab, since payloads may contain tabs but device names may not.

    Adds ``datastring``, ``devname`` and ``defect``, which is ``empty``, ``malformed`` or null.
    """
    line = col("raw_line")
    is_malformed = ~line.contains("\t") | line.contains("\r") | line.contains("\n")
    defect = when(line.isNull() | (line == ""), "empty").when(is_malformed, "malformed")
    name = substring_index(line, "\t", -1)
    payload = left(line, length(line) - length(name) - 1)

    def parse_field(text: Column) -> Column:
        return when(isnull("defect") & (text != NULL_FIELD), text)

    return lines.withColumn("defect", defect).withColumns(
        {"datastring": parse_field(payload), "devname": parse_field(name)}
    )
