"""Append-only reading log, partitioned by arrival date.

A late row with a higher ``seq`` supersedes the logged reading for the same device and timestamp.
To avoid rewriting files, the old ``seq`` goes to a small tombstone table that readers anti-join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when

from fleetring.functions.times import utc_day
from fleetring.operators.admission import deduplicate_feed
from fleetring.operators.decoding import parse_payloads
from fleetring.operators.readings import get_latest_per_timestamp
from fleetring.scale.joins import find_missing_rows
from fleetring.scale.scratch import materialize, scratch_scope
from fleetring.schemas import FEED_SCHEMA
from fleetring.sources.catalog import Catalog
from fleetring.sources.tables import spread, get_time_bounds

READING_LOG_SCHEMA = "devname string, arrival_ts timestamp, seq bigint, datastring string, arrival_date date"
REJECTED_READINGS_SCHEMA = FEED_SCHEMA + ", reason string"


def merge_into_log(catalog: Catalog, feed: DataFrame) -> None:
    """Merge a batch into the log. The merge is idempotent and independent of batch order."""
    in_time_range = col("arrival_ts").between(*get_time_bounds(feed, "arrival_ts"))
    reject_reason = (
        when(isnull("devname"), "unnamed")
        .when(isnull("datastring"), "null_payload")
        .when(~col("is_json"), "invalid_json")
    )
    txn = catalog.begin()
    logged_seqs = (
        txn.base.read("readings", READING_LOG_SCHEMA)
        .filter(in_time_range)
        .groupBy("devname", "arrival_ts")
        .agg(F.max("seq").alias("logged_seq"))
    )
    with scratch_scope():
        parsed = parse_payloads(spread(feed))
        validated = materialize(
            parsed.select(*feed.columns, reject_reason.alias("reason"))
        )
        new_readings = (
            get_latest_per_timestamp(
                validated.filter(isnull("reason")).drop("reason"), "arrival_ts"
            )
            .join(logged_seqs, ["devname", "arrival_ts"], "left")
            .filter("logged_seq IS NULL OR seq > logged_seq")
            .withColumn("arrival_date", utc_day("arrival_ts"))
        )
        rejected = deduplicate_feed(validated.filter(isnotnull("reason")))
        quarantined = txn.base.read("quarantine", REJECTED_READINGS_SCHEMA).filter(
            in_time_range
        )
        txn.append("readings", new_readings.drop("logged_seq"), by_day="arrival_ts")
        txn.append(
            "superseded", new_readings.select(col("logged_seq").alias("seq")).dropna()
        )
        txn.append(
            "quarantine", find_missing_rows(quarantined, rejected, ["seq"])
        ).commit()


def read_log(catalog: Catalog) -> DataFrame:
    """Return the non-superseded readings. They have the feed columns, so ``ReadingLog`` accepts them."""
    snapshot = catalog.snapshot()
    readings = snapshot.read("readings", READING_LOG_SCHEMA)
    return find_missing_rows(
        snapshot.read("superseded", "seq bigint"), readings, ["seq"]
    )
