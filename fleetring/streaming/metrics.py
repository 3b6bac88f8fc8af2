"""Streaming tables of measurements, fleet statistics and latest values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from fleetring.functions.payloads import VALUE_TYPE
from fleetring.functions.times import SECONDS_PER_HOUR, floor_time
from fleetring.jobs.repeats import drop_previously_seen
from fleetring.operators.admission import deduplicate_feed, validate_lines
from fleetring.operators.decoding import decode_payloads
from fleetring.operators.metrics import measurements, extract_numeric_measurements
from fleetring.scale.scratch import materialize
from fleetring.schemas import FEED_SCHEMA, FEED_LINES_SCHEMA, QUANTITY_KEY, SERIES_KEY
from fleetring.sources.catalog import Catalog, Transaction
from fleetring.sources.landing import Landing, read_landing
from fleetring.sources.tables import conform_to_schema
from fleetring.streaming.batches import start_micro_batch_query

MEASUREMENTS_SCHEMA = (
    "line_id bigint, pos int, devid bigint, devname string, serialnum string, "
    "arrival_ts timestamp, sensorname string, metric string, timemillis bigint, "
    f"value {VALUE_TYPE}, unit string"
)
METRIC_WINDOWS_SCHEMA = (
    "window_start timestamp, sensorname string, metric string, unit string, n_values bigint, "
    "mean_value double, min_value double, max_value double"
)
LATEST_VALUES_SCHEMA = (
    "devname string, sensorname string, metric string, unit string, arrival_ts timestamp, "
    f"seq bigint, value {VALUE_TYPE}"
)
WINDOW_S = SECONDS_PER_HOUR
SLIDE_S = 900


def stream_metrics(
    landing: Landing | str,
    output: Catalog,
    checkpoint: str,
    devices: DataFrame,
    **trigger: bool | str,
) -> StreamingQuery:
    """Flatten incoming feed lines into ``measurements`` and append invalid lines to ``refused_lines``."""

    def stage_batch(txn: Transaction, batch: DataFrame) -> None:
        validated = materialize(
            validate_lines(drop_previously_seen(txn, batch, "line_id"), devices)
        )
        is_valid = col("outcome") == "staged"
        flattened = measurements(decode_payloads(validated.filter(is_valid), "sensors"))
        txn.append("measurements", conform_to_schema(flattened, MEASUREMENTS_SCHEMA))
        txn.append(
            "refused_lines",
            validated.filter(~is_valid).select(*batch.columns, "outcome"),
        )

    lines = read_landing(output.spark, landing, FEED_LINES_SCHEMA)
    return start_micro_batch_query(lines, output, checkpoint, stage_batch, **trigger)


def stream_metric_windows(
    landing: Landing | str, output: Catalog, checkpoint: str, **trigger: bool | str
) -> StreamingQuery:
    """Upsert sliding-window fleet statistics into ``metric_windows``, accepting arbitrarily late rows."""
    window_key = ["window_start", *QUANTITY_KEY]

    def stage_batch(txn: Transaction, batch: DataFrame) -> None:
        # Pre-aggregate per slide interval so only the partial aggregates are replicated to each window.
        panes = (
            _extract_numeric_measurements(
                deduplicate_feed(drop_previously_seen(txn, batch))
            )
            .groupBy(floor_time("arrival_ts", SLIDE_S).alias("pane"), *QUANTITY_KEY)
            .agg(
                count("*").alias("n_values"),
                avg(col("value").cast("double")).alias("mean_value"),
                F.min(col("value").cast("double")).alias("min_value"),
                F.max(col("value").cast("double")).alias("max_value"),
            )
        )
        window = F.window("pane", f"{WINDOW_S} seconds", f"{SLIDE_S} seconds")
        partial_aggregates = panes.withColumn(
            "window_start", window["start"]
        ).unionByName(
            txn.base.read("metric_windows", METRIC_WINDOWS_SCHEMA),
            allowMissingColumns=True,
        )
        merged = partial_aggregates.groupBy(*window_key).agg(
            F.sum("n_values").alias("n_values"),
            (F.sum(expr("mean_value * n_values")) / F.sum("n_values")).alias(
                "mean_value"
            ),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            count("pane").alias("n_new_panes"),
        )
        txn.upsert(
            "metric_windows",
            merged.filter("n_new_panes > 0").drop("n_new_panes"),
            window_key,
        )

    feed = read_landing(output.spark, landing, FEED_SCHEMA)
    return start_micro_batch_query(feed, output, checkpoint, stage_batch, **trigger)


def stream_latest_values(
    landing: Landing | str, output: Catalog, checkpoint: str, **trigger: bool | str
) -> StreamingQuery:
    """Upsert the latest value of each series into ``latest_values``.

    ``max`` is insensitive to order and duplicates and is partially aggregated before the shuffle,
    so this uses a native streaming aggregation with one small state row per series.
    """
    latest_values = (
        _extract_numeric_measurements(read_landing(output.spark, landing, FEED_SCHEMA))
        .groupBy(*SERIES_KEY)
        .agg(F.max(struct("arrival_ts", "seq", "pos", "value")).alias("newest"))
        .select(*SERIES_KEY, "newest.arrival_ts", "newest.seq", "newest.value")
    )

    def stage_batch(txn: Transaction, updates: DataFrame) -> None:
        txn.upsert("latest_values", updates, SERIES_KEY)

    return start_micro_batch_query(
        latest_values, output, checkpoint, stage_batch, stateful=True, **trigger
    )


def _extract_numeric_measurements(feed: DataFrame) -> DataFrame:
    return extract_numeric_measurements(
        decode_payloads(feed.filter(isnotnull("devname")), "sensors")
    )
