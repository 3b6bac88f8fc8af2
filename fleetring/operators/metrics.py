"""Flatten decoded payloads into typed measurements and numeric points."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    exists,
    flatten,
    get,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetring.functions.strict_json import with_column_evaluated_once
from fleetring.operators.decoding import decode_payloads
from fleetring.scale.joins import salted_join
from fleetring.scale.numbering import add_row_numbers
from fleetring.schemas import SERIES_KEY

MEASUREMENT_COLUMNS = ["sensorname", "metric", "timemillis", "value", "unit"]
METRICS_ORDER = ["devname", "updatetime", "sensorname", "metric"]
WIDE_METRICS = ["rh", "pressure", "pm25", "pm10", "co2", "voc", "vbat"]


def explode_sensors(decoded: DataFrame) -> DataFrame:
    """Explode ``sensors`` into one row per entry, with its ``data`` and the count of preceding measurements."""
    with_offsets = decoded.withColumn("_n_before", _measurement_offsets())
    entries = with_offsets.select("*", posexplode("sensors").alias("_index", "_entry"))
    return entries.select(
        *(name for name in decoded.columns if name != "sensors"),
        col("_entry.sensor").alias("sensorname"),
        col("_entry.data").alias("data"),
        col("_n_before")[col("_index")].alias("n_before"),
    )


def explode_measurements(sensors: DataFrame) -> DataFrame:
    """Explode ``data`` into one row per ``item``, with its 1-based position in the payload as ``pos``."""
    items = sensors.select("*", posexplode("data").alias("_index", "item"))
    with_position = items.withColumn("pos", col("n_before") + col("_index") + 1)
    return with_position.drop("data", "n_before", "_index")


def cast_metrics(items: DataFrame) -> DataFrame:
    """Replace ``item`` with the typed columns ``metric``, ``timemillis``, ``value`` and ``unit``."""
    return items.select("*", "item.*").drop("item").withColumnRenamed("name", "metric")


def measurements(decoded: DataFrame) -> DataFrame:
    """Flatten ``sensors`` into one typed row per measurement, keeping duplicates."""
    return cast_metrics(explode_measurements(explode_sensors(decoded)))


def extract_numeric_measurements(decoded: DataFrame) -> DataFrame:
    """Return measurements with a non-null sensor name, metric and value. Null units become empty strings."""
    named_measurements = measurements(decoded).filter(
        isnotnull("sensorname") & isnotnull("metric")
    )
    return named_measurements.filter(isnotnull("value")).fillna("", subset=["unit"])


def extract_metric_points(readings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the payload's last value per series and ``ts`` as a double, keeping ``passthrough_cols``."""
    deduplicated = with_column_evaluated_once(
        readings, "sensors", _deduplicate_sensor_values()
    )
    return extract_numeric_measurements(deduplicated).select(
        *SERIES_KEY, "ts", *passthrough_cols, col("value").cast("double")
    )


def metrics(history: DataFrame) -> DataFrame:
    """Build the metrics view from a history: one typed row per device, time, sensor and measurement."""
    flattened = measurements(decode_payloads(history, "sensors"))
    return flattened.select("devname", "updatetime", *MEASUREMENT_COLUMNS)


def sort_metrics(rows: DataFrame) -> DataFrame:
    return rows.orderBy(*map(asc_nulls_last, METRICS_ORDER))


def rank_metrics(rows: DataFrame) -> DataFrame:
    """Add ``position``, the row number in ``METRICS_ORDER``, and ``sort_rank``, which tied rows share."""
    tie_breaker = xxhash64("timemillis", "value", "unit")
    numbered = add_row_numbers(
        rows, [*map(asc_nulls_last, METRICS_ORDER), tie_breaker], "position"
    )
    keyed = numbered.withColumn("_key", struct(*METRICS_ORDER))
    ties = (
        keyed.groupBy(*METRICS_ORDER)
        .agg(F.min("position").alias("_first"), count("*").alias("_n"))
        .filter("_n > 1")
        .select(struct(*METRICS_ORDER).alias("_key"), "_first")
    )
    ranked = salted_join(keyed, ties, ["_key"], "left", salt_by="position")
    return ranked.select(
        coalesce("_first", "position").alias("sort_rank"), *numbered.columns
    )


def pivot_readings(points: DataFrame) -> DataFrame:
    """Pivot to one row per reading, with the common metrics as columns and air temperature in Celsius."""
    value, unit = col("value"), col("unit")

    def avg_metric(metric: str, value_expr: Column = value) -> Column:
        return avg(when(col("metric") == metric, value_expr))

    celsius = when(unit == "C", value).when(unit == "F", (value - 32) * 5 / 9)
    return points.groupBy("devname", "ts").agg(
        avg_metric("temp", when(col("sensorname") == "env", celsius)).alias("temp_c"),
        *(avg_metric(metric).alias(metric) for metric in WIDE_METRICS),
    )


@cache
def _measurement_offsets() -> Column:
    """Count the measurements preceding each entry of ``sensors`` (an exclusive prefix sum) in linear time.

    Each entry is flattened to a zero marker followed by one number per measurement. Its offset is
    the index of its marker minus the number of preceding entries.
    """
    flattened = flatten(
        transform("sensors", lambda entry: sequence(lit(0), size(entry["data"])))
    )
    marker_indices = array_compact(transform(flattened, lambda x, i: when(x == 0, i)))
    return transform(
        marker_indices, lambda marker_index, n_entries: marker_index - n_entries
    )


@cache
def _deduplicate_sensor_values() -> Column:
    """Deduplicate ``sensors``, keeping the last value per series. Few payloads contain duplicates."""
    sensors = col("sensors")

    def has_duplicates(names: Column) -> Column:
        return size(array_distinct(names)) < size(names)

    def split_by_measurement(entry: Column) -> Column:
        non_null_items = F.filter(entry["data"], lambda item: item["value"].isNotNull())
        return transform(
            non_null_items, lambda item: entry.withField("data", array(item))
        )

    def series_key(entry: Column) -> Column:
        item = entry["data"][0]
        return array(entry["sensor"], item["name"], coalesce(item["unit"], lit("")))

    def keep_last_per_series(entries: Column) -> Column:
        def get_last_indices(sorted_keys: Column) -> Column:
            return F.filter(
                sorted_keys,
                lambda key, i: ~key["series"].eqNullSafe(
                    get(sorted_keys, i + 1)["series"]
                ),
            )["at"]

        indexed_keys = transform(
            entries,
            lambda entry, i: struct(series_key(entry).alias("series"), i.alias("at")),
        )
        return transform(
            transform(array(sort_array(indexed_keys)), get_last_indices)[0],
            lambda i: entries[i],
        )

    may_have_duplicates = has_duplicates(sensors["sensor"]) | exists(
        sensors, lambda entry: has_duplicates(entry["data"]["name"])
    )
    entries = flatten(transform(sensors, split_by_measurement))
    return when(
        may_have_duplicates, transform(array(entries), keep_last_per_series)[0]
    ).otherwise(sensors)
