"""Compact, mergeable fleet-wide summaries: quantile sketches, distinct counts and heavy hitters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    xxhash64,
)

from fleetring.functions.integers import floor_div, to_hex_string
from fleetring.functions.times import (
    SECONDS_PER_HOUR,
    day_index_to_date,
    period_index,
    utc_day,
)
from fleetring.operators.status import with_status_masks
from fleetring.scale.scratch import materialize
from fleetring.schemas import QUANTITY_KEY

ALL_TIME = "all"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Sketch sizes for a rank error of about 0.15%, and a standard error of 0.8% in distinct counts.
KLL_K = 2048
HLL_BITS = 14


def approx_metric_quantiles(points: DataFrame) -> DataFrame:
    """Estimate the quantiles of each quantity per day, and overall by merging the daily KLL sketches."""
    daily_sketches = points.groupBy(*QUANTITY_KEY, utc_day("ts").alias("day")).agg(
        count("*").alias("n"), kll_sketch_agg_double("value", KLL_K).alias("sketch")
    )
    merged_sketches = (
        daily_sketches.withColumn("period", _explode_periods(col("day").cast("string")))
        .groupBy("period", *QUANTITY_KEY)
        .agg(
            F.sum("n").alias("n_points"),
            kll_merge_agg_double("sketch", KLL_K).alias("sketch"),
        )
    )
    estimates = {
        name: kll_sketch_get_quantile_double("sketch", lit(q))
        for name, q in QUANTILES.items()
    }
    return merged_sketches.withColumns(estimates).drop("sketch")


def build_hourly_device_sketches(flags: DataFrame) -> DataFrame:
    """Count active flags and build an HLL sketch of their devices, per state and hour."""
    by_state_hour = flags.filter("active = 1").groupBy(
        "state", period_index("ts", SECONDS_PER_HOUR).alias("hour")
    )
    # Hash first: the sketch ignores empty strings, but an empty device name must still be counted.
    device_sketch = hll_sketch_agg(xxhash64("devname"), HLL_BITS)
    return by_state_hour.agg(
        count("*").alias("n_flags"), device_sketch.alias("devices")
    )


def approx_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct devices in each state per hour, per day and overall from hourly sketches."""
    day_label = day_index_to_date(floor_div("hour", 24)).cast("string")
    hour_label = format_string("%sT%02d", day_label, pmod("hour", 24))
    by_state_period = sketches.withColumn(
        "period", _explode_periods(hour_label, day_label)
    ).groupBy("state", "period")
    return by_state_period.agg(
        F.sum("n_flags").alias("n_flags"),
        hll_sketch_estimate(hll_union_agg("devices")).alias("n_devices"),
    )


def find_frequent_status_words(readings: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find the (device, non-zero status word) pairs that make up at least ``1 / one_in`` of faulty readings.

    The counts are exact: each device uses few distinct status words, so partial aggregation keeps
    the shuffle small.
    """
    faulty_readings = with_status_masks(readings).filter("status <> 0")
    counts = materialize(
        faulty_readings.groupBy("devname", "status").agg(count("*").alias("n_readings"))
    )
    return (
        counts.withColumn("n_total", counts.agg(F.sum("n_readings")).scalar())
        .filter(col("n_readings") * one_in >= col("n_total"))
        .withColumn("status", to_hex_string("status"))
    )


def _explode_periods(*labels: Column) -> Column:
    return explode(array(*labels, lit(ALL_TIME)))
