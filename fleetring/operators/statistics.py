"""Order-independent statistics over metric points."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    concat,
    count,
    covar_pop,
    explode,
    inline,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
)

from fleetring.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    floor_time,
    period_index,
    period_start,
    utc_day,
)
from fleetring.scale.blocks import Blocks
from fleetring.scale.joins import salted_join
from fleetring.scale.medians import describe_groups, describe_arrays
from fleetring.scale.scratch import materialize
from fleetring.schemas import QUANTITY_KEY, SERIES_KEY

GRAINS = {"hour": SECONDS_PER_HOUR, "day": SECONDS_PER_DAY}
FLEET_NAME = "*"
# Makes the median absolute deviation comparable to a normal standard deviation.
MAD_TO_SIGMA = 0.6745


def compute_hourly_means(points: DataFrame) -> DataFrame:
    """Compute the unweighted ``mean`` of each series per ``hour`` (hours since the Unix epoch)."""
    by_series_hour = points.groupBy(
        *SERIES_KEY, period_index("ts", SECONDS_PER_HOUR).alias("hour")
    )
    return by_series_hour.agg(avg("value").alias("mean"))


def pack_days(points: DataFrame, blocks: Blocks) -> DataFrame:
    """Collect (``hour``, ``value``) ``points`` per series and ``day``. Skewed devices keep one row per point."""
    day = floor_time("ts", SECONDS_PER_DAY).alias("day")
    point = struct(period_index("ts", SECONDS_PER_HOUR).alias("hour"), "value")
    if blocks.crowded:
        return points.select(*SERIES_KEY, day, array(point).alias("points"))
    return points.groupBy(*SERIES_KEY, day).agg(collect_list(point).alias("points"))


def metric_rollups(packed_days: DataFrame, blocks: Blocks) -> DataFrame:
    """Roll up ``pack_days`` output to hourly and daily statistics with exact medians, per series and fleet-wide."""
    buckets = [
        struct(
            lit(grain).alias("grain"), floor_time("ts", seconds).alias("bucket_start")
        )
        for grain, seconds in GRAINS.items()
    ]
    bucket_cols = inline(array(*buckets))
    value = col("value")
    bucket_key = [*QUANTITY_KEY, "bucket_start", "grain"]
    packed_days = materialize(packed_days)

    histograms = (
        _explode_daily_points(packed_days).groupBy(*QUANTITY_KEY, "ts", "value").count()
    )
    rollups = describe_groups(
        histograms.select("*", bucket_cols), bucket_key, value, repeats="count"
    ).withColumns({"scope": lit("fleet"), "devname": lit(FLEET_NAME)})
    for part, part_blocks in blocks.separate(packed_days, SERIES_KEY):
        if part_blocks.crowded:
            per_series = describe_groups(
                _explode_daily_points(part).select("*", bucket_cols),
                ["devname", *bucket_key],
                value,
            )
        else:
            per_series = describe_arrays(
                _bucket_values(part), ["devname", *bucket_key], "values"
            )
        rollups = rollups.unionByName(per_series.withColumn("scope", lit("device")))
    stat_cols = ["n_points", "min_value", "max_value", "mean_value", "median_value"]
    return rollups.select("grain", "scope", *SERIES_KEY, "bucket_start", *stat_cols)


def _explode_daily_points(packed_days: DataFrame) -> DataFrame:
    """Explode packed days into one row per point, with ``ts`` truncated to the hour."""
    return packed_days.select(*SERIES_KEY, inline("points")).withColumn(
        "ts", period_start("hour", SECONDS_PER_HOUR)
    )


def _bucket_values(packed_days: DataFrame) -> DataFrame:
    """Return a row with a ``values`` array for each packed day and for each of its hours."""

    def build_bucket(grain: str, start: Column, points: Column) -> Column:
        return struct(
            lit(grain).alias("grain"),
            start.alias("bucket_start"),
            points["value"].alias("values"),
        )

    def build_hour_bucket(hour: Column) -> Column:
        hour_points = F.filter("points", lambda point: point["hour"].eqNullSafe(hour))
        return build_bucket("hour", period_start(hour, SECONDS_PER_HOUR), hour_points)

    hour_buckets = transform(array_distinct("points.hour"), build_hour_bucket)
    return packed_days.select(
        *SERIES_KEY,
        inline(
            concat(hour_buckets, array(build_bucket("day", col("day"), col("points"))))
        ),
    )


def rank_top_devices(
    points: DataFrame, top_n: int = 10, min_points: int = 12
) -> DataFrame:
    """Return the ``top_n`` series with the highest means per day, metric and unit."""
    daily_means = points.groupBy(*SERIES_KEY, utc_day("ts").alias("day")).agg(
        count("*").alias("n_points"), avg("value").alias("mean_value")
    )
    # Spark applies the top-N limit in each task before the shuffle, so window partitions stay small.
    rank_window = Window.partitionBy("day", "metric", "unit").orderBy(
        F.round("mean_value", 6).desc(), "devname", "sensorname"
    )
    return (
        daily_means.filter(col("n_points") >= min_points)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "day",
            "metric",
            "unit",
            "place",
            "devname",
            "sensorname",
            "n_points",
            "mean_value",
        )
    )


def metric_outliers(
    points: DataFrame, blocks: Blocks, min_score: float = 3.5, min_points: int = 10
) -> DataFrame:
    """Find outliers in each series by modified z-score, whose median and MAD are robust to spikes."""
    points = materialize(points)

    def join_to_points(series_stats: DataFrame) -> DataFrame:
        return salted_join(
            points, materialize(series_stats), SERIES_KEY, salt_by="ts", blocks=blocks
        )

    medians = (
        describe_groups(points, SERIES_KEY, col("value"), not blocks.crowded)
        .filter(col("n_points") >= min_points)
        .select(*SERIES_KEY, col("median_value").alias("centre"))
    )
    deviation = col("value") - col("centre")
    mad_stats = describe_groups(
        join_to_points(medians),
        [*SERIES_KEY, "centre"],
        F.abs(deviation),
        not blocks.crowded,
    ).select(*SERIES_KEY, "centre", col("median_value").alias("mad"))
    scored = join_to_points(mad_stats.filter("mad > 0")).withColumn(
        "score", MAD_TO_SIGMA * deviation / col("mad")
    )
    return scored.filter(F.abs("score") > min_score).select(
        *SERIES_KEY, "ts", "value", col("centre").alias("median_value"), "mad", "score"
    )


def compute_metric_correlations(points: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Compute the Pearson correlation of each pair of a device's series, over readings that contain both.

    Values are paired only within a payload, and the pairs are partially aggregated into running
    moments on the map side, so the pairs themselves are never shuffled.
    """
    payloads = points.groupBy("devname", "ts").agg(
        sort_array(collect_list(struct(*QUANTITY_KEY, "value"))).alias("payload")
    )
    remaining_points = F.slice("payload", col("index") + 2, size("payload"))
    pairs = payloads.select("*", posexplode("payload").alias("index", "a")).select(
        "devname", "a", explode(remaining_points).alias("b")
    )
    pair_key_cols = [
        col(f"{side}.{field}").alias(f"{field.removesuffix('name')}_{side}")
        for side in "ab"
        for field in QUANTITY_KEY
    ]
    a, b = col("a.value"), col("b.value")
    has_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    # The built-in correlation raises on a constant series in ANSI mode.
    pearson = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    correlations = pairs.groupBy("devname", *pair_key_cols).agg(
        count("*").alias("n_pairs"), when(has_variance, pearson).alias("correlation")
    )
    return correlations.filter(col("n_pairs") >= min_pairs)
