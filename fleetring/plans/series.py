"""Plans that build numeric time series from measurements and derive chart and alert data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetring.operators import (
    baselines,
    metrics,
    panels,
    segments,
    series,
    sketches,
    statistics,
)
from fleetring.plans import inputs
from fleetring.schemas import SERIES_KEY
from fleetring.sources.tables import read_table


def flatten_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten readings into one typed row per measurement, with its actual arrival time."""
    measurements = inputs.load_reading_log(spark, data_dir).measurements()
    arrival_ts = col("ts").alias("arrival_ts")
    return measurements.select(
        "seq", "pos", "devname", arrival_ts, *metrics.MEASUREMENT_COLUMNS
    )


def metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one value per device, sensor, metric, unit and timestamp."""
    return inputs.load_reading_log(spark, data_dir).points()


def wide_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot metric points into one row per reading, with a column per common metric."""
    return metrics.pivot_readings(metric_points(spark, data_dir))


def metric_rollups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert hourly and daily rollups per series and for the fleet, and return the stored table."""
    log = inputs.load_reading_log(spark, data_dir)
    rollups = statistics.metric_rollups(
        log.over_points(statistics.pack_days), log.blocks
    )
    transaction = inputs.output(spark, out_dir).begin()
    transaction.upsert(
        "rollups", rollups, ["grain", "scope", *SERIES_KEY, "bucket_start"]
    )
    return transaction.commit().read("rollups")


def panel_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time buckets plotted by each dashboard panel."""
    requests = read_table(spark, data_dir, "panel_requests")
    return inputs.load_reading_log(spark, data_dir).over_points(
        partial(panels.panel_series, requests)
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing one-hour and 24-hour mean for each point."""
    return inputs.load_reading_log(spark, data_dir).over_points(series.moving_averages)


def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all series to a shared 15-minute grid."""
    return inputs.load_reading_log(spark, data_dir).over_points(series.resample_series)


def time_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily time-weighted mean of each series."""
    return inputs.load_reading_log(spark, data_dir).over_points(
        series.time_weighted_means
    )


def smooth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing with a one-hour half-life to each series."""
    return inputs.load_reading_log(spark, data_dir).over_points(series.smooth_series)


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised and cleared by the dashboard's threshold rules."""
    rules = read_table(spark, data_dir, "alert_rules")
    return inputs.load_reading_log(spark, data_dir).over_points(
        partial(series.threshold_alerts, rules)
    )


def top_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten series by mean value per day, metric and unit."""
    return statistics.rank_top_devices(
        inputs.load_reading_log(spark, data_dir).points_by_device()
    )


def metric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each series using a robust score."""
    return inputs.load_reading_log(spark, data_dir).over_points(
        statistics.metric_outliers
    )


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the series of each device."""
    log = inputs.load_reading_log(spark, data_dir)
    return log.per_device(
        lambda subset: statistics.compute_metric_correlations(subset.points())
    )


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline level and range of each series, excluding outliers."""
    return inputs.load_reading_log(spark, data_dir).over_points(
        baselines.clipped_baselines
    )


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series at its level shifts into segments with a stable level."""
    return inputs.load_reading_log(spark, data_dir).over_points(segments.level_shifts)


def compress_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to the points needed to preserve its shape."""
    return inputs.load_reading_log(spark, data_dir).over_points(
        segments.compress_series
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet-wide median and upper percentiles, per day and overall."""
    return sketches.approx_metric_quantiles(metric_points(spark, data_dir))
