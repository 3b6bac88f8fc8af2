"""Plans that train models on the reading log. Predictive models hold out its last UTC day for testing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from fleetring.functions.times import SECONDS_PER_HOUR, period_start
from fleetring.models import (
    calibration,
    causes,
    forecast,
    offsets,
    onset,
    outages,
    profiles,
)
from fleetring.models.holdout import get_last_day_start
from fleetring.operators.decoding import FLAG_FIELDS
from fleetring.operators.metrics import pivot_readings
from fleetring.plans import inputs
from fleetring.scale.scratch import materialize


def sensor_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the offset of each series relative to the fleet."""
    return offsets.sensor_offsets(
        inputs.load_reading_log(spark, data_dir).points_by_device()
    )


def forecast_hourly_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the forecast model, and forecast each hour of the last day."""
    log = inputs.load_reading_log(spark, data_dir)
    features = materialize(
        log.per_device(lambda part: forecast.build_forecast_inputs(part.points()))
    )
    is_holdout = col("hour_start") >= get_last_day_start(
        features, period_start("hour", SECONDS_PER_HOUR)
    )
    fitted = forecast.fit_forecast(features.filter(~is_holdout))
    model = inputs.output(spark, out_dir).save("forecast_model", fitted)
    return forecast.predict_next_hour(
        features.filter(is_holdout & isnotnull("actual")), model
    )


def predict_state_onset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the onset model, and score the onset risk of each inactive flag on the last day."""
    log = inputs.load_reading_log(spark, data_dir).pin(*FLAG_FIELDS, "sensors")
    examples = materialize(
        log.per_device(
            lambda part: onset.build_onset_examples(
                part.flags(), pivot_readings(part.points()), part.blocks
            )
        )
    )
    cutoff = get_last_day_start(log.flags())
    fitted = onset.fit_onset(examples.filter(col("label_ts") < cutoff))
    model = inputs.output(spark, out_dir).save("onset_model", fitted)
    return onset.score_onset(
        examples.filter((col("ts") >= cutoff) & isnotnull("label")), model
    )


def cluster_daily_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster devices by their daily temperature profile, and save the centroids."""
    pivoted = pivot_readings(inputs.load_reading_log(spark, data_dir).points())
    clustered = profiles.cluster_profiles(
        materialize(profiles.build_daily_profiles(pivoted))
    )
    centroids = inputs.output(spark, out_dir).save(
        "cluster_centres", profiles.cluster_centres(clustered)
    )
    return profiles.add_centroid_distances(clustered, centroids)


def humidity_correction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save each device's humidity response, and correct its PM2.5 readings."""
    log = inputs.load_reading_log(spark, data_dir)
    readings = materialize(
        pivot_readings(log.points()).select("devname", "ts", "pm25", "rh").dropna()
    )
    model = inputs.output(spark, out_dir).save(
        "humidity_model", calibration.fit_humidity(readings)
    )
    return calibration.correct_humidity(readings, model, log.blocks)


def climate_anomaly_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save each device's climate baseline, and score the last day's readings against it."""
    log = inputs.load_reading_log(spark, data_dir)
    readings = materialize(
        pivot_readings(log.points()).select("devname", "ts", "temp_c", "rh").dropna()
    )
    is_holdout = col("ts") >= get_last_day_start(readings)
    fitted = calibration.fit_climate(readings.filter(~is_holdout))
    model = inputs.output(spark, out_dir).save("climate_model", fitted)
    return calibration.score_climate(readings.filter(is_holdout), model, log.blocks)


def fill_long_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute hourly values, with a 90% interval, for each series' outages and stuck-sensor periods."""
    return outages.fill_long_outages(
        inputs.load_reading_log(spark, data_dir).over_points(outages.observed_hours)
    )


def explain_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the likely causes of each incident."""
    return causes.explain_incidents(
        inputs.load_reading_log(spark, data_dir).pin(*FLAG_FIELDS, "sensors")
    )
