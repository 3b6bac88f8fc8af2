"""Small per-device humidity and temperature models, fitted with built-in aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_samp,
    expr,
    least,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    var_samp,
    when,
)

from fleetring.scale.blocks import Blocks
from fleetring.scale.joins import salted_join

MIN_ROWS = 30
MIN_HUMIDITY_SPAN = 1.0
STANDARD_HUMIDITY = 50.0
MIN_VARIANCE = 1e-6
MAX_CORRELATION = 0.999
# The 99.9th percentile of the chi-squared distribution with two degrees of freedom.
ANOMALY_THRESHOLD = 13.8155


def fit_humidity(df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ``pm25`` on ``rh`` for each device with enough rows and humidity range."""
    fitted = df.groupBy("devname").agg(
        count("*").alias("n_rows"),
        (F.max("rh") - F.min("rh")).alias("rh_span"),
        regr_intercept("pm25", "rh").alias("intercept"),
        regr_slope("pm25", "rh").alias("slope"),
    )
    return fitted.filter(
        (col("n_rows") >= MIN_ROWS) & (col("rh_span") >= MIN_HUMIDITY_SPAN)
    )


def correct_humidity(df: DataFrame, model: DataFrame, blocks: Blocks) -> DataFrame:
    """Add ``corrected_pm25``, the reading adjusted to standard humidity; null for devices without a model."""
    corrected = col("pm25") - col("slope") * (col("rh") - STANDARD_HUMIDITY)
    return salted_join(
        df, model, ["devname"], "left", salt_by="ts", blocks=blocks
    ).select("devname", "ts", "pm25", "rh", "slope", corrected.alias("corrected_pm25"))


def fit_climate(df: DataFrame) -> DataFrame:
    """Compute each device's means and covariance of ``temp_c`` and ``rh``, and flag whether they are ``usable``."""
    moments = df.groupBy("devname").agg(
        count("*").alias("n_train"),
        avg("temp_c").alias("temp_mean"),
        avg("rh").alias("rh_mean"),
        var_samp("temp_c").alias("temp_variance"),
        var_samp("rh").alias("rh_variance"),
        covar_samp("temp_c", "rh").alias("covariance"),
    )
    is_usable = (
        (col("n_train") >= MIN_ROWS)
        & (least("temp_variance", "rh_variance") > MIN_VARIANCE)
        & (
            F.abs("covariance")
            < MAX_CORRELATION * sqrt(expr("temp_variance * rh_variance"))
        )
    )
    return moments.withColumn("usable", is_usable)


def score_climate(df: DataFrame, model: DataFrame, blocks: Blocks) -> DataFrame:
    """Score each row by its squared Mahalanobis distance from the device's mean; null without a usable model."""
    temp_diff = expr("temp_c - temp_mean")
    rh_diff = expr("rh - rh_mean")
    numerator = (
        temp_diff * temp_diff * col("rh_variance")
        - 2 * temp_diff * rh_diff * col("covariance")
        + rh_diff * rh_diff * col("temp_variance")
    )
    determinant = expr("temp_variance * rh_variance - covariance * covariance")
    score = when(col("usable"), numerator / determinant)
    return salted_join(
        df, model, ["devname"], "left", salt_by="ts", blocks=blocks
    ).select(
        "devname",
        "ts",
        coalesce("n_train", lit(0)).alias("n_train"),
        score.alias("score"),
        (score > ANOMALY_THRESHOLD).alias("is_anomaly"),
    )
