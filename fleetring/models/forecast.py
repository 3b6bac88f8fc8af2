"""Forecast each series' mean for the next hour.

One median regression per metric and unit predicts the change from the previous hour. It is trained
on the whole fleet, so new devices get forecasts too, and it is robust to spikes.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    expr,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    pmod,
    sin,
)

from fleetring.functions.times import SECONDS_PER_HOUR, period_index, period_start
from fleetring.models.regression import Loss, clamp, fit_by_group, linear_score
from fleetring.scale.joins import broadcast_if_small
from fleetring.schemas import SERIES_KEY

MODEL_KEY = ["metric", "unit"]
N_ITERATIONS = 4
# A change of more than this many times the mean absolute step is treated as a spike.
MAX_TYPICAL_STEPS = 4


def build_forecast_inputs(points: DataFrame) -> DataFrame:
    """Build one row per series and hour with data, holding the inputs for forecasting the next hour.

    Only the label ``actual`` uses data from ``hour_start`` onwards; it is null if that hour has no points.
    The windows run over hourly rows, so their size is bounded by the time range, not the reporting rate.
    """
    hourly = points.groupBy(
        *SERIES_KEY, period_index("ts", SECONDS_PER_HOUR).alias("hour")
    ).agg(
        avg("value").alias("previous"),
        max_by("value", "ts").alias("closing"),
        F.min("value").alias("lowest"),
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour")

    def value_at_offset(offset: int, col_name: str) -> Column:
        return F.max(col_name).over(series_window.rangeBetween(offset, offset))

    with_steps = hourly.withColumn(
        "step", col("previous") - lag("previous").over(series_window)
    )
    features = with_steps.withColumns(
        {
            "hour_start": period_start(col("hour") + 1, SECONDS_PER_HOUR),
            "actual": value_at_offset(1, "previous"),
            "step_yesterday": value_at_offset(-23, "step"),
            "usual_step": avg(F.abs("step")).over(series_window.rangeBetween(-24, -1)),
            "day_mean": avg("previous").over(series_window.rangeBetween(-23, 0)),
        }
    )
    return features.fillna(0.0, subset=["step", "step_yesterday", "usual_step"])


def fit_forecast(inputs: DataFrame) -> DataFrame:
    """Fit with Huber loss: absolute error, but squared below a tenth of the mean absolute change."""
    examples = inputs.withColumn("change", expr("actual - previous")).filter(
        isnotnull("change")
    )
    group_stats = examples.groupBy(*MODEL_KEY).agg(
        (avg(F.abs("change")) / 10).alias("small_error")
    )
    error = col("change") - col("score")
    weight = 1 / greatest(F.abs(error), "small_error")
    loss = Loss(pull=weight * error, weight=weight, prior_rows=10)
    return fit_by_group(
        examples,
        group_stats.filter("small_error > 0"),
        MODEL_KEY,
        _feature_columns(),
        loss,
        N_ITERATIONS,
    )


def predict_next_hour(inputs: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted``. Metrics not seen in training fall back to the previous hour's mean."""
    predicted = col("previous") + coalesce(linear_score(_feature_columns()), lit(0.0))
    return inputs.join(broadcast_if_small(model), MODEL_KEY, "left").select(
        *SERIES_KEY, "hour_start", "actual", "previous", predicted.alias("predicted")
    )


def _feature_columns() -> dict[str, Column]:
    def clamp_step(step_col: str) -> Column:
        return clamp(
            col(step_col),
            -MAX_TYPICAL_STEPS * col("usual_step"),
            MAX_TYPICAL_STEPS * col("usual_step"),
        )

    angle = pmod("hour", 24) * (2 * math.pi / 24)
    return {
        "drift": lit(1.0),
        "closing": expr("closing - previous"),
        "lowest": expr("lowest - previous"),
        "momentum": clamp_step("step"),
        "spike": greatest(col("step") - clamp_step("step"), lit(0.0)),
        "reversion": expr("day_mean - previous"),
        "yesterday": clamp_step("step_yesterday"),
        "day_sine": sin(angle),
        "day_cosine": cos(angle),
    }
