"""The time-based train/test split shared by all models: hold out the last UTC day and train on earlier data."""

from pyspark.sql import Column, DataFrame

from fleetring.functions.times import SECONDS_PER_DAY, floor_time
from fleetring.sources.tables import get_time_bounds


def get_last_day_start(df: DataFrame, ts: Column | str = "ts") -> Column:
    """Return the start of the UTC day containing the latest timestamp, as a constant column."""
    _, max_ts = get_time_bounds(df, ts)
    return floor_time(max_ts, SECONDS_PER_DAY)
