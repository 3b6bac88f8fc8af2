"""Time arithmetic in integer epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    greatest,
    least,
    lit,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)

from fleetring.functions.integers import Operand, as_long, floor_div

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400

# Sentinel end time for open-ended intervals, in microseconds. Later than any real timestamp,
# with enough headroom to add to it without overflowing.
OPEN_END_MICROS = 2**62


def to_micros(ts: Column | str) -> Column:
    return unix_micros(ts)


def interval_end_micros(end: Column | str) -> Column:
    """Return an interval's end in microseconds, treating null as open-ended."""
    return coalesce(to_micros(end), lit(OPEN_END_MICROS))


def seconds_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    return (to_micros(end_ts) - to_micros(start_ts)) / MICROS_PER_SECOND


def add_seconds(ts: Column | str, seconds: Operand) -> Column:
    return timestamp_micros(to_micros(ts) + as_long(seconds) * MICROS_PER_SECOND)


def period_index(ts: Column | str, period_s: Operand) -> Column:
    """Return the number of complete ``period_s``-second periods between the epoch and ``ts``."""
    return floor_div(to_micros(ts), as_long(period_s) * MICROS_PER_SECOND)


def period_start(index: Operand, period_s: Operand) -> Column:
    return timestamp_seconds(as_long(index) * as_long(period_s))


def floor_time(ts: Column | str, period_s: Operand) -> Column:
    """Round ``ts`` down to a multiple of ``period_s`` seconds."""
    return period_start(period_index(ts, period_s), period_s)


def day_index_to_date(index: Operand) -> Column:
    return date_from_unix_date(as_long(index).cast("int"))


def utc_day(ts: Column | str) -> Column:
    return day_index_to_date(period_index(ts, SECONDS_PER_DAY))


def overlapping_days(start: Column, end: Column) -> Column:
    """Return the indices of the UTC days that overlap the non-empty microsecond interval ``[start, end)``."""
    return sequence(
        floor_div(start, SECONDS_PER_DAY * MICROS_PER_SECOND),
        floor_div(end - 1, SECONDS_PER_DAY * MICROS_PER_SECOND),
    )


def day_overlap_micros(start: Column, end: Column, day_index: Column) -> Column:
    """Return the overlap between ``[start, end)`` and the given UTC day, in microseconds."""
    return least(
        end, (day_index + 1) * (SECONDS_PER_DAY * MICROS_PER_SECOND)
    ) - greatest(start, day_index * (SECONDS_PER_DAY * MICROS_PER_SECOND))
