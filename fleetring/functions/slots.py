"""Ring buffer arithmetic. A ring has ``numrows`` slots, numbered from 1, each spanning ``interval_s`` seconds.

A *step* is the number of slots a reading advances the cursor. A *tick* is an absolute position that
keeps increasing when the slot number wraps around. A slot's *age* is its distance behind the
cursor, in slots.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, try_multiply, when

from fleetring.functions.integers import Operand, as_long, floor_div, half_up_div
from fleetring.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    add_seconds,
    to_micros,
)

MAX_SLOTS = 2**31 - 1


def retention_capacity(retention_h: Operand, interval_s: Operand) -> Column:
    """Return the number of slots needed to retain ``retention_h`` hours, or null if that is not a valid ring size."""
    hours = as_long(retention_h)
    interval = as_long(interval_s)
    seconds = try_multiply(hours, lit(SECONDS_PER_HOUR))
    slots = when((hours >= 1) & (interval >= 1), floor_div(seconds, interval))
    return when(slots.between(1, MAX_SLOTS), slots.cast("int"))


def has_valid_capacity() -> Column:
    """Check that a ring's metadata row has a positive slot count and interval."""
    return (col("numrows") >= 1) & (col("interval_s") >= 1)


def is_slot_in_range(rrid: str = "rrid", numrows: str = "numrows") -> Column:
    return col(rrid).between(1, col(numrows))


def elapsed_slots(
    start_ts: Column | str, end_ts: Column | str, interval_s: Operand
) -> Column:
    """Return the number of slots between two timestamps, rounded half up."""
    return half_up_div(
        to_micros(end_ts) - to_micros(start_ts), as_long(interval_s) * MICROS_PER_SECOND
    )


def tick_to_slot(tick: Operand, numrows: Operand = "numrows") -> Column:
    """Convert a tick to its slot number; tick 0 maps to slot 1."""
    return (pmod(as_long(tick), as_long(numrows)) + 1).cast("int")


def slot_age(
    rrid: Operand, cursor_rrid: Operand, numrows: Operand = "numrows"
) -> Column:
    return pmod(as_long(cursor_rrid) - as_long(rrid), as_long(numrows))


def slot_time(
    cursor_time: Column | str, age: Operand, interval_s: Operand = "interval_s"
) -> Column:
    """Return a slot's timestamp, ``age`` intervals before the cursor's."""
    return add_seconds(cursor_time, -as_long(age) * as_long(interval_s))
