"""Exact arithmetic on 64-bit integer columns, avoiding the precision loss of doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    lit,
    lower,
    pmod,
    shiftright,
)

Operand = Column | str | int


def as_column(value: Operand) -> Column:
    """Convert an operand to a Column, treating strings as column names and numbers as literals."""
    return col(value) if isinstance(value, str) else lit(value)


def as_long(value: Operand) -> Column:
    return as_column(value).cast("long")


def floor_div(dividend: Operand, divisor: Operand) -> Column:
    """Return the quotient rounded down. The divisor must be positive."""
    dividend = as_long(dividend)
    divisor = as_long(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def half_up_div(dividend: Operand, divisor: Operand) -> Column:
    """Return the quotient rounded to the nearest integer, with ties rounded up. The divisor must be positive."""
    return floor_div(as_long(dividend) + shiftright(as_long(divisor), 1), divisor)


def to_hex_string(status_word: Operand) -> Column:
    """Format a status word as unpadded lowercase hex, e.g. ``0x1a``. Negative values use two's complement."""
    return concat(lit("0x"), lower(F.hex(as_long(status_word))))
