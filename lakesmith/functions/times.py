"""Date and timestamp helpers that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    left,
    length,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating toward zero, without casting to double."""
    return call_function("div", dividend, lit(divisor))


def to_microseconds(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def elapsed_ms(start: Column | str, end: Column | str) -> Column:
    """Return whole milliseconds between two timestamps; negative if `end` precedes `start`."""
    return integer_divide(unix_micros(end) - unix_micros(start), 1000)


def floor_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    """Round `timestamp` down to the start of its UTC-aligned window of length `interval`."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_microseconds(interval)))
    )


def format_year_month(date_col: Column | str) -> Column:
    """Format a date as `yyyy-MM`, avoiding the implicit timestamp cast in `date_format`."""
    date_col = col(date_col) if isinstance(date_col, str) else date_col
    date_str = date_col.cast("string")
    return left(date_str, length(date_str) - len("-dd"))
