"""Timestamp helpers. Stored timestamps and the Python datetimes here are timezone-naive and represent UTC."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Resolution of stored timestamps.
ONE_MICROSECOND = timedelta(microseconds=1)
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def to_naive_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def epoch_seconds(timestamp: datetime) -> int:
    return (to_naive_utc(timestamp) - _EPOCH) // timedelta(seconds=1)


def to_micros(timestamp: datetime) -> int:
    return (to_naive_utc(timestamp) - _EPOCH) // ONE_MICROSECOND


def from_micros(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)


def time_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal that, unlike `lit`, does not depend on the system time zone."""
    return F.lit(to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    return F.unix_micros(timestamp.cast("timestamp"))


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional hours."""
    return (epoch_micros(end) - epoch_micros(start)) / MICROS_PER_HOUR


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))
