"""Epoch-based timestamp arithmetic, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from gridtide.functions.numbers import floor_div

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the index since the epoch of the ``seconds``-long period containing ``timestamp``."""
    return floor_div(unix_seconds(timestamp), seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its ``seconds``-long UTC period."""
    return timestamp_seconds(period_index(timestamp, seconds) * seconds)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def millis_to_timestamp(epoch_millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1970 to 9999."""
    in_range = epoch_millis.between(0, _MAX_EPOCH_MILLIS)
    return timestamp_millis(when(in_range, epoch_millis))


def to_epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)
