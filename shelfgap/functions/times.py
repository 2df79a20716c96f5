"""Date and time helpers for UTC ``timestamp_ntz`` values. All are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01"


def utc_timestamp(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from a string."""
    return F.lit(text).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so that every task and retry of a load sees the same value."""
    return utc_timestamp(datetime.now(UTC).replace(tzinfo=None).isoformat())


def hours(count: int) -> Column:
    """Create an interval of ``count`` hours."""
    return F.make_dt_interval(hours=F.lit(count))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC timestamp."""
    return utc_timestamp(EPOCH) + F.make_dt_interval(secs=seconds)


def since_epoch(timestamp: Column) -> Column:
    """Return the interval from the Unix epoch to a UTC timestamp."""
    return timestamp - utc_timestamp(EPOCH)


def as_instant(timestamp: Column) -> Column:
    """Convert a UTC timestamp to the time-zone-aware type required by watermarks."""
    return F.timestamp_seconds(since_epoch(timestamp).cast("decimal(18, 6)"))


def utc_date(timestamp: Column) -> Column:
    """Return the date of a UTC timestamp."""
    return timestamp.cast("date")


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")
