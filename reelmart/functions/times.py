"""Timezone-naive UTC timestamps, computed independently of the session time zone."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

# Jobs read the time from an injectable clock so that runs are reproducible.
Clock = Callable[[], datetime]


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a datetime."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_utc(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), timestamp_ntz_literal(EPOCH)
    )


def window_start(timestamp: Column, minutes: int) -> Column:
    """Return the start of the timestamp's tumbling window; ``minutes`` must be a divisor of 60."""
    start_minute = F.minute(timestamp) - F.minute(timestamp) % minutes
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp), mins=start_minute)
