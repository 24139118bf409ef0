"""Timestamp helpers. Values are timezone-naive UTC, and results are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def exact_time(text: Column | str) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format; null for other formats or invalid values."""
    return F.regexp_substr(text, F.lit(_TIMESTAMP_PATTERN)).try_cast("timestamp_ntz")


def time_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal without applying the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_of(timestamp_col: str) -> Column:
    """Return the calendar month of a timestamp as ``yyyy-MM``."""
    return F.substring(F.col(timestamp_col).cast("date").cast("string"), 1, 7)


def to_instant(timestamp_col: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a timezone-aware timestamp, the only type that watermarks accept."""
    return F.timestamp_seconds(
        F.expr(f"{timestamp_col} - {_EPOCH}").cast("decimal(19, 6)")
    )


def from_instant(instant: Column | str) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH))
