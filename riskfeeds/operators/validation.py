"""Line validation, with fail-fast or quarantine handling of invalid lines.

A *checked* DataFrame has one row per input line and a ``reason`` column, which is null for valid lines.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfeeds.sources.landing import LANDING_SCHEMA

_FAILURE_PATTERN = re.compile(r"invalid line in feed (\w+): (\w+) \(file (.*?)\)")


class InvalidLineError(ValueError):
    """Raised when a strict run encounters an invalid line. The message omits the line because it contains PII."""

    def __init__(self, feed: str, reason: str, file_name: str):
        super().__init__(f"invalid line in feed {feed}: {reason} (file {file_name})")
        self.feed = feed
        self.reason = reason
        self.file_name = file_name


def check(
    parsed_df: DataFrame, value_cols: list[Column | str], **failure_conditions: Column
) -> DataFrame:
    """Return the landing columns, ``value_cols`` and a ``reason`` naming the first matching failure condition.

    A line that is not a JSON object is flagged as ``malformed``, which takes precedence over other reasons.
    """
    reason = F.when(F.col("record").isNull(), "malformed")
    for name, condition in failure_conditions.items():
        reason = reason.when(condition, name)
    return parsed_df.select(
        *_landing_columns(parsed_df), *value_cols, reason.alias("reason")
    )


def select_valid(checked_df: DataFrame) -> DataFrame:
    """Return the valid rows without their raw text."""
    return checked_df.where(F.col("reason").isNull()).drop("reason", "line")


def rejected(checked_df: DataFrame) -> DataFrame:
    """Return the original landing columns and rejection reason of each invalid line."""
    return checked_df.where(F.col("reason").isNotNull()).select(
        *_landing_columns(checked_df), "reason"
    )


def clear_valid_raw_text(checked_df: DataFrame) -> DataFrame:
    """Set the raw text of valid lines to null so the checked DataFrame is small enough to materialize."""
    return checked_df.withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line"))
    )


def require_valid(checked_df: DataFrame, feed: str) -> DataFrame:
    """Return the valid rows like :func:`select_valid`, but fail the Spark action on the first invalid line.

    The check runs inside a generator expression that produces every column, so neither column pruning nor
    predicate pushdown from a join can bypass it.
    """
    message = F.format_string(
        f"invalid line in feed {feed}: %s (file %s)", "reason", "file_name"
    )
    row = F.struct(
        *(name for name in checked_df.columns if name not in ("reason", "line"))
    )
    validated_row = F.when(F.col("reason").isNull(), row).otherwise(
        F.raise_error(message)
    )
    return checked_df.select(F.inline(F.array(validated_row)))


@contextmanager
def raising_invalid_line() -> Iterator[None]:
    """Re-raise a Spark failure caused by :func:`require_valid` as an :class:`InvalidLineError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        match = _FAILURE_PATTERN.search(str(error))
        if not match:
            raise
        raise InvalidLineError(*match.groups()) from None


def _landing_columns(df: DataFrame) -> list[str]:
    return [name for name in ("feed", *LANDING_SCHEMA.names) if name in df.columns]
