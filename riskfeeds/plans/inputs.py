"""Helpers for reading landing tables and restoring them to their original text file layout."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds.functions.times import from_instant, to_instant
from riskfeeds.jobs.retention import PII_TABLES
from riskfeeds.operators.records import union_all
from riskfeeds.providers import archive
from riskfeeds.providers.feeds import RESPONSE_FEEDS, Feed, PerProvider
from riskfeeds.session import map_concurrently
from riskfeeds.sources import landing
from riskfeeds.sources.scratch import new_scratch_path


def get_table_path(tables: str, feed: Feed) -> str:
    """Return the path to a feed's landing table."""
    return f"{tables}/{feed.name}.parquet"


def read_feed(spark: SparkSession, tables: str, feed: Feed) -> DataFrame:
    """Read a feed's raw lines from its landing table."""
    return landing.read_table(spark, get_table_path(tables, feed))


def read_feeds(
    spark: SparkSession, tables: str, feeds: Iterable[Feed]
) -> dict[str, DataFrame]:
    """Read the raw lines of several feeds, keyed by feed name."""
    return {feed.name: read_feed(spark, tables, feed) for feed in feeds}


def read_responses(spark: SparkSession, tables: str) -> PerProvider[DataFrame]:
    """Read the raw lines of the three response feeds."""
    return PerProvider(*(read_feed(spark, tables, feed) for feed in RESPONSE_FEEDS))


def read_archive_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Read the raw CSV lines of the report archive."""
    return landing.read_table(spark, f"{tables}/report_archive.parquet")


def read_manual_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Read the raw lines of the manually entered checks."""
    return landing.read_table(spark, f"{tables}/manual_responses.parquet")


def read_pii_tables(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    """Read every table that may contain PII, keyed by table name."""
    return {
        name: landing.read_table(spark, f"{tables}/{name}.parquet")
        for name in PII_TABLES
    }


def write_scratch_folder(lines: DataFrame, compressed: bool = False) -> str:
    """Write the lines as text files to a new scratch directory and return its path."""
    output_dir = new_scratch_path(lines.sparkSession, "lines")
    landing.write_folder(lines, output_dir, compressed=compressed)
    return output_dir


def restored_feed(lines: DataFrame) -> str:
    """Write a feed to a new scratch directory as gzip files, since plain JSON would be many times the table's size."""
    return write_scratch_folder(lines, compressed=True)


def restore_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Restore the archive to CSV files and read it back.

    Restored files get new modification times, so the original landing times are stored in the partition paths.
    """
    archive_dir = new_scratch_path(spark, "archive")
    lines_df = read_archive_lines(spark, tables).withColumn(
        "landed", F.unix_micros(to_instant("landed_at"))
    )
    landing.write_folder(lines_df, archive_dir, by=("landed",))
    landed_micros = F.regexp_extract("file", r"/landed=(-?\d+)/[^/]*\z", 1).cast(
        "bigint"
    )
    return archive.read_folder(spark, archive_dir).withColumn(
        "landed_at", from_instant(F.timestamp_micros(landed_micros))
    )


def write_response_folders(spark: SparkSession, tables: str) -> PerProvider[str]:
    """Write the three response feeds as JSON Lines to new scratch directories and return their paths."""
    return PerProvider(
        *map_concurrently(spark, restored_feed, read_responses(spark, tables))
    )


def get_landing_month_ranges(
    feed_dfs: Iterable[DataFrame],
) -> list[tuple[datetime, datetime]]:
    """Return sorted (month start, next month start) pairs for the calendar months in which lines landed."""
    months_df = union_all(
        df.select(F.trunc(F.col("landed_at").cast("date"), "month").alias("day"))
        for df in feed_dfs
    )
    month_starts = sorted(
        datetime(row.day.year, row.day.month, 1)
        for row in months_df.distinct().collect()
    )
    return [
        (start, (start + timedelta(days=31)).replace(day=1)) for start in month_starts
    ]
