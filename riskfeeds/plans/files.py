"""Plans that read, route, write and compact data files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds.jobs import intake, retention
from riskfeeds.jobs.tz_report_store import TzReportStore
from riskfeeds.operators import records, validation
from riskfeeds.plans import inputs
from riskfeeds.providers.feeds import (
    BR_SPECIAL_LIST,
    FEEDS,
    JA_RESPONSES,
    RESPONSE_FEEDS,
    TZ_RESPONSES,
    Feed,
)
from riskfeeds.schemas import REPORT, struct_type
from riskfeeds.session import map_concurrently
from riskfeeds.sources import csv_files, landing
from riskfeeds.sources.scratch import new_scratch_path

RETENTION_CUTOFF = datetime(2024, 2, 1)


def scan_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Read the special-list feed line by line from a directory of text files."""
    feed_dir = inputs.restored_feed(inputs.read_feed(spark, tables, BR_SPECIAL_LIST))
    return landing.read_folder(spark, feed_dir).select("line")


def scan_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Read the report CSV files by position into the string columns _c0 to _c9."""
    schema = struct_type(*(f"_c{index}" for index in range(len(REPORT))))
    return csv_files.read_csv(
        spark,
        inputs.write_scratch_folder(inputs.read_archive_lines(spark, tables)),
        schema,
    )


def name_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Read the report CSV files and rename the positional columns to match the report schema."""
    return scan_csv(spark, tables).toDF(*REPORT.names)


def append_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Append the JA features to a CSV directory and read them back."""
    output_dir = new_scratch_path(spark, "csv")
    features_df = JA_RESPONSES.valid(
        inputs.read_feed(spark, tables, JA_RESPONSES)
    ).select(*JA_RESPONSES.columns)
    csv_files.append_csv(features_df, output_dir)
    return csv_files.read_csv(spark, output_dir, features_df.schema, multi_line=True)


def compact_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Compact the report directory into one file per core and return the resulting lines."""
    source_dir = inputs.write_scratch_folder(inputs.read_archive_lines(spark, tables))
    output_dir = new_scratch_path(spark, "compacted")
    csv_files.compact_csv(
        spark,
        source_dir,
        output_dir,
        len(REPORT),
        files=spark.sparkContext.defaultParallelism,
    )
    return landing.read_folder(spark, output_dir).select("line")


def require_valid(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine each response feed's invalid lines, then strictly revalidate and count the accepted lines."""
    work_dir = new_scratch_path(spark, "strict-lines")

    def validate_and_count(feed: Feed) -> DataFrame:
        accepted_dir = f"{work_dir}/accepted/{feed.name}"
        lines_df = inputs.read_feed(spark, tables, feed)
        intake.quarantine_invalid_lines(
            feed, lines_df, accepted_dir, f"{work_dir}/quarantine", compressed=True
        )
        valid_df = validation.require_valid(
            feed.check(landing.read_folder(spark, accepted_dir)), feed.name
        )
        return valid_df.agg(
            F.lit(feed.name).alias("feed"), F.count("*").alias("valid_lines")
        )

    return records.union_all(
        map_concurrently(spark, validate_and_count, RESPONSE_FEEDS)
    )


def quarantine_bad_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Split all seven feeds into accepted and quarantined lines, and return the quarantined lines."""
    work_dir = new_scratch_path(spark, "validation")

    def split_feed(feed: Feed) -> None:
        lines_df = inputs.read_feed(spark, tables, feed)
        intake.quarantine_invalid_lines(
            feed,
            lines_df,
            f"{work_dir}/accepted/{feed.name}",
            f"{work_dir}/quarantine",
            compressed=True,
        )

    map_concurrently(spark, split_feed, FEEDS.values())
    return intake.read_quarantine(spark, f"{work_dir}/quarantine").select(
        "feed", "line_id", "reason", "line"
    )


def route_record_shapes(spark: SparkSession, tables: str) -> DataFrame:
    """Route each provider's mixed batch and streaming records to one directory per record shape."""
    feed_dfs = inputs.read_feeds(
        spark, tables, (feed for feed in FEEDS.values() if feed is not BR_SPECIAL_LIST)
    )
    return intake.route_by_shape(
        feed_dfs, new_scratch_path(spark, "shapes"), compressed=True
    )


def dedupe_redelivered_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Rewrite the response feeds without redelivered duplicates and return the retained lines' IDs and counts."""
    work_dir = new_scratch_path(spark, "first-deliveries")
    feed_dfs = inputs.read_responses(spark, tables).by_feed()
    map_concurrently(
        spark,
        lambda name: intake.write_deduplicated_lines(
            feed_dfs[name], f"{work_dir}/{name}", compressed=True
        ),
        feed_dfs,
    )
    return records.union_labelled(
        "feed", {name: intake.get_first_deliveries(df) for name, df in feed_dfs.items()}
    )


def load_tz_report_store(spark: SparkSession, tables: str) -> DataFrame:
    """Load the TZ report table in one batch per calendar month and return its contents."""
    work_dir = new_scratch_path(spark, "tz-reports")
    store = TzReportStore(spark, f"{work_dir}/reports", f"{work_dir}/quarantine")
    lines_df = inputs.read_feed(spark, tables, TZ_RESPONSES)
    for start, end in inputs.get_landing_month_ranges([lines_df]):
        store.load(
            landing.filter_by_landing_time(lines_df, start, end),
            load_number=start.year * 100 + start.month,
        )
    return store.read()


def purge_expired_applicants(spark: SparkSession, tables: str) -> DataFrame:
    """Rewrite all PII tables without applicants last seen before February 2024 and return the erasure log."""
    work_dir = new_scratch_path(spark, "retention")
    return retention.purge(
        inputs.read_pii_tables(spark, tables),
        RETENTION_CUTOFF,
        f"{work_dir}/kept",
        f"{work_dir}/log",
    )
