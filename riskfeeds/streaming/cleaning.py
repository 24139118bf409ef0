"""Streaming application that monitors feed directories and appends each feed's flattened records as CSV."""

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskfeeds.functions.csv_text import to_csv_line
from riskfeeds.jobs.intake import get_quarantine_path
from riskfeeds.operators import validation
from riskfeeds.providers.feeds import Feed
from riskfeeds.schemas import struct_type
from riskfeeds.sources import landing
from riskfeeds.sources.commits import CommitPartitionedTable
from riskfeeds.sources.csv_files import read_csv
from riskfeeds.streaming.runner import Schedule, for_each_batch


def start_cleaners(
    spark: SparkSession,
    folders: Mapping[Feed, str],
    output: str,
    quarantine: str,
    schedule: Schedule,
) -> list[StreamingQuery]:
    """Start one cleaning query per feed, writing to ``output/<feed>``. If any fails to start, stop the others."""
    queries = []
    with ExitStack() as cleanup_stack:
        for feed, folder in folders.items():
            output_path = f"{output}/{feed.name}"
            queries.append(
                start_cleaner(
                    spark,
                    feed,
                    folder,
                    output_path,
                    quarantine,
                    schedule.part(feed.name),
                )
            )
            cleanup_stack.callback(queries[-1].stop)
        cleanup_stack.pop_all()
    return queries


def start_cleaner(
    spark: SparkSession,
    feed: Feed,
    folder: str,
    output_path: str,
    quarantine: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Stream a directory of JSON lines, writing valid records to ``output_path`` as CSV and quarantining the rest.

    Each line is parsed once for both sinks, and both writes are idempotent across micro-batch retries.
    """
    output_table = CommitPartitionedTable(spark, output_path)
    quarantine_table = CommitPartitionedTable(
        spark, get_quarantine_path(feed, quarantine)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_table.commit(
            batch_id,
            validation.select_valid(batch_df)
            .select(to_csv_line(feed.columns))
            .write.text,
        )
        quarantine_table.commit_rows(batch_id, validation.rejected(batch_df))

    lines = landing.stream_folder(spark, folder, schedule.max_files)
    return for_each_batch(
        validation.clear_valid_raw_text(feed.check(lines)), write_batch, schedule
    )


def read_cleaned(spark: SparkSession, feed: Feed, output_path: str) -> DataFrame:
    """Read a cleaning query's current output as string columns."""
    return read_csv(spark, output_path, struct_type(*feed.columns), multi_line=True)
