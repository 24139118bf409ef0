"""Staging step for every watermarked job: parse the feeds once and prevent silent loss of late records.

Spark silently drops records behind the watermark, and limiting the batch size would trigger this because the files
of one delivery overlap in time. Instead, one stream parses the feeds and stages the required fields, and the
watermarked stream reads the staged data one full delivery at a time:

- A backlog is parsed in batches of at most ``max_files`` files, and *released* only once it is fully parsed.
- A running job reads everything that has landed since its last batch and releases it immediately.
- A record that landed ``max_disorder`` or more before the slowest feed's released time is quarantined as ``late``.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskfeeds.functions.times import time_literal
from riskfeeds.operators import records, validation
from riskfeeds.sources import filesystem, landing
from riskfeeds.sources.commits import CommitPartitionedTable, read_parquet
from riskfeeds.streaming.runner import (
    Schedule,
    await_all,
    for_each_batch,
    with_event_time_watermark,
)

LATE = "late"

_PROGRESS_FILE = "_progress.json"


class Source(NamedTuple):
    """A landing table and the function that parses and validates its raw lines."""

    table: str
    check: Callable[[DataFrame], DataFrame]


class Progress(NamedTuple):
    """Progress as of a batch: cumulative line count, latest landing time per feed, and the late-data horizon used."""

    lines: int
    latest: dict[str, str]
    horizon: str | None

    @property
    def until(self) -> datetime | None:
        """The latest landing time across all feeds."""
        return max(map(datetime.fromisoformat, self.latest.values()), default=None)


class StagedFeeds:
    """Parsed feed records, staged alongside a job's checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        sources: Mapping[str, Source],
        quarantine: str,
        schedule: Schedule,
    ):
        self._spark = spark
        self._sources = sources
        self._schedule = schedule
        self._rejects = CommitPartitionedTable(spark, quarantine)
        self._parsed = CommitPartitionedTable(spark, schedule.part("parsed").checkpoint)
        self._backlog = self._checked(schedule.max_files)
        self._schema = records.union_labelled("feed", self._backlog).schema

    def catch_up(self) -> None:
        """Parse the backlog and release it."""
        filesystem.make_folder(self._spark, self._parsed.path)
        await_all([self._start_parsing(self._backlog, self._store, every=None)])
        if batch_ids := self._parsed.numbers():
            self._release(batch_ids[-1])

    def follow(
        self, after_batch: Callable[[Progress], None] = lambda progress: None
    ) -> list[StreamingQuery]:
        """Continue parsing new files as they land, unless the schedule only drains the backlog."""

        def store_and_release(batch_df: DataFrame, batch_id: int) -> None:
            self._release(batch_id)
            self._store(batch_df, batch_id)
            after_batch(self._progress_of(batch_id))

        trigger_interval = self._schedule.every
        return (
            [
                self._start_parsing(
                    self._checked(max_files=None), store_and_release, trigger_interval
                )
            ]
            if trigger_interval
            else []
        )

    def stream(self, feed: str) -> DataFrame:
        """Stream a feed's valid, on-time records, watermarked on their landing time as ``event_time``."""
        parsed_df = (
            landing.create_file_stream_reader(self._spark)
            .schema(self._schema)
            .parquet(self._parsed.path, recursiveFileLookup=True)
        )
        watermarked_df = with_event_time_watermark(
            parsed_df.where(F.col("feed") == feed).select(*self._backlog[feed].columns),
            self._schedule,
        )
        # Drop invalid records and heartbeats only after they have advanced the watermark.
        valid_df = records.evaluate_once(
            watermarked_df, "is_valid", F.col("reason").isNull()
        ).where("is_valid")
        return valid_df.drop("file_name", "line", "reason", "is_valid")

    def progress(self) -> Progress:
        """Return the parsing progress as of the last committed batch."""
        return self._progress_of(self._parsed.next_number() - 1)

    def valid_since(self, start_time: datetime | None) -> DataFrame:
        """Return valid records from all feeds that landed at or after ``start_time``, without scanning older batches."""
        batch_ids = self._parsed.numbers()
        if start_time:
            start_index = bisect_left(
                batch_ids,
                start_time,
                key=lambda batch_id: self._progress_of(batch_id).until or datetime.min,
            )
            batch_ids = batch_ids[start_index:]
        valid_df = validation.select_valid(
            read_parquet(
                self._spark, list(map(self._parsed.path_of, batch_ids)), self._schema
            )
        )
        return (
            valid_df.where(F.col("landed_at") >= time_literal(start_time))
            if start_time
            else valid_df
        )

    def _checked(self, max_files: int | None) -> dict[str, DataFrame]:
        return {
            feed: validate(landing.stream_table(self._spark, table, max_files))
            for feed, (table, validate) in self._sources.items()
        }

    def _start_parsing(
        self, feeds: Mapping[str, DataFrame], write_batch: Callable, every: str | None
    ) -> StreamingQuery:
        schedule = replace(self._schedule.part("parsing"), every=every)
        return for_each_batch(
            records.union_labelled("feed", feeds), write_batch, schedule, cached=False
        )

    def _store(self, validated_df: DataFrame, batch_id: int) -> None:
        def write(path: str) -> None:
            previous_progress = self._progress_of(batch_id - 1)
            horizon = self._horizon_after(batch_id - 1)
            reason = F.coalesce("reason", F.when(self._is_late(horizon), LATE))
            validation.clear_valid_raw_text(
                validated_df.withColumn("reason", reason)
            ).write.parquet(path)
            grouped_by_feed = read_parquet(self._spark, [path], self._schema).groupBy(
                "feed"
            )
            line_count = previous_progress.lines
            latest_by_feed = dict(previous_progress.latest)
            for feed, count, max_landed_at in grouped_by_feed.agg(
                F.count("*"), F.max("landed_at")
            ).collect():
                line_count, latest_by_feed[feed] = line_count + count, max(
                    max_landed_at.isoformat(), latest_by_feed.get(feed, "")
                )
            filesystem.write_text(
                self._spark,
                f"{path}/{_PROGRESS_FILE}",
                json.dumps(Progress(line_count, latest_by_feed, horizon)),
            )

        self._parsed.commit(batch_id, write)
        staged_df = read_parquet(
            self._spark, [self._parsed.path_of(batch_id)], self._schema
        )
        self._rejects.commit_rows(
            batch_id, validation.rejected(landing.drop_heartbeats(staged_df))
        )

    def _is_late(self, horizon: str | None) -> Column:
        allowed_lateness = F.expr(f"INTERVAL {self._schedule.max_disorder}")
        return (
            F.col("landed_at")
            <= F.lit(horizon).cast("timestamp_ntz") - allowed_lateness
        )

    def _horizon_after(self, batch_id: int) -> str | None:
        """Return the slowest feed's latest landing time in the data released up to this batch."""
        progress = self._progress_of(batch_id)
        can_advance = len(progress.latest) == len(self._sources) and filesystem.exists(
            self._spark, self._marker(batch_id)
        )
        return min(progress.latest.values()) if can_advance else progress.horizon

    def _progress_of(self, batch_id: int) -> Progress:
        if batch_id < 0:
            return Progress(0, {}, None)
        return Progress(
            *json.loads(
                filesystem.read_text(
                    self._spark, f"{self._parsed.path_of(batch_id)}/{_PROGRESS_FILE}"
                )
            )
        )

    def _marker(self, batch_id: int) -> str:
        return f"{self._schedule.part('released').checkpoint}/{batch_id}"

    def _release(self, batch_id: int) -> None:
        if not filesystem.exists(self._spark, self._marker(batch_id)):
            filesystem.write_text(self._spark, self._marker(batch_id), "")
