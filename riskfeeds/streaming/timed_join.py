"""Stream-stream interval joins of feeds on a single join key and landing time, with salting for hot keys.

The feeds are staged first, so each record is parsed only once. Watermarks evict a record from the state once it can
no longer match. Keys are counted as records arrive, and the job restarts its join query when it detects a new hot key.
"""

import json
from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskfeeds.operators.joins import (
    COPIES,
    SHARD,
    HotKey,
    find_hot_keys,
    get_max_rows_per_key,
    add_salt_columns,
)
from riskfeeds.sources import filesystem
from riskfeeds.sources.commits import CommitPartitionedTable
from riskfeeds.streaming.runner import EVENT_TIME, Query, RestartableQuery, Schedule
from riskfeeds.streaming.staging import Progress, Source, StagedFeeds

_DST_MARGIN = timedelta(hours=2)


class _HotKeySplit(NamedTuple):
    """A hot key and the landing time up to which its records may have been joined without salting."""

    hot: HotKey
    whole_until: datetime | None


class IntervalJoin:
    """Joins the first feed with each of the others on the string column ``key`` of their validated records.

    The output has one struct column per feed, named after it and holding its ``line_id`` and values. Records match
    if their keys are equal and non-null, and they landed at most ``tolerance`` apart.
    """

    def __init__(
        self,
        spark: SparkSession,
        feeds: Mapping[str, Source],
        tolerance: timedelta,
        quarantine: str,
        schedule: Schedule,
    ):
        self._spark = spark
        self._feeds = list(feeds)
        self._within = tolerance
        self._schedule = schedule
        self._staged = StagedFeeds(spark, feeds, quarantine, schedule)
        self._split_log = CommitPartitionedTable(
            spark, schedule.part("splits").checkpoint
        )
        self._examined = self._staged.progress()

    def start(
        self, sink: Callable[[DataFrame, Schedule], StreamingQuery], how: str = "inner"
    ) -> list[Query]:
        """Parse the backlog and start ``sink`` on the joined rows.

        Hot key detection runs at startup and whenever the number of new records reaches the per-key row limit.
        """
        self._staged.catch_up()
        self._split_hot_keys(self._staged.progress(), whole_until=self._examined.until)
        join_query = RestartableQuery(
            lambda: sink(self._joined(how), self._schedule.part("joining"))
        )

        def after_batch(progress: Progress) -> None:
            is_skew_check_due = (
                progress.lines - self._examined.lines
                >= get_max_rows_per_key(self._spark)
            )
            if is_skew_check_due and self._split_hot_keys(
                progress, whole_until=progress.until
            ):
                join_query.restart()

        return [join_query, *self._staged.follow(after_batch)]

    def _split_hot_keys(self, progress: Progress, whole_until: datetime | None) -> bool:
        """Record hot keys among new records and their potential matches in the state. Return whether any were found."""
        start_time = self._examined.until and self._examined.until - 2 * self._within
        recent_df = self._staged.valid_since(start_time)
        recent_df = recent_df.where(
            ~F.col("key").isin([split.hot.key for split in self._splits()])
        )
        self._examined = progress
        hot_keys = find_hot_keys(
            [recent_df.where(F.col("feed") == feed) for feed in self._feeds], "key"
        )
        if hot_keys:
            log_entry = json.dumps([whole_until and whole_until.isoformat(), hot_keys])
            self._split_log.commit(
                self._split_log.next_number(),
                lambda path: filesystem.write_text(
                    self._spark, f"{path}/keys.json", log_entry
                ),
            )
        return bool(hot_keys)

    def _splits(self) -> list[_HotKeySplit]:
        """Load all recorded splits. They are immutable because they determine how the state is partitioned."""
        splits = []
        for commit_id in self._split_log.numbers():
            unsalted_until, hot_keys = json.loads(
                filesystem.read_text(
                    self._spark, f"{self._split_log.path_of(commit_id)}/keys.json"
                )
            )
            splits += [
                _HotKeySplit(
                    HotKey(*fields),
                    unsalted_until and datetime.fromisoformat(unsalted_until),
                )
                for fields in hot_keys
            ]
        return splits

    def _joined(self, how: str) -> DataFrame:
        splits = self._splits()
        left_feed, *right_feeds = self._feeds
        joined_df = self._side(left_feed, splits)
        for feed in right_feeds:
            matched_df = joined_df.join(
                self._side(feed, splits), self._meet(left_feed, feed), how
            )
            joined_df = matched_df.drop(f"{feed}_key", f"{feed}_time")
        return joined_df.select(*self._feeds)

    def _side(self, feed: str, splits: list[_HotKeySplit]) -> DataFrame:
        side = self._feeds.index(feed)
        valid_df = self._staged.stream(feed)
        value_cols = valid_df.drop("landed_at", "key", EVENT_TIME).columns
        salted_df = add_salt_columns(
            valid_df, "key", side, [split.hot for split in splits]
        )
        join_key = F.col("key")
        # Spread null keys over shards unique to this side, so they neither match nor cause skew.
        shard = F.when(
            join_key.isNull(),
            F.hash("line_id").cast("bigint") * len(self._feeds) + side,
        )
        # Records from before the split are only in shard 0, so route a record there while it could still match one.
        if salt_cutoffs := {
            hot_key.key: unsalted_until + 2 * self._within
            for hot_key, unsalted_until in splits
            if unsalted_until and hot_key.side == side
        }:
            cutoff_table = pa.table(
                {
                    "key": list(salt_cutoffs),
                    "stays_until": [
                        cutoff.isoformat() for cutoff in salt_cutoffs.values()
                    ],
                }
            )
            salted_df = salted_df.join(
                F.broadcast(self._spark.createDataFrame(cutoff_table)), "key", "left"
            )
            shard = shard.when(
                F.col("landed_at") <= F.col("stays_until").cast("timestamp_ntz"), 0
            )
        # The state schema, including nullability, must not change when a key is salted.
        return salted_df.select(
            F.struct(*value_cols, F.coalesce(COPIES, F.lit(1)).alias(COPIES)).alias(
                feed
            ),
            F.struct(join_key, F.coalesce(shard, SHARD, F.lit(0)).alias("shard")).alias(
                f"{feed}_key"
            ),
            F.col(EVENT_TIME).alias(f"{feed}_time"),
        )

    def _meet(self, left_feed: str, right_feed: str) -> Column:
        left_time = F.col(f"{left_feed}_time")
        right_time = F.col(f"{right_feed}_time")
        is_within_tolerance = F.abs(
            F.unix_micros(right_time) - F.unix_micros(left_time)
        ) <= self._within // timedelta(microseconds=1)
        # Spark derives state eviction from the range condition, but uses calendar days in the session time zone. The
        # range therefore includes a DST margin, and the exact predicate is hidden from Spark's range analysis.
        padded_interval = F.lit(self._within + _DST_MARGIN)
        keys_match = F.col(f"{left_feed}_key") == F.col(f"{right_feed}_key")
        return (
            keys_match
            & right_time.between(
                left_time - padded_interval, left_time + padded_interval
            )
            & is_within_tolerance.eqNullSafe(True)
        )


def drop_spurious_unmatched_rows(
    batch_df: DataFrame, left_feed: str, right_feed: str
) -> DataFrame:
    """Deduplicate a left join batch, keeping one unmatched row per record only if none of its replicas matched.

    Hot key records may be replicated across shards, and all replicas are evicted from the state in the same batch.
    """
    should_keep = F.col(right_feed).isNotNull() | (
        F.col("count") == F.col(left_feed)[COPIES]
    )
    return (
        batch_df.groupBy(left_feed, right_feed).count().where(should_keep).drop("count")
    )
