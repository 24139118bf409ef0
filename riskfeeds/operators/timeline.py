"""Skew-resistant window operators that never process all rows of a hot key in a single task.

A window partitioned by key sorts each key in one task. Here, a hot key's rows are first split into consecutive
*chunks*. The window runs within each chunk, and its result is merged with the aggregate of the preceding chunks,
using one summary row per chunk. With no hot keys, the optimizer prunes the summaries, leaving a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfeeds.operators.joins import find_hot_keys, lookup_join
from riskfeeds.operators.records import union_all
from riskfeeds.operators.selection import LANDING_ORDER, sortable_row_struct
from riskfeeds.session import get_shuffle_partitions
from riskfeeds.sources.scratch import materialize

CHUNK = "_chunk"


class RunningAggregate(NamedTuple):
    """A running aggregate whose partial results over two row ranges can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum over the preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum over the preceding rows, which is null for the first row."""
    return RunningAggregate(value, F.max, F.greatest)


def chunk_hot_keys(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Range-partition each hot key's rows into evenly sized chunks. Rows with other keys get a null chunk ID.

    The input is scanned several times, so it should be materialized. Keys must not be null.
    """
    unchunked_df = df.withColumn(CHUNK, F.lit(None).cast("int"))
    hot_keys = find_hot_keys([df], key)
    if not hot_keys:
        return unchunked_df
    is_hot = F.col(key).isin([hot_key.key for hot_key in hot_keys])
    num_chunks = min(
        sum(hot_key.shards for hot_key in hot_keys),
        get_shuffle_partitions(df.sparkSession),
    )
    partitioned_df = df.where(is_hot).repartitionByRange(num_chunks, key, *order)
    # Range boundaries are resampled on every evaluation, so materialize the chunk IDs before using them.
    return unchunked_df.where(~is_hot).unionByName(
        materialize(partitioned_df.withColumn(CHUNK, F.spark_partition_id()))
    )


def add_running_aggregates(
    chunked_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggs: RunningAggregate
) -> DataFrame:
    """Add running aggregates per key over the rows that strictly precede the current row in ``order``."""
    preceding_frame = (Window.unboundedPreceding, -1)
    within_chunk = (
        Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(*preceding_frame)
    )
    across_chunks = (
        Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(*preceding_frame)
    )
    chunk_summary_df = (
        chunked_df.where(F.col(CHUNK).isNotNull())
        .groupBy(*keys, CHUNK)
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
    )
    prior_chunk_cols = (
        agg.aggregate(F.col(name)).over(across_chunks).alias(name)
        for name, agg in aggs.items()
    )
    within_chunk_cols = {
        name: agg.aggregate(agg.value).over(within_chunk) for name, agg in aggs.items()
    }
    merged_cols = {
        name: agg.merge(F.col(name), F.col("_carried")[name])
        for name, agg in aggs.items()
    }
    return (
        chunked_df.withColumns(within_chunk_cols)
        .join(
            chunk_summary_df.select(
                *keys, CHUNK, F.struct(*prior_chunk_cols).alias("_carried")
            ),
            [*keys, CHUNK],
            "left",
        )
        .withColumns(merged_cols)
        .drop("_carried")
    )


def with_count_below(
    histogram_df: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add ``below``, the cumulative count of smaller values in each group, to a histogram of 32-bit integers.

    The high 16 bits are used as the chunk ID, so no window partition exceeds 65,536 rows.
    """
    chunked_df = histogram_df.withColumn(CHUNK, F.shiftright(value_col, 16))
    return add_running_aggregates(
        chunked_df, group_cols, [value_col], below=running_sum(F.col(count_col))
    ).drop(CHUNK)


def as_of_join(
    events_df: DataFrame, history_dfs: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Join each event to the latest row for its key as of its landing time, adding one struct per history.

    Events and histories are unioned into one timeline, so an event matches at most one row per history.
    """
    packed_history_dfs = (
        history_df.select(
            key,
            *LANDING_ORDER,
            sortable_row_struct(history_df, LANDING_ORDER, without=[key]).alias(name),
        )
        for name, history_df in history_dfs.items()
    )
    timeline_df = materialize(
        union_all([events_df.withColumn("_event", F.lit(True)), *packed_history_dfs])
    )
    # Nulls sort first, so a history row with the same landing time as an event is visible to that event.
    order = ["landed_at", "_event", "line_id"]
    latest_row_aggs = {name: running_max(F.col(name)) for name in history_dfs}
    filled_df = add_running_aggregates(
        chunk_hot_keys(timeline_df, key, order), [key], order, **latest_row_aggs
    )
    return filled_df.where("_event").select(*events_df.columns, *history_dfs)


def add_rolling_counts(
    df: DataFrame, key: str, lookbacks: Mapping[str, timedelta]
) -> DataFrame:
    """Add a row count per key for each lookback window ending at the row's landing time, both bounds inclusive.

    Also adds ``previous_landed_at``, the key's most recent earlier landing time. Each count is the difference
    between two running totals, so the cost does not grow with the number of rows in a window.
    """
    df = materialize(df)
    arrivals_df = materialize(df.groupBy(key, "landed_at").count())

    def build_bound(
        window_name: str | None, timestamp: Column, arrival_count: Column
    ) -> Column:
        return F.struct(
            F.lit(window_name).alias("span"),
            timestamp.alias("at"),
            arrival_count.alias("arrivals"),
        )

    landed_at = F.col("landed_at")
    start_bounds = (
        build_bound(name, landed_at - F.lit(duration), F.lit(0))
        for name, duration in lookbacks.items()
    )
    bounds_df = arrivals_df.select(
        key,
        "landed_at",
        F.inline(F.array(build_bound(None, landed_at, F.col("count")), *start_bounds)),
    )
    is_end = F.col("span").isNull()
    # A window start has zero arrivals, so it sorts before rows that landed at the same timestamp.
    order = ["at", "arrivals"]
    running_totals_df = add_running_aggregates(
        chunk_hot_keys(bounds_df, key, order),
        [key],
        order,
        before=running_sum(F.col("arrivals")),
        previous=running_max(F.when(is_end, F.col("at"))),
    )
    total_at_end = F.max(F.when(is_end, F.col("before") + F.col("arrivals")))
    counts_df = running_totals_df.groupBy(key, "landed_at").agg(
        *(
            (
                total_at_end - F.max(F.when(F.col("span") == name, F.col("before")))
            ).alias(name)
            for name in lookbacks
        ),
        F.max(F.when(is_end, F.col("previous"))).alias("previous_landed_at"),
    )
    return lookup_join(df, counts_df, key, "landed_at")


def build_scd2_history(
    df: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``tracked_cols`` values into numbered SCD Type 2 versions."""
    df = materialize(
        df.select(key, *LANDING_ORDER, F.struct(*tracked_cols).alias("state"))
    )
    chunked_df = chunk_hot_keys(df, key, LANDING_ORDER)
    numbered_df = add_running_aggregates(
        chunked_df,
        [key],
        LANDING_ORDER,
        position=running_sum(F.lit(1)),
        previous=running_max(F.struct(*LANDING_ORDER, "state")),
    )
    changes_df = numbered_df.where(~F.col("state").eqNullSafe(F.col("previous.state")))
    end_markers_df = chunked_df.groupBy(key).agg(
        F.max(CHUNK).alias(CHUNK), F.count("*").alias("position")
    )
    # Each change after the first closes the previous version; the key's end marker closes the last one.
    boundaries_df = add_running_aggregates(
        union_all(
            [
                changes_df.select(key, CHUNK, "position", "landed_at", "state"),
                end_markers_df,
            ]
        ),
        [key],
        ["position"],
        version=running_sum(F.lit(1)),
        opened=running_max(F.struct("position", "landed_at", "state")),
    )
    return boundaries_df.where(F.col("version") > 0).select(
        key,
        F.col("version").cast("int"),
        "opened.state.*",
        F.col("opened.landed_at").alias("valid_from"),
        F.col("landed_at").alias("valid_to"),
        (F.col("position") - F.col("opened.position")).alias("lines"),
    )
