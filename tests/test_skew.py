"""Tests for operator correctness and load balancing under data skew, where one key holds a third of the rows."""

import random
import time
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from riskfeeds.operators import joins, timeline
from riskfeeds.operators.selection import latest, top_n_per_group
from riskfeeds.session import overridden, run_concurrently
from riskfeeds.sources.scratch import materialize
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.lines import hours_after_start, table

EVENT_SCHEMA = "key string, landed_at timestamp_ntz, line_id bigint, value string"
LOW_SKEW_THRESHOLD_SETTINGS = {joins.ROWS_PER_KEY_SETTING: "100"}


def generate_random_events(seed, size=300):
    """Return sorted random events with one hot key and many duplicate timestamps."""
    rng = random.Random(seed)
    keys = ["hot"] * 10 + [f"k{i}" for i in range(20)]
    line_ids = rng.sample(range(-size, size), size)
    timestamps = [hours_after_start(24)] * 40 + [
        hours_after_start(hour) for hour in range(0, 240, 6)
    ]
    values = ("a", "a", None)
    return sorted(
        (rng.choice(keys), rng.choice(timestamps), line_id, rng.choice(values))
        for line_id in line_ids
    )


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def create_skewed_df(spark, size, id_column):
    return spark.range(size, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key", f"id AS {id_column}"
    )


def test_salted_join_matches_nested_loop_join(spark, any_skew):
    counts_by_key = {
        "a": (9, 2, 1),
        "b": (1, 12, 2),
        "c": (2, 2, 30),
        "absent": (40, 0, 3),
        "": (1, 1, 1),
        None: (5, 5, 5),
    }
    sides = [
        [
            (key, n % 7)
            for key, counts in counts_by_key.items()
            for n in range(counts[side])
        ]
        for side in range(3)
    ]
    dfs = [
        table(spark, rows, f"key string, value{side} int")
        for side, rows in enumerate(sides)
    ]
    joined_df = joins.salted_join(dfs, "key")
    expected = [
        (key_a, a, b, c)
        for key_a, a in sides[0]
        for key_b, b in sides[1]
        for key_c, c in sides[2]
        if key_a is not None and key_a == key_b == key_c
    ]
    assert_same_rows(joined_df, expected)


def test_salted_join_distributes_hot_key_fan_out_across_partitions(spark):
    with overridden(
        spark, {**LOW_SKEW_THRESHOLD_SETTINGS, "spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = joins.salted_join(
            [
                create_skewed_df(spark, 30, "a"),
                create_skewed_df(spark, 30, "b"),
                create_skewed_df(spark, 3000, "c"),
            ],
            "key",
        )
        assert largest_task_share(joined_df) < 0.2


def test_salted_join_shuffles_each_side_once(spark):
    with overridden(
        spark,
        {**LOW_SKEW_THRESHOLD_SETTINGS, "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        joined_df = joins.salted_join(
            [create_skewed_df(spark, 300, id_column) for id_column in "abc"], "key"
        )
        assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == 3


def test_hot_key_count_is_capped_at_partition_count(spark):
    df = spark.range(20_000).selectExpr("string(int(sqrt(id))) AS key")
    with overridden(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        hot_keys = joins.find_hot_keys([df], "key")
    assert [hot_key.key for hot_key in hot_keys] == [
        str(key) for key in range(140, 132, -1)
    ]


def test_aqe_splits_skewed_lookup_join_between_aggregations_on_join_key(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with overridden(spark, settings):
        skewed_df = create_skewed_df(spark, 60_000, "id")
        totals_df = (
            joins.lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
            .groupBy("key")
            .agg(F.sum("id"), F.sum("count"))
        )
        totals_df.collect()
        assert "skew=true" in get_physical_plan(totals_df)


def test_lookup_join_rejects_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError):
        joins.lookup_join(spark.range(1), table(spark, [(0,)], "id int"), "id")


def test_broadcast_prefilter_applies_only_to_small_key_sets(spark):
    large_df = create_skewed_df(spark, 30, "id")
    keys_df = table(spark, zip(["1", "2", "2", None]), "key string")
    assert_same_rows(
        joins.prefilter_by_keys(large_df, keys_df, "key"), [("1", 1), ("2", 2)]
    )
    assert joins.prefilter_by_keys(large_df, keys_df, "key", most_keys=2) is large_df


def test_latest_and_top_n_reduce_rows_before_shuffle(spark):
    events = generate_random_events(1)
    events_df = materialize(
        table(
            spark,
            [
                *events,
                ("", hours_after_start(0), 1000, "a"),
                (None, hours_after_start(0), 1001, "a"),
            ],
            EVENT_SCHEMA,
        )
    )
    latest_df = latest(events_df, "key")
    assert_same_rows(latest_df, {event[0]: event for event in events}.values())
    assert "partial_max" in get_physical_plan(latest_df)
    assert "Partial" in get_physical_plan(
        top_n_per_group(events_df, ["key"], ["line_id"], 3)
    )


def test_hot_key_chunks_are_balanced_and_contiguous_with_tied_timestamps(spark):
    skewed_df = materialize(
        create_skewed_df(spark, 9000, "line_id").withColumn("landed_at", F.lit(0))
    )
    with overridden(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        chunks = (
            timeline.chunk_hot_keys(skewed_df, "key", ["landed_at", "line_id"])
            .dropna()
            .groupBy(timeline.CHUNK)
        )
        chunk_stats = sorted(
            chunks.agg(F.min("line_id"), F.max("line_id"), F.count("*")).collect()
        )
    assert (
        sum(size for *_, size in chunk_stats) == 3000
        and max(size for *_, size in chunk_stats) < 600
    )
    assert all(
        previous[2] < current[1]
        for previous, current in zip(chunk_stats, chunk_stats[1:])
    )


def test_as_of_join_matches_brute_force(spark, any_skew):
    events = generate_random_events(2)
    history = generate_random_events(3, size=90)
    joined_df = timeline.as_of_join(
        table(spark, events, EVENT_SCHEMA),
        {"known": table(spark, history, EVENT_SCHEMA)},
        "key",
    )

    def find_line_id_as_of(key, landed_at):
        return [
            None,
            *(
                line_id
                for history_key, ts, line_id, _ in history
                if history_key == key and ts <= landed_at
            ),
        ][-1]

    expected = [
        (line_id, find_line_id_as_of(key, landed_at))
        for key, landed_at, line_id, _ in events
    ]
    assert_same_rows(joined_df.select("line_id", "known.line_id"), expected)


def test_rolling_counts_match_brute_force(spark, any_skew):
    events = generate_random_events(4)
    windows = {"day": timedelta(days=1), "week": timedelta(days=7)}
    expected = []
    for key, landed_at, line_id, _ in events:
        timestamps = [ts for event_key, ts, *_ in events if event_key == key]
        counts = (
            sum(landed_at - duration <= ts <= landed_at for ts in timestamps)
            for duration in windows.values()
        )
        expected.append(
            (
                line_id,
                *counts,
                max((ts for ts in timestamps if ts < landed_at), default=None),
            )
        )
    counts_df = timeline.add_rolling_counts(
        table(spark, events, EVENT_SCHEMA), "key", windows
    )
    assert_same_rows(
        counts_df.select("line_id", *windows, "previous_landed_at"), expected
    )


def test_scd2_history_matches_sequential_scan(spark, any_skew):
    events, expected = generate_random_events(5), []
    for key, key_events in groupby(events, key=lambda event: event[0]):
        runs = [list(run) for _, run in groupby(key_events, key=lambda event: event[3])]
        end_times = [*(run[0][1] for run in runs[1:]), None]
        expected += [
            (key, version, run[0][3], run[0][1], end_time, len(run))
            for version, (run, end_time) in enumerate(zip(runs, end_times), 1)
        ]
    assert_same_rows(
        timeline.build_scd2_history(
            table(spark, events, EVENT_SCHEMA), "key", ["value"]
        ),
        expected,
    )


def test_with_count_below_handles_full_integer_range(spark):
    histogram = [
        (-(2**31), 1),
        (-1, 2),
        (0, 3),
        (65_535, 4),
        (65_536, 5),
        (2**31 - 1, 6),
    ]
    counts_df = timeline.with_count_below(
        table(spark, histogram, "value int, n bigint"), [], "value", "n"
    )
    assert [row.below for row in counts_df.orderBy("value").collect()] == [
        0,
        1,
        3,
        6,
        10,
        15,
    ]


def test_failed_action_cancels_concurrent_actions(spark):
    def fail():
        raise KeyError("first failure")

    long_running_df = spark.range(10**15).selectExpr("max(xxhash64(id))")
    start_time = time.monotonic()
    with pytest.raises(KeyError):
        run_concurrently(spark, long_running_df.collect, fail)
    assert time.monotonic() - start_time < 60
