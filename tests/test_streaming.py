"""Tests for exactly-once stream processing across restarts and failures. All personal data is synthetic."""

import os
import time
from dataclasses import replace
from datetime import date
from itertools import count, product

import pytest
from pyspark.errors import StreamingQueryException

from riskfeeds.jobs.intake import read_quarantine
from riskfeeds.operators.joins import ROWS_PER_KEY_SETTING
from riskfeeds.providers.feeds import (
    BR_SPECIAL_LIST,
    JA_PAYLOADS,
    STREAM_FEEDS,
    PerProvider,
)
from riskfeeds.session import overridden
from riskfeeds.sources import landing
from riskfeeds.streaming import alerts, cleaning, joins, live_tables
from riskfeeds.streaming.landing_stream import start_landing
from riskfeeds.streaming.runner import Schedule, await_all
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.lines import (
    br_line,
    read_data_files,
    hours_after_start,
    ja_line,
    land_file,
    landed,
    read_text_lines,
    tz_line,
)

MICROSECOND_IN_HOURS = 1 / 3_600_000_000


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def drain(tmp_path):
    return Schedule(str(tmp_path / "checkpoint"), every=None)


@pytest.fixture
def append(spark, tmp_path):
    """Provide a function that appends lines with the given landing hours to a landing table and returns its path."""
    first_ids = count(0, 100)

    def append_lines(lines, hours, table_name="feed"):
        landing.write_table(
            landed(spark, lines, hours, next(first_ids)).coalesce(1),
            str(tmp_path / table_name),
        )
        return str(tmp_path / table_name)

    return append_lines


@pytest.fixture
def crash(breaking_off):
    """Provide a function that runs a streaming query and injects a failure right after its first output is published."""

    def run_until_failure(start_query):
        with breaking_off(published=True), pytest.raises(StreamingQueryException):
            await_all([start_query()])

    return run_until_failure


def make_carrier_payload(city):
    return {"ISPNUM": {"city": city, "isp": ""}}


def wait_until(condition):
    deadline = time.monotonic() + 120
    while not condition() and time.monotonic() < deadline:
        time.sleep(0.2)


def count_state_rows(query):
    return sum(
        operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]
    )


def test_all_cleaners_write_csv_and_resume_from_checkpoint(spark, tmp_path, drain):
    basic_info = {
        "name": "N, n",
        "idcard": "A",
        "idcard_location": "L1",
        "phone_number": "M",
        "operator_type": " O",
    }
    cases = [
        ({"ISPNUM": {"province": "P", "city": "C", "isp": ""}}, 'C,"",P'),
        (
            {"score_l": 610, "score_s": 580, "basic_info": basic_info},
            '580,610,"N, n",L1,A,,M, O',
        ),
        (
            {
                "als_m12_cell_nbank_night_allnum": 2,
                "rs_Rule_decision": "Accept",
                "rs_scene": None,
            },
            "2,,,,,,Accept,,,",
        ),
        (
            {
                "swift_number": "S1",
                "code": "00",
                "flag_specialList_c": 1,
                "extra": True,
            },
            ",S1,00,1,",
        ),
    ]
    output_path = tmp_path / "output"
    quarantine_path = str(tmp_path / "quarantine")
    for delivery_count in (1, 2):
        input_paths = {
            feed: land_file(tmp_path / feed.name, [line, ""])
            for feed, (line, _) in zip(STREAM_FEEDS, cases)
        }
        await_all(
            cleaning.start_cleaners(
                spark, input_paths, str(output_path), quarantine_path, drain
            )
        )
        assert [read_text_lines(output_path / feed.name) for feed in STREAM_FEEDS] == [
            [csv_line] * delivery_count for _, csv_line in cases
        ]

    files_before_restart = read_data_files(output_path)
    await_all(
        cleaning.start_cleaners(
            spark, input_paths, str(output_path), quarantine_path, drain
        )
    )
    assert read_data_files(output_path) == files_before_restart
    assert_same_rows(
        read_quarantine(spark, quarantine_path).select("feed", "line", "reason"),
        [(feed.name, "", "malformed") for feed in STREAM_FEEDS * 2],
    )


def test_cleaner_writes_no_duplicates_after_crash_between_outputs(
    spark, tmp_path, drain, crash
):
    input_path = land_file(tmp_path / "feed", [make_carrier_payload("C"), "{}"])
    quarantine_path = str(tmp_path / "quarantine")

    def start_query():
        return cleaning.start_cleaner(
            spark,
            JA_PAYLOADS,
            input_path,
            str(tmp_path / "result"),
            quarantine_path,
            drain,
        )

    crash(start_query)
    await_all([start_query()])
    assert read_text_lines(tmp_path / "result") == ['C,"",']
    assert collect_rows(read_quarantine(spark, quarantine_path).select("reason")) == [
        ("no_carrier",)
    ]


def test_running_cleaners_pick_up_new_files_and_all_stop_when_one_fails(
    spark, tmp_path
):
    input_paths = {
        feed: land_file(tmp_path / feed.name, [])
        for feed in (JA_PAYLOADS, BR_SPECIAL_LIST)
    }
    schedule = Schedule(str(tmp_path / "checkpoint"), every="200 milliseconds")
    output_path = tmp_path / "output"
    queries = cleaning.start_cleaners(
        spark, input_paths, str(output_path), str(tmp_path / "quarantine"), schedule
    )
    land_file(tmp_path / JA_PAYLOADS.name, [make_carrier_payload("later")])
    wait_until(lambda: read_text_lines(output_path))

    # Make one query fail by giving it a .gz file that is not valid gzip.
    (tmp_path / "broken.gz").write_text("plain text")
    (tmp_path / "broken.gz").rename(tmp_path / BR_SPECIAL_LIST.name / "broken.gz")
    with pytest.raises(StreamingQueryException):
        await_all(queries)
    assert read_text_lines(output_path) == ['later,"",']
    assert not any(query.isActive for query in queries)


def test_landing_assigns_stable_contiguous_line_ids(spark, tmp_path, drain, crash):
    input_path = tmp_path / "folder"
    table_path = str(tmp_path / "table")
    land_file(input_path, ["a", "b"])
    land_file(input_path, ["", "a"])
    crash(lambda: start_landing(spark, str(input_path), table_path, drain))
    land_file(input_path, ["c"])
    await_all([start_landing(spark, str(input_path), table_path, drain)])
    rows = sorted(
        collect_rows(landing.read_table(spark, table_path).select("line_id", "line"))
    )
    assert [line_id for line_id, _ in rows] == [0, 1, 2, 3, 4]
    assert sorted(line for _, line in rows) == ["", "a", "a", "b", "c"] and rows[
        -1
    ] == (4, "c")


def test_streaming_report_waits_for_all_providers_then_evicts_state(
    spark, tmp_path, drain, append
):
    output_path = str(tmp_path / "report")
    quarantine_path = str(tmp_path / "quarantine")
    table_paths = PerProvider(
        append([ja_line("A"), ""], [24, 24], "ja"),
        append([tz_line("A", 1), tz_line("A", 2)], [0, -MICROSECOND_IN_HOURS], "tz"),
        append([br_line("B")], [24], "br"),
    )
    await_all(
        joins.start_report(spark, table_paths, output_path, quarantine_path, drain)
    )
    assert spark.read.parquet(output_path).isEmpty()

    append([br_line("A", 3), br_line("A", 4)], [48, 48 + MICROSECOND_IN_HOURS], "br")
    for table_path in table_paths:
        landing.write_heartbeat(spark, table_path, hours_after_start(500))
    (query,) = joins.start_report(
        spark, table_paths, output_path, quarantine_path, drain
    )
    await_all([query])
    assert collect_rows(
        spark.read.parquet(output_path).select(
            "idCard", "loan_offer_sum", "tot_mons_str"
        )
    ) == [("A", "1", "3")]
    assert collect_rows(
        spark.read.parquet(quarantine_path).select("feed", "reason")
    ) == [("ja_responses", "malformed")]
    assert count_state_rows(query) == 0


def test_new_hot_key_is_split_on_restart_without_data_loss(
    spark, tmp_path, drain, append
):
    output_path = str(tmp_path / "report")
    quarantine_path = str(tmp_path / "quarantine")
    deliveries = [
        PerProvider([10], [0, 10], [5]),
        PerProvider([24, 34, 70], [40, 80], list(range(11, 90, 2))),
        PerProvider([95], [], [90, 94, 99]),
    ]
    line_builders = (ja_line, tz_line, br_line)
    with overridden(spark, {ROWS_PER_KEY_SETTING: "10"}):
        for delivery in deliveries:
            feeds = zip(line_builders, delivery, PerProvider._fields)
            table_paths = PerProvider(
                *(
                    append([build_line("A")] * len(hours), hours, provider)
                    for build_line, hours, provider in feeds
                )
            )
            await_all(
                joins.start_report(
                    spark, table_paths, output_path, quarantine_path, drain
                )
            )

    hour_combinations = product(*(sum(hours, []) for hours in zip(*deliveries)))
    expected_count = sum(
        abs(tz_hour - ja_hour) <= 24 and abs(br_hour - ja_hour) <= 24
        for ja_hour, tz_hour, br_hour in hour_combinations
    )
    report_df = spark.read.parquet(output_path)
    assert report_df.count() == report_df.distinct().count() == expected_count
    assert len(read_data_files(tmp_path / "checkpoint" / "splits")) == 1


def test_running_report_picks_up_newly_landed_lines(spark, tmp_path, append):
    output_path = str(tmp_path / "report")
    schedule = Schedule(str(tmp_path / "checkpoint"), every="200 milliseconds")
    table_paths = PerProvider(
        append([ja_line("A")], [0], "ja"),
        append([tz_line("A")], [0], "tz"),
        append([], [], "br"),
    )

    def read_report_rows():
        return collect_rows(spark.read.schema("idCard string").parquet(output_path))

    queries = joins.start_report(
        spark, table_paths, output_path, str(tmp_path / "quarantine"), schedule
    )
    try:
        append([br_line("A")], [1], "br")
        wait_until(read_report_rows)
    finally:
        for query in queries:
            query.stop()
    assert read_report_rows() == [("A",)]


def test_unmatched_intent_is_emitted_only_after_join_window_closes(
    spark, tmp_path, drain, append, any_skew
):
    output_path = str(tmp_path / "joined")
    quarantine_path = str(tmp_path / "quarantine")
    intents_path = append(
        [
            {"swift_number": swift_number}
            for swift_number in ("in time", "too late", "", None)
        ],
        [0] * 4,
        "intents",
    )
    early_checks = [{"swift_number": "in time"}, {"swift_number": "too late"}] * 12
    checks_path = append(
        [{"swift_number": ""}, *early_checks], [0, *[-7] * 24], "checks"
    )
    await_all(
        joins.start_intent_checks(
            spark, intents_path, checks_path, output_path, quarantine_path, drain
        )
    )
    assert spark.read.parquet(output_path).isEmpty()

    append(
        [{"swift_number": "in time"}, {"swift_number": "too late"}],
        [6, 6 + MICROSECOND_IN_HOURS],
        "checks",
    )
    for table_path in (intents_path, checks_path):
        landing.write_heartbeat(spark, table_path, hours_after_start(100))
    (query,) = joins.start_intent_checks(
        spark, intents_path, checks_path, output_path, quarantine_path, drain
    )
    await_all([query])
    joined_df = spark.read.parquet(output_path).select(
        "swift_number", "special_line_id"
    )
    assert_same_rows(
        joined_df, [("in time", 200), ("too late", None), ("", None), (None, None)]
    )
    assert count_state_rows(query) == 0


def test_alerts_are_deduplicated_per_call_regardless_of_redelivery_delay(
    spark, tmp_path, drain, append, crash
):
    def make_check(swift_number, flag=1):
        return {"swift_number": swift_number, "flag_specialList_c": flag}

    def start_query():
        return alerts.start_special_list_alerts(
            spark, table_path, str(tmp_path / "alerts"), drain
        )

    table_path = append(
        [make_check("A"), make_check("A", "1"), make_check("B", 0), make_check("")],
        [2, 1, 0, 0],
    )
    crash(start_query)
    await_all([start_query()])
    append([make_check("A"), make_check("B"), make_check("")], [9000] * 3)
    await_all([start_query()])
    alerts_df = spark.read.parquet(str(tmp_path / "alerts")).select(
        "line_id", "swift_number"
    )
    assert_same_rows(alerts_df, [(1, "A"), (3, ""), (101, "B"), (102, "")])


def test_burst_session_continues_across_restart_and_exact_six_hour_gap(
    spark, tmp_path, drain, append
):
    output_path = str(tmp_path / "bursts")
    table_path = append(
        [br_line("A"), br_line("A", RiskStrategy='{"final_decision": "REJECT"}')],
        [0, 6],
    )
    await_all(
        alerts.start_inquiry_bursts(
            spark, table_path, output_path, str(tmp_path / "quarantine"), drain
        )
    )
    append([br_line("A")] * 3, [12, 18 + MICROSECOND_IN_HOURS, 19])
    landing.write_heartbeat(spark, table_path, hours_after_start(100))
    await_all(
        alerts.start_inquiry_bursts(
            spark, table_path, output_path, str(tmp_path / "quarantine"), drain
        )
    )
    assert collect_rows(spark.read.parquet(output_path)) == [
        ("A", hours_after_start(0), hours_after_start(12), 3, 1)
    ]


def test_bursts_and_windows_are_independent_of_micro_batch_size(
    spark, tmp_path, drain, append
):
    output_path = str(tmp_path / "bursts")
    quarantine_path = str(tmp_path / "quarantine")
    single_file_schedule = replace(drain, max_files=1)
    # These files have overlapping time ranges, like the files of a single landed delivery.
    for start_hour in range(4):
        table_path = append(
            [br_line("A"), br_line("B")], [start_hour, 200 + start_hour]
        )
    landing.write_heartbeat(spark, table_path, hours_after_start(500))
    windows = live_tables.DecisionWindows(spark, str(tmp_path / "windows"))
    await_all([windows.start(table_path, single_file_schedule.part("windows"))])
    await_all(
        alerts.start_inquiry_bursts(
            spark, table_path, output_path, quarantine_path, single_file_schedule
        )
    )
    assert_same_rows(
        spark.read.parquet(output_path),
        [
            ("A", hours_after_start(0), hours_after_start(3), 4, 0),
            ("B", hours_after_start(200), hours_after_start(203), 4, 0),
        ],
    )
    assert sum(row.lines for row in windows.read().collect()) == 4 * 8
    assert [
        commit_path.name for commit_path in (tmp_path / "quarantine").glob("commit=*")
    ] == ["commit=0"]


def test_join_loses_no_rows_with_small_micro_batches_and_quarantines_late_lines(
    spark, tmp_path, drain, append
):
    output_path = str(tmp_path / "joined")
    quarantine_path = str(tmp_path / "quarantine")
    single_file_schedule = replace(drain, max_files=1)
    for i in range(4):
        calls = [{"swift_number": f"early{i}"}, {"swift_number": f"later{i}"}]
        table_paths = [
            append(calls, [i, 200], table_name) for table_name in ("intents", "checks")
        ]
    await_all(
        joins.start_intent_checks(
            spark, *table_paths, output_path, quarantine_path, single_file_schedule
        )
    )
    append(
        [{"swift_number": "later0"}, {"swift_number": "later1"}],
        [199, 199 + MICROSECOND_IN_HOURS],
        "intents",
    )
    await_all(
        joins.start_intent_checks(
            spark, *table_paths, output_path, quarantine_path, single_file_schedule
        )
    )
    assert (
        spark.read.parquet(output_path).where("special_line_id IS NOT NULL").count()
        == 9
    )
    late_df = read_quarantine(spark, quarantine_path).select("feed", "line", "reason")
    assert collect_rows(late_df) == [
        ("br_intent_flat", '{"swift_number": "later0"}', "late")
    ]


def test_landing_ingests_files_regardless_of_age(spark, tmp_path, drain):
    input_path = tmp_path / "folder"
    table_path = str(tmp_path / "table")
    await_all([start_landing(spark, land_file(input_path, ["new"]), table_path, drain)])
    (input_path / "catch-up.txt").write_text("old\n")
    os.utime(input_path / "catch-up.txt", (0, 86_400))
    await_all([start_landing(spark, str(input_path), table_path, drain)])
    assert_same_rows(
        landing.read_table(spark, table_path).select("line"), [("new",), ("old",)]
    )


def test_running_join_splits_new_hot_key(spark, tmp_path, append):
    output_path = str(tmp_path / "report")
    schedule = Schedule(str(tmp_path / "checkpoint"), every="200 milliseconds")
    table_paths = PerProvider(
        *(append([], [], provider) for provider in PerProvider._fields)
    )

    def read_report_rows():
        return collect_rows(
            spark.read.schema(
                "ja_line_id long, tz_line_id long, br_line_id long"
            ).parquet(output_path)
        )

    with overridden(spark, {ROWS_PER_KEY_SETTING: "10"}):
        queries = joins.start_report(
            spark, table_paths, output_path, str(tmp_path / "quarantine"), schedule
        )
        initial_run_id = queries[0].runId
        try:
            for hour, expected_count in (
                (0, 20),
                (1, 2 * 2 * 40),
                (100, 2 * 2 * 40 + 20),
            ):
                for provider, lines in zip(
                    PerProvider._fields,
                    ([ja_line("A")], [tz_line("A")], [br_line("A")] * 20),
                ):
                    append(lines, [hour] * len(lines), provider)
                wait_until(lambda: len(read_report_rows()) >= expected_count)
            assert queries[0].runId != initial_run_id and not queries[
                0
            ].awaitTermination(0.1)
        finally:
            for query in queries:
                query.stop()
    assert len(read_report_rows()) == len(set(read_report_rows())) == expected_count


def test_late_arriving_older_report_does_not_overwrite_profile(
    spark, tmp_path, drain, append, crash
):
    def make_payload(score, day):
        return {
            "basic_info": {"idcard": "A"},
            "score_s": score,
            "report_info": {"time": f"2024-01-{day} 00:00:00"},
        }

    profiles = live_tables.ApplicantProfiles(spark, str(tmp_path / "profiles"))
    table_path = append([make_payload(1, "05"), make_payload(None, "06")], [0, 1])
    crash(lambda: profiles.start(table_path, drain))
    append([make_payload(3, "04"), make_payload(4, "no such day")], [2, 3])
    await_all([profiles.start(table_path, drain)])
    assert collect_rows(profiles.read().select("line_id", "score_s", "lines")) == [
        (1, None, 4)
    ]


def test_open_windows_are_updated_after_crash_recovery(
    spark, tmp_path, drain, append, crash
):
    windows = live_tables.DecisionWindows(spark, str(tmp_path / "windows"))
    table_path = append([{"rs_Rule_decision": "Reject"}], [5])
    crash(lambda: windows.start(table_path, drain))
    append([{"rs_Rule_decision": "accept"}], [6])
    await_all([windows.start(table_path, drain)])
    assert_same_rows(
        windows.read().select("window_start", "lines", "reject_rate"),
        [
            (hours_after_start(-18), 1, 1.0),
            (hours_after_start(-12), 2, 0.5),
            (hours_after_start(-6), 2, 0.5),
            (hours_after_start(0), 2, 0.5),
            (hours_after_start(6), 1, 0.0),
        ],
    )


def test_late_and_undated_reports_are_routed_to_side_outputs_exactly_once(
    spark, tmp_path, drain, append, crash
):
    def make_payload(score):
        return {"score_s": score, "report_info": {"time": "2024-01-01 00:00:00"}}

    daily_stats = live_tables.DailyScoreStats(spark, str(tmp_path / "days"))
    late_path = str(tmp_path / "late")
    quarantine_path = str(tmp_path / "quarantine")
    table_path = append([make_payload(500), make_payload("9"), "{}"], [0, 1, 2])
    crash(lambda: daily_stats.start(table_path, late_path, quarantine_path, drain))
    append([make_payload(600), make_payload(1)], [48, 48 + MICROSECOND_IN_HOURS])
    await_all([daily_stats.start(table_path, late_path, quarantine_path, drain)])
    assert collect_rows(daily_stats.read()) == [
        (date(2024, 1, 1), 3, 1, 550.0, 500, 600)
    ]
    assert collect_rows(landing.read_table(spark, late_path)) == collect_rows(
        landing.read_table(spark, table_path).where("line_id = 101")
    )
    assert collect_rows(
        spark.read.parquet(quarantine_path).select("line", "reason")
    ) == [("{}", "no_report_time")]
