"""Tests for count parsing, timestamp handling and the CSV dialect."""

import random
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from riskfeeds.functions import times, values
from riskfeeds.functions.csv_text import parse_csv_line, to_csv_line
from riskfeeds.schemas import struct_type
from riskfeeds.session import overridden
from riskfeeds.sources.csv_files import append_csv, read_csv
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.lines import land_file, table

THREE_STRING_SCHEMA = struct_type("a", "b", "c")


def apply_to_texts(spark, column_fn, texts):
    return [
        row[0]
        for row in table(spark, zip(texts), "text string")
        .select(column_fn("text"))
        .collect()
    ]


def test_as_count_accepts_only_one_to_nine_ascii_digits(spark):
    invalid_counts = [None, "", "N/A", "-1", " 1", "1\n", "1.0", "１", "1234567890"]
    assert (
        apply_to_texts(spark, values.as_count, ["007", "999999999", *invalid_counts])
        == [7, 999999999] + [None] * 9
    )


def test_case_conversion_affects_only_ascii_letters(spark):
    assert apply_to_texts(spark, values.ascii_upper, ["xéß"]) == ["Xéß"]
    assert apply_to_texts(spark, values.ascii_lower, ["XÉ"]) == ["xÉ"]


def test_exact_time_requires_valid_timestamp_in_exact_format(spark):
    invalid_timestamps = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "0000-01-01 00:00:00",
    ]
    invalid_timestamps += [
        "2024/01/01 00:00:00",
        "2024-1-1 0:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00\n",
        None,
    ]
    actual = apply_to_texts(
        spark, times.exact_time, ["2024-02-29 23:59:59", *invalid_timestamps]
    )
    assert actual == [datetime(2024, 2, 29, 23, 59, 59)] + [None] * 9


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Shanghai"])
def test_instant_conversion_round_trips_in_any_session_time_zone(spark, zone):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 9, 30, 0, 7),
    ]
    with overridden(spark, {"spark.sql.session.timeZone": zone}):
        df = table(spark, zip(timestamps), "at timestamp_ntz").withColumn(
            "instant", times.to_instant("at")
        )
        actual = collect_rows(
            df.select(times.from_instant("instant"), F.unix_micros("instant"))
        )
    assert [ts for ts, _ in actual] == timestamps
    assert actual[0][1] == -999_999


def test_csv_round_trip_preserves_values_and_distinguishes_null_from_empty(
    spark, tmp_path
):
    rng = random.Random(1)
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(4)
            for chars in product('a"\\, \n\r#𠮷', repeat=length)
        ),
    ]
    rows = [(text, rng.choice(texts), rng.choice(texts[1:])) for text in texts] + [
        (None,) * 3,
        ("",) * 3,
    ]
    rows += [(" ", None, None)]
    source_df = table(spark, rows, THREE_STRING_SCHEMA)
    assert_same_rows(
        source_df.select(
            parse_csv_line(to_csv_line("abc"), THREE_STRING_SCHEMA).alias("row")
        ).select("row.*"),
        rows,
    )
    append_csv(source_df, str(tmp_path))
    assert_same_rows(
        read_csv(spark, str(tmp_path), THREE_STRING_SCHEMA, multi_line=True), rows
    )


@pytest.mark.parametrize("multi_line", [False, True])
def test_read_csv_maps_columns_by_position_regardless_of_field_count(
    spark, tmp_path, multi_line
):
    input_path = land_file(tmp_path, ['1,"",', "", "  ", "1", "1,2,3,4"])
    expected = [("1", "", None), ("1", None, None), ("1", "2", "3")]
    assert_same_rows(
        read_csv(spark, input_path, THREE_STRING_SCHEMA, multi_line), expected
    )
    assert read_csv(spark, input_path, multi_line=multi_line).columns == [
        "_c0",
        "_c1",
        "_c2",
    ]
