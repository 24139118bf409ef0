"""Tests that jobs copying whole feeds preserve every line with low disk usage. All test data is synthetic."""

import gzip
from pathlib import Path

import pytest

from riskfeeds.cli import main
from riskfeeds.plans import files, reports
from riskfeeds.sources import landing
from riskfeeds.sources.scratch import new_scratch_path
from tests.support.compare import assert_same_rows
from tests.support.lines import (
    br_line,
    read_data_files,
    ja_line,
    land_file,
    landed,
    serialize_line,
    tz_line,
)

APPLICANT_COUNT = 100
METRICS = {f"als_m{months}_id_nbank_allnum": str(months % 7) for months in range(150)}
RECORD_BUILDERS = {
    "ja_responses": ja_line,
    "tz_responses": tz_line,
    "br_responses": br_line,
    "ja_payloads": lambda key: {"ISPNUM": {"city": key}},
    "tz_payloads": lambda key: {"basic_info": {"idcard": key}},
    "br_intent_flat": lambda key: {"swift_number": key},
    "br_special_flat": lambda key: {"swift_number": key},
}
VALID_LINES = {
    feed: [
        serialize_line(build_record(str(i)) | METRICS) for i in range(APPLICANT_COUNT)
    ]
    for feed, build_record in RECORD_BUILDERS.items()
}
MALFORMED_LINE = " <html>"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write a landing table for each feed with one valid line per applicant, followed by one malformed line."""
    folder = tmp_path_factory.mktemp("tables")
    for feed, lines in VALID_LINES.items():
        landing.write_table(
            landed(spark, [*lines, MALFORMED_LINE]).coalesce(1),
            f"{folder}/{feed}.parquet",
        )
    return str(folder)


@pytest.fixture
def session(spark):
    """Return a Spark session with a scratch folder isolated from other tests."""
    return spark.newSession()


def get_scratch_folder(session):
    return Path(new_scratch_path(session, "unused").removeprefix("file://")).parent


def count_stored_bytes(folder):
    return sum(map(len, read_data_files(folder).values()))


def count_text_bytes(*feeds):
    return sum(len(line) for feed in feeds for line in VALID_LINES[feed])


def read_gzip_files(folder):
    return [
        gzip.decompress(content).decode().split("\n")[:-1]
        for content in read_data_files(folder).values()
    ]


def read_gzip_lines(folder):
    return sorted(line for lines in read_gzip_files(folder) for line in lines)


def test_compressed_write_round_trips_and_limits_records_per_file(spark, tmp_path):
    lines = ["", " padded ", "ends in\r", "测试\r甲", *map(str, range(45_000))]
    landing.write_folder(
        landed(spark, lines).coalesce(1), str(tmp_path), compressed=True
    )
    assert sorted(map(len, read_gzip_files(tmp_path))) == [5_004, 20_000, 20_000]
    assert_same_rows(
        landing.read_folder(spark, str(tmp_path)).select("line"), zip(lines)
    )


def test_fail_fast_report_and_repair_use_less_disk_than_raw_text(session, tables):
    attempts_df = reports.customer_report_fail_fast(session, tables)
    assert_same_rows(
        attempts_df, [("raw", True, 0), ("repaired", False, APPLICANT_COUNT)]
    )
    assert (
        count_stored_bytes(get_scratch_folder(session))
        < count_text_bytes("ja_responses", "tz_responses", "br_responses") / 4
    )


def test_routing_preserves_lines_and_uses_less_disk_than_raw_text(session, tables):
    feeds = [feed for feed in VALID_LINES if feed != "br_special_flat"]
    assert files.route_record_shapes(session, tables).count() == len(feeds) * (
        APPLICANT_COUNT + 1
    )
    assert (
        count_stored_bytes(get_scratch_folder(session)) < count_text_bytes(*feeds) / 4
    )
    (output_dir,) = get_scratch_folder(session).glob("shapes-*")
    assert read_gzip_lines(output_dir) == sorted(
        line for feed in feeds for line in [*VALID_LINES[feed], MALFORMED_LINE]
    )
    assert read_gzip_lines(output_dir / "provider=br" / "shape=flat") == sorted(
        VALID_LINES["br_intent_flat"]
    )


def test_route_command_supports_gzip(spark, tmp_path):
    source = land_file(tmp_path / "br", VALID_LINES["br_responses"])
    assert (
        main(
            [
                "route",
                source,
                str(tmp_path / "shapes"),
                "--feed",
                "br_responses",
                "--gzip",
            ]
        )
        == 0
    )
    assert read_gzip_lines(
        tmp_path / "shapes" / "provider=br" / "shape=nested"
    ) == sorted(VALID_LINES["br_responses"])


def test_validation_preserves_lines_and_uses_less_disk_than_raw_text(session, tables):
    quarantined_df = files.quarantine_bad_lines(session, tables)
    assert_same_rows(
        quarantined_df,
        [(feed, APPLICANT_COUNT, "malformed", MALFORMED_LINE) for feed in VALID_LINES],
    )
    assert (
        count_stored_bytes(get_scratch_folder(session))
        < count_text_bytes(*VALID_LINES) / 4
    )
    assert not list(get_scratch_folder(session).glob("table-*"))
    (work_dir,) = get_scratch_folder(session).glob("validation-*")
    for feed, lines in VALID_LINES.items():
        assert read_gzip_lines(work_dir / "accepted" / feed) == sorted(lines)


@pytest.mark.parametrize("plan", [files.require_valid, files.dedupe_redelivered_lines])
def test_strict_validation_and_deduplication_use_less_disk_than_raw_text(
    session, tables, plan
):
    plan(session, tables)
    assert (
        count_stored_bytes(get_scratch_folder(session))
        < count_text_bytes("ja_responses", "tz_responses", "br_responses") / 4
    )


def test_validate_and_dedupe_commands_support_gzip(spark, tmp_path):
    lines = VALID_LINES["br_responses"]
    valid_dir = tmp_path / "valid"
    deduped_dir = tmp_path / "once"
    source = land_file(tmp_path / "br", [*lines, MALFORMED_LINE, *lines])
    options = [
        "--feed",
        "br_responses",
        "--quarantine",
        str(tmp_path / "quarantine"),
        "--gzip",
    ]
    assert main(["validate", source, str(valid_dir), *options]) == 0
    assert main(["dedupe", str(valid_dir), str(deduped_dir), "--gzip"]) == 0
    assert read_gzip_lines(valid_dir) == sorted(lines * 2)
    assert read_gzip_lines(deduped_dir) == sorted(lines)
