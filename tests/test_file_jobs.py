"""Tests for the jobs that copy, route and export files. All personal data and malformed lines are synthetic."""

import hashlib
import os

import pytest

from riskfeeds.jobs import export, intake
from riskfeeds.providers import archive
from riskfeeds.providers.feeds import JA_PAYLOADS, PerProvider
from riskfeeds.session import overridden
from riskfeeds.sources import filesystem, landing
from tests.support.compare import assert_same_rows
from tests.support.lines import (
    START,
    br_line,
    read_data_files,
    hours_after_start,
    ja_line,
    land_file,
    landed,
    read_text_lines,
    tz_line,
)

ARCHIVE_LINES = [
    ' padded ,1,"",,5,6,7,8,9,10',
    '"a, \\"b\\"",2,short',
    "c,3,3,4,5,6,7,8,9,10,11",
]
TRUNCATED_LINE = 'Ann,ID111,"2020-01'


def test_export_appends_one_file_with_lines_unchanged(spark, tmp_path):
    source = tmp_path / "report"
    destination = tmp_path / "export"
    for line in ARCHIVE_LINES:
        land_file(source, [line, "", " \t", line])
    source_files = read_data_files(source)

    export.export_report(spark, str(source), str(destination))
    first_export = read_data_files(destination)
    assert len(first_export) == 1
    assert read_text_lines(destination) == sorted(ARCHIVE_LINES * 2)

    export.export_report(spark, str(source), str(destination), files=2)
    assert len(read_data_files(destination)) == 3
    assert first_export.items() <= read_data_files(destination).items()
    assert read_data_files(source) == source_files


def test_export_requires_at_least_one_output_file(spark, tmp_path):
    with pytest.raises(ValueError):
        export.export_report(spark, str(tmp_path), str(tmp_path / "export"), files=0)


def test_daily_cycles_preserve_archived_lines_and_multiline_records(
    spark, tmp_path, any_skew
):
    names = ["one\n\ntwo", "\n", 'a "b",\r\nc, d\n']
    feeds = ([ja_line("A", name) for name in names], [tz_line("A")], [br_line("A")])
    inputs = PerProvider(
        *(land_file(tmp_path / str(i), lines) for i, lines in enumerate(feeds))
    )
    archived_lines = [
        TRUNCATED_LINE,
        *ARCHIVE_LINES,
        "d,4,3,4,5,6,7,8",
        TRUNCATED_LINE,
        *ARCHIVE_LINES * 2,
    ]
    report_dir = land_file(tmp_path / "report", archived_lines)
    for day in (1, 2):
        exported_df = export.run_daily_cycle(
            spark, inputs, report_dir, str(tmp_path / f"export{day}"), files=day
        )
        expected = ["Ann", "Ann", "d", *[" padded ", 'a, "b"', "c"] * 3, *names * day]
        assert_same_rows(exported_df.select("realName"), zip(expected))
        assert read_text_lines(tmp_path / f"export{day}") == read_text_lines(
            tmp_path / "report"
        )


def test_multiline_records_stay_intact_across_file_splits(spark, tmp_path):
    records = [f'"first\nmiddle {i}\nlast",{i},,,,,,,,' for i in range(40)]
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        assert_same_rows(
            archive.read_folder(spark, land_file(tmp_path, records)).select("line"),
            zip(records),
        )


@pytest.mark.parametrize("files", [1, 3])
def test_concatenates_part_files_when_filesystem_supports_it(
    spark, tmp_path, monkeypatch, files
):
    original_locate = filesystem._locate
    # The raw local file system, without the checksum wrapper, also supports concatenation.
    monkeypatch.setattr(
        filesystem,
        "_locate",
        lambda *args: (original_locate(*args)[0].getRaw(), original_locate(*args)[1]),
    )
    assert filesystem.can_concatenate(spark, str(tmp_path))
    export.export_report(
        spark,
        land_file(tmp_path / "report", ARCHIVE_LINES * 20),
        str(tmp_path / "export"),
        files,
    )
    assert len(list((tmp_path / "export").iterdir())) == files
    assert read_text_lines(tmp_path / "export") == sorted(ARCHIVE_LINES * 20)


def test_crlf_and_lf_line_endings_are_equivalent(spark, tmp_path):
    folder = land_file(
        tmp_path, ["a,1,,,,,,,,j\r", "a,1,,,,,,,,j", 'a,1,,,,,,,,"j"\r', "\r"]
    )
    lines_df = archive.read_folder(spark, folder)
    assert_same_rows(
        export.deduplicate_reports(lines_df).select("m12_night_allnum_str", "copies"),
        [("j", 3)],
    )


def test_compaction_deduplicates_and_distinguishes_null_from_empty_string(
    spark, tmp_path
):
    lines_df = landed(spark, ["a,1,", 'a,1,""', '"a",1', "", "a,1,,,,,,,,,11"])
    destination = tmp_path / "compacted"
    reports_df = export.compact_archive(lines_df, str(destination), files=1)
    assert_same_rows(
        reports_df.select(
            "regfirsttime", "copies", "first_landed_at", "last_landed_at"
        ),
        [
            (None, 3, hours_after_start(0), hours_after_start(4)),
            ("", 1, hours_after_start(1), hours_after_start(1)),
        ],
    )
    assert read_text_lines(destination) == ['a,1,"",,,,,,,', "a,1,,,,,,,,"]
    assert len(read_data_files(destination)) == 1


def test_masked_export_contains_no_name_id_number_or_salt(spark, tmp_path):
    source = land_file(tmp_path / "report", ["𠮷e\u0301 b,42", '"",""', ","])
    destination = tmp_path / "masked"
    with pytest.raises(ValueError):
        export.export_masked(spark, source, str(destination), salt="")
    # Dummy salt for testing only.
    export.export_masked(spark, source, str(destination), salt="pepper")
    token = hashlib.sha256(b"pepper42").hexdigest()
    assert read_text_lines(destination) == [
        '"","",,,,,,,,',
        ",,,,,,,,,",
        f"𠮷****,{token},,,,,,,,",
    ]


def test_malformed_quoting_and_newlines_do_not_leak_pii(spark, tmp_path):
    multiline_records = [
        '"Ann\nLee, Jr",ID444,,,,,,,,',
        '"Dee\nLee, Jr, Roe\n\nX",ID555,,,,,,,,',
    ]
    source = land_file(
        tmp_path / "report",
        [TRUNCATED_LINE, "Bob,ID222,,1", 'Cy,ID333,"",2', *multiline_records],
    )
    # Dummy salt for testing only.
    export.export_masked(spark, source, str(tmp_path / "masked"), salt="pepper")
    bob_token, cy_token = (
        hashlib.sha256(salted_id).hexdigest()
        for salted_id in (b"pepperID222", b"pepperID333")
    )
    assert read_text_lines(tmp_path / "masked") == [
        *[",,,,,,,,,"] * 6,
        f"B**,{bob_token},,1,,,,,,",
        f'C*,{cy_token},"",2,,,,,,',
    ]


def test_read_folder_assigns_unique_ids_and_file_modification_times(spark, tmp_path):
    land_file(tmp_path, ["a", "", "a"])
    (path,) = read_data_files(tmp_path)
    os.utime(path, (0, 1_704_067_200))
    rows = landing.read_folder(spark, str(tmp_path)).collect()
    assert [row.line for row in rows] == ["a", "", "a"]
    assert {(row.file_name, row.landed_at) for row in rows} == {(path.name, START)}
    assert len({row.line_id for row in rows}) == 3


def test_every_input_line_is_accepted_or_quarantined(spark, tmp_path):
    valid_lines = [' {"ISPNUM": {}}', ' {"ISPNUM": {}}']
    invalid_lines = ["", "{}", "<html>"]
    accepted_dir = tmp_path / "accepted"
    quarantine_dir = str(tmp_path / "quarantine")
    intake.quarantine_invalid_lines(
        JA_PAYLOADS,
        landed(spark, valid_lines + invalid_lines),
        str(accepted_dir),
        quarantine_dir,
    )
    assert read_text_lines(accepted_dir) == valid_lines
    assert_same_rows(
        intake.read_quarantine(spark, quarantine_dir).select("line"), zip(invalid_lines)
    )


def test_routes_lines_unchanged_by_non_null_keys(spark, tmp_path):
    line_by_shape = {
        "envelope": '{"mobile": 1, "code": "00"}',
        "short_envelope": '{"idCard": null, "data": ""}',
        "payload": '{"RSL": []}',
        "unknown": '{"idcard": "1", "basic_info": {}, "code": 1, "code": null}',
        "malformed": "[]",
    }
    intake.route_by_shape(
        {"ja_payloads": landed(spark, list(line_by_shape.values()))}, str(tmp_path)
    )
    for shape, line in line_by_shape.items():
        assert read_text_lines(tmp_path / "provider=ja" / f"shape={shape}") == [line]


def test_deduplicates_lines_by_exact_text(spark, tmp_path):
    lines_df = landed(
        spark, ['{"a":1}', '{"a": 1}', '{"a":1}', "", ""], hours=[5, 1, 2, 3, 3]
    )
    intake.write_deduplicated_lines(lines_df, str(tmp_path))
    deduped_df = intake.get_first_deliveries(lines_df)
    assert_same_rows(
        deduped_df,
        [
            (2, hours_after_start(2), 2, hours_after_start(5)),
            (1, hours_after_start(1), 1, hours_after_start(1)),
            (3, hours_after_start(3), 2, hours_after_start(3)),
        ],
    )
    assert read_text_lines(tmp_path) == ["", '{"a": 1}', '{"a":1}']
