"""Tests for the batch report and its validation rules. All personal data and malformed lines are synthetic."""

import json

import pytest

from riskfeeds.jobs import intake
from riskfeeds.jobs.report import run_report
from riskfeeds.operators import validation
from riskfeeds.providers import br, feeds, ja, tz
from riskfeeds.providers.feeds import PerProvider
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.lines import (
    br_line,
    read_data_files,
    ja_line,
    land_file,
    landed,
    read_text_lines,
    tz_line,
)


def make_tz_credit_line(id_card, *credit_infos):
    return {
        "idCard": id_card,
        "data": {
            "mb_infos": [{"credit_info": credit_info} for credit_info in credit_infos]
        },
    }


def make_loan_slices(*slices):
    return [{"slice_name": name, "loan_offer_sum": total} for name, total in slices]


def make_ja_results(*descriptions):
    return {"RSL": [{"RS": {"desc": description}} for description in descriptions]}


JA_LINES = [
    {
        "realName": "测试甲",
        "idCard": "A",
        "data": make_ja_results(
            '{"TJXX_90d": {"regfirsttime": "2020-01-05"}}', "prose"
        ),
    },
    ja_line("B", " Doe, B ", first=None),
    ja_line("C", "Name C", first="2020-02-02"),
    ja_line("D"),
    ja_line(None),
]
TZ_LINES = [
    make_tz_credit_line(
        "A",
        {
            "eveSums": make_loan_slices(("m1", 8), ("m1", 5), ("m3", None)),
            "platform_Infos": [{"slice_name": "m6", "verif_count": 4}],
            "refInfos": [{"slice_name": "m1", "ave_repay_amount_level": "L3"}],
        },
        {"eveSums": make_loan_slices(("m1", 99))},
    ),
    make_tz_credit_line(
        "B",
        {
            "eveSums": make_loan_slices(("M1", 1), (None, 2)),
            "refInfos": [{"slice_name": "m1"}],
        },
    ),
    make_tz_credit_line("C", {"eveSums": [], "platform_Infos": None}),
    make_tz_credit_line(None, {}),
]
BR_LINES = [
    {
        "idCard": "A",
        "ApplyLoanStr": {
            "m3": {"id": {"nbank": {"tot_mons": 3}}},
            "m6": {
                "cell": {"nbank": {"oth_orgnum": "2"}},
                "id": "off the report's paths",
            },
            "m12": {
                "id": {"nbank": {"nsloan_orgnum": "1"}},
                "cell": {"nbank": {"night_allnum": 0}},
            },
        },
    },
    {
        "idCard": "B",
        "ApplyLoanStr": json.dumps(
            {"m3": {"id": {"nbank": {"tot_mons": "1"}}}, "m6": None}
        ),
    },
    {"idCard": "C"},
    {
        "idCard": "C",
        "ApplyLoanStr": {"m12": {"cell": {"nbank": '{"night_allnum": 6}'}}},
    },
    {"idCard": 7},
]
REPORT_ROWS = [
    ("测试甲", "A", "2020-01-05", "5", "4", "L3", "3", "2", "1", "0"),
    (" Doe, B ", "B", None, "", "", None, "1", "", "", ""),
    ("Name C", "C", "2020-02-02", "", "", "", "", "", "", ""),
    ("Name C", "C", "2020-02-02", "", "", "", "", "", "", "6"),
]
REPORT_CSV = [
    "测试甲,A,2020-01-05,5,4,L3,3,2,1,0",
    '"Doe, B",B,,"","",,1,"","",""',
    'Name C,C,2020-02-02,"","","","","","",""',
    'Name C,C,2020-02-02,"","","","","","",6',
]
REJECTION_CASES = {
    feeds.JA_RESPONSES: [
        ({"data": make_ja_results()}, "no_result"),
        ({"data": ""}, "no_result"),
        ({"data": make_ja_results("prose", '{"TJXX_90d": {}}')}, "bad_stats"),
        ({"data": make_ja_results('{"TJXX_90d": null}')}, "no_period"),
        ({"data": make_ja_results('{"TJXX_90d": "{}"}')}, "no_period"),
        ({"code": "99", "data": make_ja_results('{"TJXX_90d": {}}')}, None),
    ],
    feeds.TZ_RESPONSES: [
        (make_tz_credit_line("X"), "no_credit_info"),
        (make_tz_credit_line("X", None, {}), "no_credit_info"),
        (
            make_tz_credit_line(
                "X", {"eveSums": make_loan_slices(("m1", None), ("m1", 5))}
            ),
            "bad_slice",
        ),
        (
            make_tz_credit_line("X", {"eveSums": make_loan_slices(("m1", "5"))}),
            "bad_slice",
        ),
        (
            make_tz_credit_line("X", {"platform_Infos": [{"slice_name": "m6"}]}),
            "bad_slice",
        ),
        (
            make_tz_credit_line(
                "X", {"eveSums": make_loan_slices(("m3", "5"))}, "junk"
            ),
            None,
        ),
    ],
    feeds.BR_RESPONSES: [
        ({"ApplyLoanStr": "junk"}, "no_id"),
        ({"idCard": "X", "ApplyLoanStr": {"m3": "junk"}}, "bad_level"),
        ({"idCard": "X", "ApplyLoanStr": {"m12": {"cell": {"nbank": 0}}}}, "bad_level"),
        ({"idCard": "X", "ApplyLoanStr": []}, "bad_level"),
        ({"idCard": "", "RiskStrategy": "junk"}, None),
    ],
    feeds.JA_PAYLOADS: [
        ({"ISPNUM": None}, "no_carrier"),
        ({"ISPNUM": {}, "RSL": 7}, None),
    ],
    feeds.TZ_PAYLOADS: [
        ({"basic_info": None, "score_s": "5"}, "no_basic_info"),
        ({"basic_info": {}, "score_s": "5"}, "bad_score"),
        ({"basic_info": {}, "score_l": 2**31}, "bad_score"),
        ({"basic_info": {}, "score_s": None, "score_l": -1}, None),
    ],
    feeds.BR_INTENT: [({}, None)],
    feeds.BR_SPECIAL_LIST: [({}, None)],
}


def land_provider_files(tmp_path, *lines_per_provider):
    return PerProvider(
        *(
            land_file(tmp_path / provider, lines)
            for provider, lines in zip(PerProvider._fields, lines_per_provider)
        )
    )


def test_report_returns_raw_values_and_appends_trimmed_csv(spark, tmp_path):
    input_paths = land_provider_files(tmp_path, JA_LINES, TZ_LINES, BR_LINES)
    output_path = tmp_path / "report"
    assert_same_rows(run_report(spark, input_paths, str(output_path)), REPORT_ROWS)
    assert read_text_lines(output_path) == sorted(REPORT_CSV)

    first_run_files = read_data_files(output_path)
    run_report(spark, input_paths, str(output_path))
    assert read_text_lines(output_path) == sorted(REPORT_CSV * 2)
    assert first_run_files.items() <= read_data_files(output_path).items()


def test_join_fans_out_on_duplicates_and_matches_keys_exactly(
    spark, tmp_path, any_skew
):
    input_paths = land_provider_files(
        tmp_path,
        [ja_line(key) for key in ("1X", "1X", "", "7")],
        [tz_line(key) for key in ("1X", "1X", "1X", "1x", "", "7")],
        [br_line(key) for key in (*["1X"] * 20, " 1X", "", 7)],
    )
    report_df = run_report(spark, input_paths, str(tmp_path / "report"))
    assert_same_rows(
        report_df.groupBy("idCard").count(), [("1X", 120), ("", 1), ("7", 1)]
    )


def test_strict_mode_fails_without_writing_output_or_leaking_pii(spark, tmp_path):
    unmatched_line = {"idCard": "SECRET-ID", "realName": "SECRET-NAME", "data": None}
    input_paths = land_provider_files(
        tmp_path, JA_LINES, [*TZ_LINES, unmatched_line], BR_LINES
    )
    with pytest.raises(validation.InvalidLineError) as exc_info:
        run_report(spark, input_paths, str(tmp_path / "report"))
    assert (exc_info.value.feed, exc_info.value.reason) == (
        "tz_responses",
        "no_credit_info",
    )
    assert (tmp_path / "tz" / exc_info.value.file_name).exists()
    assert "SECRET" not in f"{exc_info.value} {exc_info.value.__context__}"
    assert not read_data_files(tmp_path / "report")


def test_lenient_mode_quarantines_invalid_lines_unchanged(spark, tmp_path):
    input_paths = land_provider_files(
        tmp_path, [*JA_LINES, ""], TZ_LINES, [*BR_LINES, ' {"idCard": null} ']
    )
    quarantine_path = str(tmp_path / "quarantine")
    assert_same_rows(
        run_report(spark, input_paths, str(tmp_path / "report"), quarantine_path),
        REPORT_ROWS,
    )
    assert_same_rows(
        intake.read_quarantine(spark, quarantine_path).select("feed", "line", "reason"),
        [
            ("ja_responses", "", "malformed"),
            ("br_responses", ' {"idCard": null} ', "no_id"),
        ],
    )


@pytest.mark.parametrize("feed", REJECTION_CASES, ids=lambda feed: feed.name)
def test_validation_reports_first_matching_rejection_reason(spark, feed):
    lines, expected_reasons = zip(
        *REJECTION_CASES[feed], ("", "malformed"), ('{"idCard": "X"', "malformed")
    )
    checked_df = feed.check(landed(spark, lines)).orderBy("line_id")
    assert tuple(row.reason for row in checked_df.collect()) == expected_reasons


@pytest.mark.parametrize(
    "action",
    [
        lambda df: df.count(),
        lambda df: df.join(df.select("idCard"), "idCard").collect(),
    ],
)
def test_strict_validation_is_not_optimized_away(spark, action):
    checked_df = feeds.BR_RESPONSES.check(landed(spark, [br_line("A"), br_line(None)]))
    with pytest.raises(validation.InvalidLineError), validation.raising_invalid_line():
        action(validation.require_valid(checked_df, "br_responses"))


def test_cleaners_unwrap_envelope_only_when_enabled(spark):
    landing_df = landed(
        spark,
        [
            {
                "data": {
                    "ISPNUM": {"city": "C"},
                    "basic_info": {"name": "N"},
                    "score_s": 580,
                }
            }
        ],
    )
    assert collect_rows(
        ja.check_carrier(landing_df, enveloped=True).select("city", "reason")
    ) == [("C", None)]
    assert collect_rows(
        tz.check_profile(landing_df, enveloped=True).select("score_s", "name")
    ) == [(580, "N")]
    assert ja.check_carrier(landing_df).first().reason == "no_carrier"


def test_decode_parses_full_records_into_nested_columns(spark):
    assert ja.decode(landed(spark, JA_LINES[:1])).first().data.RSL[1].RS.desc == "prose"
    assert (
        tz.decode(landed(spark, TZ_LINES[:1]))
        .first()
        .data.mb_infos[1]
        .credit_info.eveSums[0]
        .loan_offer_sum
        == 99
    )
    assert br.decode(landed(spark, BR_LINES[1:2])).first().ApplyLoanStr.m3.id == {
        "nbank": {"tot_mons": "1"}
    }
