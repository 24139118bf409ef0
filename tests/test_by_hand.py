"""Tests for decoders and analytics against hand-computed results on small inputs. All identities are synthetic."""

from datetime import date
from math import log, sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from riskfeeds.plans.catalog import PLANS
from riskfeeds.sources.landing import LANDING_SCHEMA
from tests.support.compare import TABLE_NAMES, assert_same_rows, collect_rows
from tests.support.lines import (
    br_line,
    hours_after_start,
    ja_line,
    serialize_line,
    tz_line,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a plan runner that takes each feed as a list of lines or ``(line, hour)`` pairs. The default hour is 0."""

    def run_plan(plan_name, **feeds):
        for name in TABLE_NAMES:
            timed_lines = (
                line if isinstance(line, tuple) else (line, 0)
                for line in feeds.get(name, [])
            )
            rows = [
                dict(
                    zip(
                        LANDING_SCHEMA.names,
                        (
                            line_id,
                            f"{hour}.json",
                            hours_after_start(hour),
                            serialize_line(line),
                        ),
                    )
                )
                for line_id, (line, hour) in enumerate(timed_lines)
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, to_arrow_schema(LANDING_SCHEMA)),
                tmp_path / f"{name}.parquet",
            )
        return collect_rows(PLANS[plan_name](spark, str(tmp_path)))

    return run_plan


def make_br_call(swift_number, decision=None, rules=None, **strategy):
    rule_hits = {"hit_rules": {"ruleapplyloan": rules}}
    return {
        "swift_number": swift_number,
        "RiskStrategy": {"final_decision": decision, **strategy},
        "Rule": rule_hits,
    }


def make_tz_line_with_slices(id_card, *slices, **payload):
    return {
        "idCard": id_card,
        "data": {"mb_infos": [{"credit_info": {"eveSums": list(slices)}}], **payload},
    }


def test_decision_rates_deduplicate_calls_and_distinguish_null_from_empty(run):
    lines = [
        make_br_call("1", "Accept", scene=""),
        make_br_call("1", "REJECT", scene=""),
        make_br_call("2", "review", scene=""),
    ]
    rows = run(
        "decision_rates",
        br_responses=[*lines, make_br_call("3", "?"), make_br_call("", "Reject")],
    )
    assert len(rows) == 4 * 2 + 4
    assert_same_rows(
        [row for row in rows if row[0] in (5, 7)],
        [
            (5, None, "", None, 2, 0, 1, 1, 0.5),
            (5, None, None, None, 1, 0, 0, 0, None),
            (7, None, None, None, 3, 0, 1, 1, 0.5),
        ],
    )


def test_rule_hit_summary_ignores_non_object_hits_and_non_numeric_weights(run):
    lines = [
        make_br_call(
            "1",
            "reject",
            {"A": {"weight": "10"}, "B": {"weight": "N/A"}},
            strategy_id="S",
        ),
        make_br_call(
            "2", "accept", {"A": {"weight": 20}, "B": "no object"}, strategy_id="S"
        ),
        make_br_call("3", "reject", strategy_id="S"),
        make_br_call("4", "reject", {"A": {}}),
    ]
    assert_same_rows(
        run("rule_hit_summary", br_responses=lines),
        [
            ("S", "A", 2, 1, 1, 2 / 3, 15.0),
            ("S", "B", 1, 0, 1, 1 / 3, None),
            (None, "A", 1, 1, 1, 1.0, None),
        ],
    )


def test_score_drift_smooths_empty_bands_and_splits_months_at_midnight(run):
    scores = [(549, 0), (500, 31 * 24 - 0.001), (550, 31 * 24), ("600", 31 * 24)]
    rows = run(
        "score_drift",
        tz_responses=[(tz_line("A", score_s=score), hour) for score, hour in scores],
    )
    psi = (1 / 4 - 5 / 6) * log((1 / 4) / (5 / 6)) + (3 / 4 - 1 / 6) * log(
        (3 / 4) / (1 / 6)
    )
    assert_same_rows(
        rows,
        [("score_s", "2024-01", 2, 524.5, 0.0), ("score_s", "2024-02", 1, 550.0, psi)],
    )


def test_tied_scores_share_a_decile(run):
    applicants = [
        ("A", 900, 0),
        ("A", 400, 2),
        ("B", 400, 0),
        ("C", 500, 1),
        ("D", 600, 0),
        ("E", 100, "1"),
    ]
    lines = [
        make_tz_line_with_slices(
            id_card, {"slice_name": "m12", "overdue_sum": n}, score_s=score
        )
        for id_card, score, n in applicants
    ]
    assert_same_rows(
        run("score_band_overdue", tz_responses=lines),
        [
            (1, 400, 400, 2, 1, 0.5, 0.5, 0.5),
            (6, 500, 500, 1, 1, 1.0, 1.0, 0.5),
            (8, 600, 600, 1, 0, 0.0, 1.0, 1.0),
        ],
    )


def test_provider_agreement_averages_tied_ranks_and_has_null_correlation_for_constants(
    run,
):
    ja_lines = [
        ja_line(id_card, stats={"TJXX_90d": {"apptimes": n}})
        for id_card, n in zip("ABCD", ("1", "1", "5", "N/A"))
    ]
    tz_lines = [
        make_tz_line_with_slices(id_card, {"slice_name": "m3", "apply_request_sum": n})
        for id_card, n in zip("ABC", (1, 2, 3))
    ]
    br_lines = [
        {"idCard": id_card, "ApplyLoanStr": {"m3": {"id": {"nbank": {"allnum": 2}}}}}
        for id_card in "ABD"
    ]
    assert_same_rows(
        run(
            "provider_agreement",
            ja_responses=ja_lines,
            tz_responses=tz_lines,
            br_responses=br_lines,
        ),
        [
            ("ja", "tz", 3, 1, 1.0, sqrt(3) / 2),
            ("ja", "br", 2, 0, 1.0, None),
            ("tz", "br", 2, 1, 0.5, None),
        ],
    )


def test_information_value_excludes_undecided_applicants(run):
    applicants = [
        ("A", 1, "Accept"),
        ("B", 1, "review"),
        ("C", 2, "REJECT"),
        ("D", 3, "pending"),
    ]
    rows = run(
        "feature_information_value",
        tz_responses=[tz_line(id_card, loans) for id_card, loans, _ in applicants],
        br_responses=[
            br_line(id_card, RiskStrategy={"final_decision": decision})
            for id_card, _, decision in applicants
        ],
    )
    expected_iv = (5 / 6 - 1 / 4) * log(10 / 3) + (1 / 6 - 3 / 4) * log(2 / 9)
    assert_same_rows(
        [row[1:] for row in rows if row[0] in ("loan_offer_sum", "verif_count")],
        [
            ("1", 2, 0, log(10 / 3), expected_iv),
            ("2", 0, 1, log(2 / 9), expected_iv),
            ("", 2, 1, 0.0, 0.0),
        ],
    )


def test_feed_health_includes_days_without_data(run):
    lines = [
        ('{"code":"00"}', 0),
        ('{"code":0}', 0),
        ("é", 23.99),
        ("", 48),
        ('{"code":null}', 48),
    ]
    assert_same_rows(
        [row[1:] for row in run("feed_health_daily", ja_responses=lines)],
        [
            (date(2024, 1, 1), 2, 3, 25, 1, 1),
            (date(2024, 1, 2), 0, 0, 0, 0, 0),
            (date(2024, 1, 3), 1, 2, 13, 1, 0),
        ],
    )


def test_latest_report_breaks_ties_by_line_id_and_does_not_forward_fill(run):
    ja_lines = [
        ja_line("A", "Old"),
        ja_line("A", None, ""),
        ({"idCard": "A"}, 5),
        ja_line(""),
    ]
    assert_same_rows(
        run(
            "customer_report_latest",
            ja_responses=ja_lines,
            br_responses=[(br_line("B", 7), 2), (br_line("B", 8), 1)],
        ),
        [
            (None, "A", "", *[None] * 7, 1, None, None),
            (None, "B", *[None] * 4, "7", "", "", "", None, None, 0),
        ],
    )


def test_score_migration_orders_by_report_time_and_requires_two_reports(run):
    reports = [
        ("A", 560, 9),
        ("A", 549, 1),
        ("B", 500, 1),
        ("B", 510, 2),
        ("C", 500, 1),
        ("C", 700, 1),
    ]
    lines = [
        tz_line(
            id_card, score_s=score, report_info={"time": f"2024-01-0{day} 00:00:00"}
        )
        for id_card, score, day in reports
    ]
    assert_same_rows(
        run("score_migration", tz_responses=lines),
        [(500, 550, 1, 11.0, 0.5), (500, 500, 1, 10.0, 0.5)],
    )


def test_call_completeness_groups_by_first_arrival_date_and_measures_lag_to_last_feed(
    run,
):
    rows = run(
        "br_call_completeness",
        br_responses=[
            (make_br_call("1"), 23),
            (make_br_call("2"), 24),
            make_br_call(""),
        ],
        br_intent_flat=[(make_br_call("1"), 25), (make_br_call("1"), 90)],
        br_special_flat=[(make_br_call("1"), 24)],
    )
    expected = [
        (date(2024, 1, 1), 1, 1, 1, 1, 1, 120.0, 120.0),
        (date(2024, 1, 2), 1, 1, 0, 0, 0, None, None),
    ]
    assert_same_rows(rows, expected)


def test_retry_list_includes_only_providers_without_valid_response(run):
    tz_lines = [
        (make_tz_line_with_slices("A", {"slice_name": "m1"}), 3),
        ({"idCard": "A"}, 1),
    ]
    assert_same_rows(
        run(
            "provider_retry_list",
            ja_responses=[(ja_line("A"), 2), ({"idCard": "A"}, 4)],
            tz_responses=tz_lines,
        ),
        [
            ("A", "tz_responses", "bad_slice", 2, hours_after_start(1)),
            ("A", "br_responses", "no_answer", 0, hours_after_start(1)),
        ],
    )


def test_decode_ja_handles_all_record_shapes(run):
    results = [{"RS": {"code": 1, "desc": "prose"}, "IFT": "x"}, {}]
    payload = {"ISPNUM": {"city": ""}, "RSL": results, "ECL": [{"code": "e"}]}
    responses = [{"idCard": "A", "data": payload}, {"code": "99", "data": ""}, "[]"]
    assert_same_rows(
        run(
            "decode_ja",
            ja_responses=responses,
            ja_payloads=[{"idCard": "A", **payload}],
        ),
        [
            ("ja_responses", 0, None, None, None, "A", None, None, "", None, 2, 1),
            ("ja_responses", 1, None, None, "99", None, None, None, None, None, 0, 0),
            ("ja_payloads", 0, None, None, None, None, None, None, "", None, 2, 1),
        ],
    )
    assert_same_rows(
        run("decode_ja_entries", ja_responses=responses),
        [
            (0, "A", "RSL", 0, "1", "prose", "x"),
            (0, "A", "RSL", 1, None, None, None),
            (0, "A", "ECL", 0, "e", None, None),
        ],
    )


def test_decode_tz_phones_populates_only_fields_of_source_list(run):
    phone = {"phone_number": "", "describle": "d", "recent_time": "t"}
    rows = run(
        "decode_tz_phones",
        tz_responses=[
            {"data": {"mb_infos": [phone], "relationPhone_infos": [{}, phone]}}
        ],
    )
    assert_same_rows(
        [row[2:] for row in rows],
        [
            ("mb_infos", 0, "", "d", None, None, None),
            ("relationPhone_infos", 0, None, None, None, None, None),
            ("relationPhone_infos", 1, "", None, None, None, "t"),
        ],
    )


def test_nested_and_flat_application_metrics_unpivot_to_same_rows(run):
    nested = {
        "m1": {"id": '{"bank": {"max_num": 3, "gap": null}}', "cell": "junk"},
        "m2": {"id": {"bank": {"n": 1}}},
    }
    flat = {
        "als_m1_id_bank_max_num": 3,
        "als_m1_id_bank_gap": None,
        "als_m1__bank_n": 1,
        "ALS_m1_id_bank_n": 1,
    }
    expected = [
        (0, None, "m1", "id", "bank", "max_num", "3"),
        (0, None, "m1", "id", "bank", "gap", None),
    ]
    assert_same_rows(
        run("decode_br_applications", br_responses=[{"ApplyLoanStr": nested}]), expected
    )
    assert_same_rows(run("unpivot_br_intent", br_intent_flat=[flat]), expected)
