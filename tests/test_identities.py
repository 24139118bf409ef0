"""Tests for identity resolution of responses. All names, ID numbers and phone numbers are synthetic."""

import json
from collections import defaultdict

import pyarrow.parquet as pq

from riskfeeds.analytics import identities
from riskfeeds.providers.feeds import RESPONSE_FEEDS, PerProvider
from tests.support.lines import landed


def make_person(id_card, name, mobile, **extra_fields):
    return {"idCard": id_card, "realName": name, "mobile": mobile, **extra_fields}


def test_each_matching_rule_resolves_only_expected_records(spark):
    cases = [
        (
            make_person("12345678X", "Ann Lee", "12000000001", swift_number="S1"),
            "12345678X",
            "id",
        ),
        (make_person(" 1234 5678x", None, None), "12345678X", "tidied_id"),
        (
            make_person("１２３４５６７８ｘ", "Other Name", "12000000009"),
            "12345678X",
            "tidied_id",
        ),
        (
            make_person("12435678X", " ann lee ", "+86 120-0000-0001"),
            "12345678X",
            "similar_id",
        ),
        (make_person("1234567X", "Ann Lee", "12000000001"), "12345678X", "similar_id"),
        (make_person("12345679X", "Bo Lee", "12000000001"), "12345679X", "id"),
        (make_person("99999999X", "Ann Lee", "12000000002"), "99999999X", "id"),
        (make_person("55555555X", "Ann Lee", "12000000002"), "55555555X", "id"),
        (
            make_person(None, "Bo Lee", "12000000001", swift_number="S1"),
            "12345678X",
            "swift_number",
        ),
        (make_person("", "BO LEE", "12000000001"), "12345679X", "name_and_mobile"),
        (make_person(None, None, "12000000009"), "12345678X", "mobile"),
        (make_person(None, None, "12000000001"), None, None),
        (make_person(None, "Bo Lee", None), None, None),
    ]
    records_without_id = [
        make_person(None, name, "12000000003") for name in ("Cy", " cy", "Di")
    ]
    nested_id_record = {"data": {"basic_info": {"idcard": "12345678X"}}}
    feeds = (
        [*records_without_id, "cut off {"],
        [nested_id_record],
        [line for line, *_ in cases],
    )
    resolved_df = identities.resolve(
        PerProvider(*(landed(spark, lines) for lines in feeds))
    )
    matches_by_feed = defaultdict(list)
    for row in resolved_df.orderBy("line_id").collect():
        matches_by_feed[row.feed].append((row.person_id, row.matched_by))
    assert matches_by_feed["br_responses"] == [case[1:] for case in cases]
    assert matches_by_feed["tz_responses"] == [("12345678X", "tidied_id")]
    first_person, same_person, other_person = matches_by_feed["ja_responses"]
    assert (
        first_person == same_person != other_person
        and first_person[1] == other_person[1] == "no_id"
    )


def test_recovers_removed_id_numbers(spark, samples):
    feeds = [
        pq.read_table(f"{samples}/sf0.01/{feed.name}.parquet")["line"].to_pylist()
        for feed in RESPONSE_FEEDS
    ]
    ja_lines, removed_ids = feeds[0], {}
    for line_id in range(0, len(ja_lines), 3):
        try:
            response = dict(json.loads(ja_lines[line_id]))
            removed_ids[line_id] = response.pop("idCard").strip().upper()
        except (ValueError, TypeError, KeyError, AttributeError):
            continue
        ja_lines[line_id] = response
    resolved_df = identities.resolve(
        PerProvider(*(landed(spark, lines) for lines in feeds))
    )
    matched_rows = resolved_df.where(
        "feed = 'ja_responses' AND matched_by <> 'no_id'"
    ).collect()
    is_correct = [
        row.person_id == removed_ids[row.line_id]
        for row in matched_rows
        if row.line_id in removed_ids
    ]
    assert len(is_correct) >= 0.9 * len(removed_ids) > 100
    assert sum(is_correct) >= 0.99 * len(is_correct)
