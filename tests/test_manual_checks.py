"""Tests for matching manually entered checks to applicants. All names, ID numbers and phone numbers are synthetic."""

from itertools import product

from riskfeeds.analytics import manual_checks
from riskfeeds.operators.similarity import match_within_one_edit
from riskfeeds.providers.feeds import PerProvider
from tests.support.compare import assert_same_rows
from tests.support.lines import landed, table


def make_person(id_card, name, mobile):
    return {"idCard": id_card, "realName": name, "mobile": mobile}


def generate_typos(text, alphabet):
    for prefix, suffix in ((text[:i], text[i:]) for i in range(len(text) + 1)):
        yield from (prefix + suffix[1:], prefix + suffix[1:2] + suffix[:1] + suffix[2:])
        yield from (
            prefix + char + rest for char in alphabet for rest in (suffix, suffix[1:])
        )


def test_single_edit_matching_agrees_with_brute_force(spark):
    alphabet = "a7𠮷"
    texts = {
        "".join(chars)
        for length in range(6)
        for chars in product(alphabet, repeat=length)
    }
    short_texts = {text for text in texts if len(text) <= 4}
    fuzzy_matches = [
        (text, other, 1)
        for text in short_texts
        for other in short_texts.intersection(generate_typos(text, alphabet)) - {text}
    ]
    input_df = table(spark, [(text,) for text in (*texts, "a", None)], "typed string")
    matches_df = match_within_one_edit(input_df, input_df.toDF("known"), longest=4)
    assert_same_rows(matches_df, [*fuzzy_matches, *((text, text, 0) for text in texts)])


def test_match_requires_exact_id_or_two_matching_fields(spark):
    ann_id = "12345678X"
    amy_id = "12345679X"
    bo_id = "55512340X"
    oversized_id = "9" * 100_000
    shared_phone = "12099999999"
    applicants = [
        make_person(ann_id, "Ann Lee", "12000000123"),
        make_person(ann_id, "Ann Wu", "12000000456"),
        make_person(amy_id, "Amy Lee", "12000000123"),
        make_person(bo_id, "Bo Tan", shared_phone),
        make_person(oversized_id, "x" * 100_000, None),
        make_person(None, "No Number", "12000000789"),
        *(make_person(f"7770{i:03}0", "Cy Lim", shared_phone) for i in range(300)),
    ]
    cases = [
        (make_person(" 1234-5678x", "ann lee", "120 0000 0123"), ann_id, 7, "matched"),
        (make_person(ann_id, None, None), ann_id, 3, "matched"),
        (make_person("12435678X", "Ann W", None), ann_id, 4, "matched"),
        (make_person("1234678X", None, "1200000456"), ann_id, 3, "matched"),
        (make_person(amy_id, "Ann Lee", "12000000123"), ann_id, 6, "matched"),
        (make_person("1234567X", "A", "12000000123"), None, 4, "ambiguous"),
        (make_person("55512341X", "Di Ho", "13111111111"), None, None, "unknown"),
        (make_person("88888888X", "Ann Lee", "12000000123"), None, None, "unknown"),
        (make_person(None, "bo t", shared_phone), bo_id, 4, "matched"),
        (make_person("", "Amy Lee", "12000000132"), amy_id, 3, "matched"),
        (make_person(None, "Cy Lim", shared_phone), None, 4, "ambiguous"),
        (make_person(None, "Ann Lee", None), None, None, "unknown"),
        (make_person(None, None, "12000000456"), None, None, "unknown"),
        (make_person(None, "No Number", "12000000789"), None, None, "unknown"),
        (make_person(oversized_id, "x" * 100_000, None), oversized_id, 5, "matched"),
        ({}, None, None, "unknown"),
    ] * 2
    responses = PerProvider(
        *(landed(spark, applicants[start::3]) for start in range(3))
    )
    matches_df = manual_checks.match(
        landed(spark, [*(line for line, *_ in cases), "cut off {"]), responses
    )
    expected = [(line_id, *case[1:]) for line_id, case in enumerate(cases)]
    assert_same_rows(
        matches_df.select("line_id", "person_id", "points", "outcome"), expected
    )
