"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left

import pytest

from riskfeeds.analytics import sketches
from riskfeeds.jobs.derived_tables import append_applicant_sketches
from riskfeeds.plans import quality
from tests.support.compare import collect_rows
from tests.support.lines import landed


@pytest.fixture(params=["sf0.001", "sf0.1"])
def tables(request, samples):
    return f"{samples}/{request.param}"


def test_distinct_count_deduplicates_applicants_across_appended_sketches(
    spark, tmp_path
):
    for id_cards in ("AB", "BC"):
        landing_df = landed(spark, [{"idCard": id_card} for id_card in id_cards])
        sketches_df = append_applicant_sketches(
            {"br_responses": landing_df}, str(tmp_path)
        )
    assert {
        row[2:]
        for row in collect_rows(sketches.estimate_distinct_applicants(sketches_df))
    } == {(4, 3)}


def test_finds_heavy_hitter_when_cardinality_far_exceeds_sketch_capacity(spark):
    applicants_df = spark.range(300_000).selectExpr(
        "if(id % 100 = 0, 'probe', string(id)) AS idCard"
    )
    lines_df = applicants_df.selectExpr("to_json(struct(idCard)) AS line")
    ((field, value, estimate, total),) = collect_rows(
        sketches.find_heavy_hitters(lines_df, landed(spark, []))
    )
    assert (field, value, total) == ("idCard", "probe", 300_000)
    assert abs(estimate - 3000) <= 300
