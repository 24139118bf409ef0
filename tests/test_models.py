"""Tests that evaluate the models against exact NumPy solutions or by accuracy on held-out applicants."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfeeds.models import credit, profiles
from riskfeeds.plans import inputs
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.lines import br_line, ja_line, landed, table, tz_line

HELD_OUT_LINE_PATTERN = r'"idCard":\s*"?[0-9]*[012]"?\s*[,}]'


def log_count(text):
    return np.log1p(int(text)) if text and text.isdigit() and len(text) <= 9 else None


def area_under_curve(labels, scores):
    positive = scores[labels][:, None]
    negative = scores[~labels]
    return ((positive > negative) + 0.5 * (positive == negative)).mean()


def alter_held_out_lines(lines_df, pattern, replacement):
    altered_line = F.when(
        F.col("line").rlike(HELD_OUT_LINE_PATTERN),
        F.regexp_replace("line", pattern, replacement),
    )
    return lines_df.withColumn("line", altered_line.otherwise(F.col("line")))


def test_scorecard_returns_null_probability_without_both_classes(spark, tmp_path):
    credit_info = {"eveSums": [{"slice_name": "m12", "overdue_sum": 0}]}
    tz_df = landed(
        spark, [tz_line("19", mb_infos=[{"credit_info": credit_info}]), tz_line("10")]
    )
    scored_df = credit.overdue_scorecard(
        tz_df, landed(spark, [br_line("19"), br_line("10")]), str(tmp_path / "model")
    )
    assert_same_rows(scored_df, [("19", False, False, None), ("10", None, True, None)])


@pytest.mark.parametrize(("size", "least_area"), [("sf0.01", 0.65), ("sf0.1", 0.78)])
def test_predicts_rejections_for_held_out_applicants(
    spark, samples, tmp_path, size, least_area
):
    scored_pdf = credit.reject_prediction(
        inputs.read_responses(spark, f"{samples}/{size}"), str(tmp_path / "model")
    ).toPandas()
    assert scored_pdf.probability.between(0, 1).all() and scored_pdf.idCard.is_unique
    labelled_pdf = scored_pdf.dropna().astype({"rejected": bool})
    test_pdf = labelled_pdf[labelled_pdf.held_out]
    train_pdf = labelled_pdf[~labelled_pdf.held_out]
    assert (
        area_under_curve(test_pdf.rejected.to_numpy(), test_pdf.probability.to_numpy())
        >= least_area
    )
    baseline_brier_score = ((train_pdf.rejected.mean() - test_pdf.rejected) ** 2).mean()
    assert (
        (test_pdf.probability - test_pdf.rejected) ** 2
    ).mean() <= 0.9 * baseline_brier_score


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_predicts_held_out_long_scores_without_label_leakage(
    spark, samples, tmp_path, size
):
    lines_df = inputs.read_responses(spark, f"{samples}/{size}").tz
    imputed_df = credit.impute_long_score(lines_df, str(tmp_path / "first"))
    scored_pdf = imputed_df.toPandas()
    assert (
        scored_pdf.filled_score == scored_pdf.score_l.fillna(scored_pdf.predicted)
    ).all()
    test_pdf = scored_pdf[scored_pdf.held_out].dropna()
    train_pdf = scored_pdf[~scored_pdf.held_out]
    baseline_rmse = ((train_pdf.score_l.mean() - test_pdf.score_l) ** 2).mean() ** 0.5
    assert (
        (test_pdf.predicted - test_pdf.score_l) ** 2
    ).mean() ** 0.5 <= 0.75 * baseline_rmse

    altered_df = alter_held_out_lines(lines_df, r'"score_l":\s*\d+', '"score_l":1')
    reimputed_df = credit.impute_long_score(altered_df, str(tmp_path / "second"))
    assert reimputed_df.where("score_l = 1").count() == len(test_pdf)
    assert_same_rows(
        reimputed_df.select("idCard", "predicted"),
        imputed_df.select("idCard", "predicted"),
    )


@pytest.mark.parametrize(
    ("known", "expected"), [([], None), ([640], 640.0), ([600, 700], 650.0)]
)
def test_long_score_imputation_handles_small_or_empty_training_set(
    spark, tmp_path, known, expected
):
    lines = [
        tz_line("missing"),
        *(tz_line(f"{score}X", score_l=score) for score in known),
    ]
    imputed_df = credit.impute_long_score(landed(spark, lines), str(tmp_path / "model"))
    assert_same_rows(
        imputed_df.where("idCard = 'missing'").select("filled_score"),
        [(expected,)],
        tolerance=1e-6,
    )


@pytest.mark.parametrize(
    "counts", [[3], [0, 0, 1], [0] * 30 + [1000, 1001, 1002, 999_999]]
)
def test_assigns_one_segment_per_distinct_point_given_enough_segments(
    spark, tmp_path, counts
):
    statistics = [
        {"TJXX_90d": {}, "TJXX_180d": {"regtimes": count}} for count in counts
    ]
    lines = [ja_line(f"P{i}", stats=stats) for i, stats in enumerate(statistics)]
    rows = profiles.segment_applicants(
        landed(spark, lines), str(tmp_path / "model")
    ).collect()
    assert (
        len({row.segment for row in rows})
        == len({(row.regtimes, row.segment) for row in rows})
        == len(set(counts))
    )


@pytest.mark.parametrize(
    "points",
    [
        [(1.0, 2.0)],
        [(1.0, 0.1), (2.0, 0.1), (4.0, 0.1)],
        [(0.1, 0.3), (0.2, 0.6), (0.7, 2.1)],
    ],
    ids=["single", "constant", "collinear"],
)
def test_mahalanobis_distance_is_null_for_singular_covariance(spark, points):
    df = table(spark, points, "x double, y double")
    assert set(
        collect_rows(df.select(profiles.squared_mahalanobis(df, ["x", "y"])))
    ) == {(None,)}
