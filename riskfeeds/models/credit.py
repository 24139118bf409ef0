"""Supervised credit risk models. Each scores every applicant, including the holdout set."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfeeds.functions.values import as_count, log_count
from riskfeeds.models.training import (
    fit_and_save,
    is_held_out,
    select_training_rows,
    fit_predict_probability,
)
from riskfeeds.operators.selection import LANDING_ORDER, latest, join_latest_records
from riskfeeds.operators.validation import select_valid
from riskfeeds.providers import br, ja, tz
from riskfeeds.providers.feeds import BR_RESPONSES, PerProvider
from riskfeeds.schemas import BR_FEATURES, JA_ACTIVITIES
from riskfeeds.sources.scratch import materialize

_SCORECARD_INPUTS = {
    "loan_offer_sum": "tz",
    "verif_count": "tz",
    **dict.fromkeys(BR_FEATURES, "br"),
}
_JA_HISTORY = tuple(
    f"{period}.{activity}times"
    for period in ("TJXX_90d", "TJXX")
    for activity in JA_ACTIVITIES
)
_TZ_HISTORY = tuple(
    tz.SliceMetric("eveSums", slice_name, metric)
    for slice_name in ("m3", "m12")
    for metric in (
        "apply_request_sum",
        "apply_reject_sum",
        "loan_offer_sum",
        "repay_fail_sum",
        "overdue_sum",
    )
)
# Missing scores are imputed with this value and flagged by an indicator, so the model can learn its own correction.
_TYPICAL_SCORE = 600


def overdue_scorecard(
    tz_lines: DataFrame, br_lines: DataFrame, model_path: str, penalty: float = 0.005
) -> DataFrame:
    """Predict the probability of having been overdue within a year from the report's six count features.

    The logistic regression minimises mean log loss plus ``penalty`` times the sum of squared weights (L2).
    Features are ``ln(1 + count)`` and are not standardised, so the weights read directly as scorecard points.
    """
    tz_features = select_valid(tz.check_features(tz_lines, tz.OVERDUES_IN_YEAR)).drop(
        "file_name"
    )
    applicants = materialize(
        join_latest_records(
            {"tz": tz_features, "br": BR_RESPONSES.valid(br_lines)}, "idCard"
        )
        .dropna(subset=["tz", "br"])
        .select(
            "idCard",
            (F.col("tz.overdue_sum") > 0).alias("overdue"),
            is_held_out(),
            *(
                log_count(as_count(f"{provider}.{name}")).alias(name)
                for name, provider in _SCORECARD_INPUTS.items()
            ),
        )
    )
    estimator = LogisticRegression(
        regParam=2 * penalty, standardization=False, tol=1e-14, maxIter=500
    )
    scored = fit_predict_probability(
        applicants, "overdue", list(_SCORECARD_INPUTS), estimator, model_path
    )
    return scored.select("idCard", "overdue", "held_out", "probability")


def reject_prediction(responses: PerProvider[DataFrame], model_path: str) -> DataFrame:
    """Predict the probability that BR rejects an applicant from JA and TZ features.

    BR responses are used only for the label. If the training data does not contain both classes,
    every applicant gets a probability of 0.5.
    """
    ja_features = {
        name.replace(".", "_"): log_count(as_count(f"stats.{name}"))
        for name in _JA_HISTORY
    }
    ja_features["no_statistics"] = F.col("stats").isNull()
    tz_features = _tz_inputs(tz.SCORES)
    rejected = br.normalise_decision(br.FINAL_DECISION) == br.REJECT
    records_by_provider = {
        "ja": _select_response_columns(
            ja.decode_statistics(responses.ja, *_JA_HISTORY),
            F.col("stats"),
            ja_features,
        ),
        "tz": _select_response_columns(
            _decode_tz_reports(responses.tz), F.col("data"), tz_features
        ),
        "br": _select_response_columns(
            br.decode(responses.br, "idCard", br.FINAL_DECISION),
            rejected,
            {"rejected": rejected},
        ),
    }
    # Prefer successful responses so that a later failed call does not override an earlier result.
    applicants = materialize(
        join_latest_records(
            records_by_provider, "idCard", order=("is_answer", *LANDING_ORDER)
        )
        .dropna(subset=["ja", "tz"])
        .select("idCard", "br.rejected", is_held_out(), "ja.*", "tz.*")
        .drop("is_answer", *LANDING_ORDER)
    )
    estimator = LogisticRegression(regParam=0.05, tol=1e-4)
    scored = fit_predict_probability(
        applicants, "rejected", [*ja_features, *tz_features], estimator, model_path
    )
    return scored.select(
        "idCard",
        "rejected",
        "held_out",
        F.coalesce("probability", F.lit(0.5)).alias("probability"),
    )


def impute_long_score(tz_lines: DataFrame, model_path: str) -> DataFrame:
    """Predict TZ's long score from the rest of the report with ridge regression, and impute missing values."""
    features = _tz_inputs(["score_s"])
    columns = {"score_l": F.col("data.score_l"), **features}
    reports = _select_response_columns(
        _decode_tz_reports(tz_lines), F.col("data"), columns
    ).where("is_answer")
    applicants = materialize(latest(reports, "idCard").select("*", is_held_out()))
    training = select_training_rows(applicants, "score_l")
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        scored = applicants.withColumn("predicted", F.lit(min_label).cast("double"))
    else:
        estimator = LinearRegression(
            regParam=1.0, solver="normal", predictionCol="predicted"
        )
        scored = fit_and_save(
            estimator, training, list(features), model_path
        ).transform(applicants)
    filled_score = F.coalesce(F.col("score_l").cast("double"), "predicted").alias(
        "filled_score"
    )
    return scored.select("idCard", "score_l", "held_out", "predicted", filled_score)


def _decode_tz_reports(tz_lines: DataFrame) -> DataFrame:
    return tz.decode(
        tz_lines,
        "idCard",
        *(f"data.{score}" for score in tz.SCORES),
        *tz.get_metric_paths(*_TZ_HISTORY),
    )


def _tz_inputs(scores: Sequence[str]) -> dict[str, Column]:
    features = {
        f"{metric.slice_name}_{metric.metric}": log_count(metric.value())
        for metric in _TZ_HISTORY
    }
    features["no_history"] = tz.OVERDUES_IN_YEAR.value().isNull()
    for score in scores:
        features[score] = F.coalesce(f"data.{score}", F.lit(_TYPICAL_SCORE))
        features[f"no_{score}"] = F.col(f"data.{score}").isNull()
    return features


def _select_response_columns(
    responses: DataFrame, result_col: Column, columns: dict[str, Column]
) -> DataFrame:
    """Select the join key, landing order and ``columns``, setting ``is_answer`` where ``result_col`` is not null."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return responses.select(
        "idCard",
        *LANDING_ORDER,
        result_col.isNotNull().alias("is_answer"),
        *aliased_columns,
    )
