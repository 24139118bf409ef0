"""Plans that fit a model, save it and score every applicant."""

from pyspark.sql import DataFrame, SparkSession

from riskfeeds.models import credit, profiles
from riskfeeds.plans.inputs import read_feed, read_responses
from riskfeeds.providers.feeds import BR_RESPONSES, JA_RESPONSES, TZ_RESPONSES
from riskfeeds.sources.scratch import new_scratch_path


def overdue_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each applicant's probability of being overdue from the report's six count features."""
    tz_df = read_feed(spark, tables, TZ_RESPONSES)
    br_df = read_feed(spark, tables, BR_RESPONSES)
    return credit.overdue_scorecard(tz_df, br_df, new_scratch_path(spark, "scorecard"))


def reject_prediction(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each applicant's probability of rejection by BR from the other two providers' data."""
    return credit.reject_prediction(
        read_responses(spark, tables), new_scratch_path(spark, "reject-model")
    )


def score_imputation(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing TZ long scores."""
    return credit.impute_long_score(
        read_feed(spark, tables, TZ_RESPONSES), new_scratch_path(spark, "score-model")
    )


def applicant_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster applicants into five segments by their activity across lenders."""
    return profiles.segment_applicants(
        read_feed(spark, tables, JA_RESPONSES), new_scratch_path(spark, "segments")
    )


def unusual_applicants(spark: SparkSession, tables: str) -> DataFrame:
    """Detect outlier applicants with anomalous combinations of scores and application counts."""
    return profiles.detect_outlier_applicants(read_responses(spark, tables))
