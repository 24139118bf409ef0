"""Plans for risk analytics on applicants, scores and decisions."""

from pyspark.sql import DataFrame, SparkSession

from riskfeeds.analytics import applicants, decisions, scores, sketches
from riskfeeds.jobs.derived_tables import append_applicant_sketches
from riskfeeds.plans.inputs import read_feed, read_responses
from riskfeeds.providers.feeds import (
    BR_RESPONSES,
    BR_SPECIAL_LIST,
    JA_PAYLOADS,
    JA_RESPONSES,
    TZ_RESPONSES,
)
from riskfeeds.sources.scratch import new_scratch_path


def special_list_screening(spark: SparkSession, tables: str) -> DataFrame:
    """Return each applicant's special-list screening outcome: matched, cleared or no response."""
    return applicants.screen_against_special_list(
        read_feed(spark, tables, BR_RESPONSES),
        read_feed(spark, tables, BR_SPECIAL_LIST),
    )


def inquiry_velocity(spark: SparkSession, tables: str) -> DataFrame:
    """Count inquiries about the applicant over the trailing day, week and month as of each BR response."""
    return applicants.compute_inquiry_velocity(read_feed(spark, tables, BR_RESPONSES))


def top_multi_lender_applicants(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 20 applicants per province who applied to the most platforms in 90 days."""
    return applicants.get_top_multi_lender_applicants(
        read_feed(spark, tables, JA_RESPONSES), per_province=20
    )


def carrier_region_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up carrier records by province, city and carrier, with each group's share of its parent total."""
    return applicants.compute_carrier_rollup(read_feed(spark, tables, JA_PAYLOADS))


def approx_distinct_applicants(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct applicants per provider and month, and overall, from stored sketches."""
    sketches_df = append_applicant_sketches(
        read_responses(spark, tables).by_feed(), new_scratch_path(spark, "summaries")
    )
    return sketches.estimate_distinct_applicants(sketches_df)


def decision_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute BR decision rates by product, scene and platform, with all subtotals."""
    return decisions.decision_rates(read_feed(spark, tables, BR_RESPONSES))


def rule_hit_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize how often each BR rule fires per strategy."""
    return decisions.compute_rule_hit_stats(read_feed(spark, tables, BR_RESPONSES))


def decision_review_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Draw a reproducible stratified sample of 20 calls per strategy and decision for manual review and audit."""
    return decisions.draw_audit_sample(
        read_feed(spark, tables, BR_RESPONSES), seed="review-1:", per_stratum=20
    )


def feature_information_value(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the information value (IV) of the report's count and level features for BR's reject decision."""
    return decisions.compute_information_value(
        read_feed(spark, tables, TZ_RESPONSES), read_feed(spark, tables, BR_RESPONSES)
    )


def score_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure TZ score drift, using the first month as the baseline."""
    return scores.score_drift(read_feed(spark, tables, TZ_RESPONSES))


def score_migration(spark: SparkSession, tables: str) -> DataFrame:
    """Compute returning applicants' transitions between TZ short score bands."""
    return scores.score_migration(read_feed(spark, tables, TZ_RESPONSES))


def score_band_overdue(spark: SparkSession, tables: str) -> DataFrame:
    """Build a gains table of overdue applicants by TZ short score decile."""
    return scores.build_gains_table(read_feed(spark, tables, TZ_RESPONSES))


def approx_score_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate TZ score percentiles per carrier for setting approval cutoffs."""
    return sketches.estimate_score_percentiles(read_feed(spark, tables, TZ_RESPONSES))


def provider_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Measure agreement between providers on applicants' three-month application counts."""
    return scores.provider_agreement(read_responses(spark, tables))
