"""Plans that monitor the data quality of the feeds and the join key."""

from pyspark.sql import DataFrame, SparkSession

from riskfeeds.analytics import feed_quality, key_quality, schema_census, sketches
from riskfeeds.plans.inputs import read_feeds, read_feed, read_responses
from riskfeeds.providers.feeds import (
    BR_INTENT,
    BR_RESPONSES,
    BR_SPECIAL_LIST,
    FEEDS,
    JA_RESPONSES,
    TZ_RESPONSES,
)


def feed_health_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily delivery and error metrics for every feed, including days with no data."""
    return feed_quality.compute_daily_health(read_feeds(spark, tables, FEEDS.values()))


def br_call_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Count the daily calls that reached each of BR's three feeds and measure the lag of the last arrival."""
    feeds = (BR_RESPONSES, BR_INTENT, BR_SPECIAL_LIST)
    return feed_quality.compute_call_completeness(
        *(read_feed(spark, tables, feed) for feed in feeds)
    )


def schema_drift_census(spark: SparkSession, tables: str) -> DataFrame:
    """List every JSON path and value type in the responses, and when each was first and last seen."""
    return schema_census.profile_schemas(read_responses(spark, tables).by_feed())


def feature_fill_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile how often each report feature is null, empty or populated, by month."""
    return feed_quality.profile_feature_completeness(read_responses(spark, tables))


def ja_stats_consistency(spark: SparkSession, tables: str) -> DataFrame:
    """Find internally inconsistent JA statistics."""
    return feed_quality.find_ja_inconsistencies(read_feed(spark, tables, JA_RESPONSES))


def br_flat_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the nested and flat records of each BR call and return the mismatched metrics."""
    return feed_quality.find_br_mismatches(
        read_feed(spark, tables, BR_RESPONSES), read_feed(spark, tables, BR_INTENT)
    )


def join_fanout_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find the ID numbers that cause join fan-out in the report, without running the join."""
    return key_quality.compute_join_fanout(read_responses(spark, tables))


def provider_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize applicants dropped from the report due to a missing provider, and those key normalization would recover."""
    return key_quality.compute_provider_coverage(read_responses(spark, tables))


def provider_retry_list(spark: SparkSession, tables: str) -> DataFrame:
    """List the providers to retry for each applicant missing from the report, with the reason."""
    return key_quality.build_retry_list(read_responses(spark, tables))


def identity_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find ID numbers with conflicting names or mobile numbers."""
    return key_quality.find_identity_conflicts(read_responses(spark, tables))


def approx_hot_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Find heavy hitters: probe identities and service numbers that account for at least 1% of a feed."""
    return sketches.find_heavy_hitters(
        read_feed(spark, tables, BR_RESPONSES), read_feed(spark, tables, TZ_RESPONSES)
    )
