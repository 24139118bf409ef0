"""Plans for contact graph analysis and entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from riskfeeds.analytics import contacts, identities, manual_checks
from riskfeeds.plans.inputs import read_feed, read_manual_checks, read_responses
from riskfeeds.providers.feeds import BR_RESPONSES, BR_SPECIAL_LIST, TZ_RESPONSES

_EXPOSURE_FEEDS = (TZ_RESPONSES, BR_RESPONSES, BR_SPECIAL_LIST)


def shared_phones(spark: SparkSession, tables: str) -> DataFrame:
    """Find phone numbers that multiple applicants own or list as contacts."""
    return contacts.find_shared_phones(read_responses(spark, tables))


def identity_rings(spark: SparkSession, tables: str) -> DataFrame:
    """Group applicants into rings, the connected components of the shared-phone graph."""
    return contacts.detect_rings(read_responses(spark, tables))


def contact_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Split rings into densely connected communities that are small enough to investigate."""
    return contacts.detect_communities(read_responses(spark, tables))


def dense_ring_core(spark: SparkSession, tables: str) -> DataFrame:
    """Find the densely connected core of applicants who share several related phone numbers."""
    return contacts.find_dense_core(read_feed(spark, tables, TZ_RESPONSES))


def similar_contact_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of applicants with nearly identical sets of related phone numbers."""
    return contacts.find_similar_contact_lists(read_feed(spark, tables, TZ_RESPONSES))


def special_list_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the number of contact graph hops from each applicant to someone on the special list."""
    return contacts.compute_special_list_distance(
        *(read_feed(spark, tables, feed) for feed in _EXPOSURE_FEEDS)
    )


def contact_risk_propagation(spark: SparkSession, tables: str) -> DataFrame:
    """Propagate special-list risk through the contact graph to produce one score per applicant."""
    return contacts.compute_contact_risk(
        *(read_feed(spark, tables, feed) for feed in _EXPOSURE_FEEDS)
    )


def resolve_identities(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each response to a person, allowing for missing or inconsistently formatted identifiers."""
    return identities.resolve(read_responses(spark, tables))


def match_manual_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Fuzzy-match manual checks to applicants, allowing for typos, shortened names and missing numbers."""
    return manual_checks.match(
        read_manual_checks(spark, tables), read_responses(spark, tables)
    )
