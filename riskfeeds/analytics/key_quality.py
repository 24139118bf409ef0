"""Data quality checks for the ID number as the report's join key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfeeds.functions.values import (
    ascii_upper,
    null_if_empty,
    is_non_empty,
    most_frequent,
)
from riskfeeds.operators import records
from riskfeeds.operators.selection import LANDING_ORDER
from riskfeeds.providers.feeds import (
    RESPONSE_FEEDS,
    PerProvider,
    extract_valid_features,
)
from riskfeeds.sources.scratch import materialize

_LINE_COUNTS = PerProvider("ja_lines", "tz_lines", "br_lines")


def compute_join_fanout(responses: PerProvider[DataFrame]) -> DataFrame:
    """Return the ID numbers that fan out to multiple report rows, with their share of all report rows."""
    ja_count, tz_count, br_count = map(F.col, _LINE_COUNTS)
    fanout = materialize(
        _count_lines_per_key(
            _get_valid_join_keys(responses).where(F.col("idCard").isNotNull()), "idCard"
        )
        .withColumn("report_rows", ja_count * tz_count * br_count)
        .where(F.col("report_rows") > 0)
    )
    total_rows = fanout.agg(F.sum("report_rows")).first()[0]
    share = F.col("report_rows") / F.lit(total_rows).cast("double")
    return fanout.where(F.col("report_rows") > 1).withColumn("share", share)


def compute_provider_coverage(responses: PerProvider[DataFrame]) -> DataFrame:
    """Count applicants covered by each combination of providers, by both exact and normalized ID number.

    Only applicants covered by all three appear in the report. The ``normalised`` key is trimmed and
    uppercased.
    """
    key_variants = F.stack(
        F.lit(2),
        F.lit("exact"),
        F.col("idCard"),
        F.lit("normalised"),
        ascii_upper(F.trim("idCard")),
    )
    keys = (
        _get_valid_join_keys(responses)
        .select("provider", key_variants.alias("matching", "key"))
        .where(is_non_empty("key"))
    )
    coverage_flags = (
        (F.col(count_col) > 0).alias(f"in_{provider}")
        for provider, count_col in _LINE_COUNTS._asdict().items()
    )
    return (
        _count_lines_per_key(keys, "matching", "key")
        .groupBy("matching", *coverage_flags)
        .agg(F.count("*").alias("applicants"))
    )


def build_retry_list(responses: PerProvider[DataFrame]) -> DataFrame:
    """List the provider requests to retry for applicants missing from the report.

    Return one row for each applicant seen in any response and each feed with no valid line for them.
    ``reason`` comes from the feed's latest line for the applicant, or is ``no_answer`` if there is none.
    """
    validated_feeds = {
        feed.name: feed.check(lines) for feed, lines in zip(RESPONSE_FEEDS, responses)
    }
    all_responses = records.union_labelled("feed", validated_feeds).where(
        is_non_empty("idCard")
    )

    def aggregate_feed_status(feed: str) -> Column:
        is_from_feed = F.col("feed") == feed
        return F.struct(
            F.lit(feed).alias("feed"),
            F.bool_or(is_from_feed & F.col("reason").isNull()).alias("is_answered"),
            F.count_if(is_from_feed).alias("invalid_lines"),
            F.max(F.when(is_from_feed, F.struct(*LANDING_ORDER, "reason"))).alias(
                "last"
            ),
        )

    reason = F.coalesce("last.reason", F.lit("no_answer")).alias("reason")
    return (
        all_responses.groupBy("idCard")
        .agg(
            F.array(*map(aggregate_feed_status, validated_feeds)).alias("feeds"),
            F.min("landed_at").alias("waiting_since"),
        )
        .select("idCard", "waiting_since", F.inline("feeds"))
        .where(~F.col("is_answered"))
        .select("idCard", "feed", reason, "invalid_lines", "waiting_since")
    )


def find_identity_conflicts(responses: PerProvider[DataFrame]) -> DataFrame:
    """Return the ID numbers that have multiple names or mobiles, with the most frequent value of each."""
    identities = records.union_all(
        records.extract_keys(lines, ["idCard", "realName", "mobile"])
        for lines in responses
    )
    stacked_fields = F.stack(
        F.lit(2),
        F.lit(True),
        null_if_empty(F.trim("realName")),
        F.lit(False),
        null_if_empty(F.trim("mobile")),
    )
    is_name, count = F.col("is_name"), F.col("count")
    name = F.when(is_name, F.col("value"))
    mobile = F.when(~is_name, F.col("value"))
    return (
        identities.where(is_non_empty("idCard"))
        .select("idCard", stacked_fields.alias("is_name", "value"))
        .groupBy("idCard", "is_name", "value")
        .count()
        .groupBy("idCard")
        .agg(
            F.sum(F.when(is_name, count)).alias("lines"),
            F.count(name).alias("names"),
            F.count(mobile).alias("mobiles"),
            most_frequent(name, count).alias("usual_name"),
            most_frequent(mobile, count).alias("usual_mobile"),
        )
        .where((F.col("names") > 1) | (F.col("mobiles") > 1))
    )


def _get_valid_join_keys(responses: PerProvider[DataFrame]) -> DataFrame:
    features = extract_valid_features(responses)._asdict()
    return records.union_labelled(
        "provider", {name: df.select("idCard") for name, df in features.items()}
    )


def _count_lines_per_key(keys: DataFrame, *key_cols: str) -> DataFrame:
    count_cols = _LINE_COUNTS._asdict().items()
    return keys.groupBy(*key_cols).agg(
        *(
            F.count_if(F.col("provider") == provider).alias(count_col)
            for provider, count_col in count_cols
        )
    )
