"""Report views: latest per applicant, point-in-time, feature history and ad hoc SQL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeeds.functions.values import is_non_empty
from riskfeeds.jobs.report import materialize_features
from riskfeeds.operators import timeline
from riskfeeds.operators.selection import LANDING_ORDER, join_latest_records
from riskfeeds.providers.feeds import BR_RESPONSES, PerProvider, extract_valid_features
from riskfeeds.schemas import BR_FEATURES, JA_FEATURES, TZ_FEATURES

_FIELDS_BEFORE_BR = (
    "ja.realName",
    "idCard",
    *(f"ja.{name}" for name in JA_FEATURES),
    *(f"tz.{name}" for name in TZ_FEATURES),
)


def build_latest_report(
    responses: PerProvider[DataFrame], complete_only: bool = False
) -> DataFrame:
    """Return one row per applicant from each provider's latest valid line, including the source line IDs.

    If a provider has no valid line, its fields are null, or the applicant is dropped when ``complete_only`` is set.
    """
    latest_records = join_latest_records(
        extract_valid_features(responses)._asdict(), "idCard"
    )
    if complete_only:
        latest_records = latest_records.dropna(subset=PerProvider._fields)
    return latest_records.select(
        *_FIELDS_BEFORE_BR,
        *(f"br.{name}" for name in BR_FEATURES),
        *(
            F.col(f"{provider}.line_id").alias(f"{provider}_line_id")
            for provider in PerProvider._fields
        ),
    )


def build_point_in_time_report(responses: PerProvider[DataFrame]) -> DataFrame:
    """Join each valid BR line to the applicant's latest JA and TZ features as of its landing time."""
    ja, tz, br = (
        features.where(is_non_empty("idCard"))
        for features in extract_valid_features(responses)
    )
    return timeline.as_of_join(br, {"ja": ja, "tz": tz}, "idCard").select(
        F.col("line_id").alias("br_line_id"),
        "landed_at",
        F.col("ja.line_id").alias("ja_line_id"),
        F.col("tz.line_id").alias("tz_line_id"),
        *_FIELDS_BEFORE_BR,
        *BR_FEATURES,
    )


def build_br_feature_history(br_lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each applicant's BR features, with a new version whenever a value changes."""
    return timeline.build_scd2_history(
        BR_RESPONSES.valid(br_lines).where(is_non_empty("idCard")),
        "idCard",
        BR_FEATURES,
    )


def query_features(responses: PerProvider[DataFrame], statement: str) -> DataFrame:
    """Register the providers' feature tables as temp views ``ja``, ``tz`` and ``br``, and run a SQL statement.

    The features are materialized first, so repeated references to a view do not reparse the lines.
    """
    for view, features in materialize_features(responses)._asdict().items():
        features.drop(*LANDING_ORDER).createOrReplaceTempView(view)
    return responses.ja.sparkSession.sql(statement)
