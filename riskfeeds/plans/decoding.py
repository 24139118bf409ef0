"""Plans that parse a provider's raw lines into flat tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds.functions import values
from riskfeeds.jobs.derived_tables import backfill_intents
from riskfeeds.operators import records
from riskfeeds.plans.inputs import read_feed
from riskfeeds.providers import br, ja, tz
from riskfeeds.providers.feeds import (
    BR_INTENT,
    BR_RESPONSES,
    BR_SPECIAL_LIST,
    JA_PAYLOADS,
    JA_RESPONSES,
    TZ_PAYLOADS,
    TZ_RESPONSES,
)
from riskfeeds.sources.scratch import new_scratch_path

ANALYST_PATHS = {
    "channel": "channel",
    "d7_applications": "ApplyLoanStr.d7.id.nbank.allnum",
    "d15_lenders": "ApplyLoanStr.d15.cell.nbank.orgnum",
    "m12_banks": "ApplyLoanStr.m12.cell.bank.tra_orgnum",
    "days_since_last": "ApplyLoanStr.lst.cell.nbank.inteday",
    "rule_decision": "RiskStrategy.Rule.decision",
    "qjf077_weight": "Rule.hit_rules.ruleapplyloan.QJF077.weight",
}
SPECIAL_LIST_DETAILS = (
    "swift_number",
    "flag_specialList_c",
    "sl_id_arrears",
    "sl_cell_arrears",
    "from_cache",
)


def ja_features(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the report features from each valid JA response."""
    return JA_RESPONSES.valid(read_feed(spark, tables, JA_RESPONSES)).drop("landed_at")


def tz_features(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the report features from each valid TZ response."""
    return TZ_RESPONSES.valid(read_feed(spark, tables, TZ_RESPONSES)).drop("landed_at")


def br_features(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the report features from each valid BR response."""
    return BR_RESPONSES.valid(read_feed(spark, tables, BR_RESPONSES)).drop("landed_at")


def decode_ja(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten JA responses and payloads without an envelope into a single table."""
    summary_dfs = {
        feed.name: ja.summary(
            read_feed(spark, tables, feed), enveloped=feed is JA_RESPONSES
        )
        for feed in (JA_RESPONSES, JA_PAYLOADS)
    }
    return records.union_labelled("feed", summary_dfs)


def decode_ja_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Explode JA responses into one row per result or error entry."""
    return ja.explode_entries(read_feed(spark, tables, JA_RESPONSES))


def decode_ja_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Explode JA response statistics into one row per lookback period."""
    return ja.explode_statistics(read_feed(spark, tables, JA_RESPONSES))


def decode_tz(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten TZ responses and payloads without an envelope into a single table."""
    summary_dfs = {
        feed.name: tz.summary(
            read_feed(spark, tables, feed), enveloped=feed is TZ_RESPONSES
        )
        for feed in (TZ_RESPONSES, TZ_PAYLOADS)
    }
    return records.union_labelled("feed", summary_dfs)


def decode_tz_slices(spark: SparkSession, tables: str) -> DataFrame:
    """Explode the event, platform and level slices of each phone in the TZ responses."""
    return tz.explode_slices(read_feed(spark, tables, TZ_RESPONSES))


def decode_tz_sections(spark: SparkSession, tables: str) -> DataFrame:
    """Explode the sections of each phone in the TZ responses."""
    return tz.explode_sections(read_feed(spark, tables, TZ_RESPONSES))


def decode_tz_phones(spark: SparkSession, tables: str) -> DataFrame:
    """Explode the applicants' own and related phone numbers in the TZ responses."""
    return tz.explode_phones(read_feed(spark, tables, TZ_RESPONSES))


def decode_br(spark: SparkSession, tables: str) -> DataFrame:
    """Parse BR envelopes, keeping nested documents as JSON strings."""
    return br.decode_envelopes(read_feed(spark, tables, BR_RESPONSES))


def decode_br_verdict(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the decision, rule hits and flags from each BR response."""
    return br.decode_verdicts(read_feed(spark, tables, BR_RESPONSES))


def decode_br_applications(spark: SparkSession, tables: str) -> DataFrame:
    """Explode BR's nested application metrics into long format."""
    return br.explode_applications(read_feed(spark, tables, BR_RESPONSES))


def unpivot_br_intent(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot the application fields of BR's flat intent records into long format."""
    return br.explode_flat_applications(read_feed(spark, tables, BR_INTENT))


def flatten_br_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill the intent cleaning job's columns from nested responses and write them in that job's format."""
    return backfill_intents(
        read_feed(spark, tables, BR_RESPONSES),
        new_scratch_path(spark, "intent-backfill"),
    )


def extract_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Extract analyst-defined JSON paths from the BR responses."""
    extracted_df = records.extract_paths(
        read_feed(spark, tables, BR_RESPONSES), ANALYST_PATHS
    )
    return extracted_df.select("line_id", *ANALYST_PATHS, "broken")


def extract_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Extract named special-list fields that are not declared in any schema."""
    extracted_df = records.extract_keys(
        read_feed(spark, tables, BR_SPECIAL_LIST), SPECIAL_LIST_DETAILS
    )
    return extracted_df.select("line_id", *SPECIAL_LIST_DETAILS)


def project_nested(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten the nested carrier struct of each JA response into top-level columns."""
    responses_df = ja.decode(
        read_feed(spark, tables, JA_RESPONSES), "idCard", "data.ISPNUM"
    )
    return responses_df.select("line_id", "idCard", "data.ISPNUM.*")


def first_element(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first phone in each TZ response (the one the report uses), or null if there is none."""
    paths = ("idCard", "data.mb_infos.phone_number", "data.mb_infos.describle")
    responses_df = tz.decode(read_feed(spark, tables, TZ_RESPONSES), *paths)
    return responses_df.withColumn("phone", F.get("data.mb_infos", 0)).select(
        "line_id", "idCard", "phone.*"
    )


def last_matching(spark: SparkSession, tables: str) -> DataFrame:
    """Return the one-month event totals from the last ``m1`` slice of each TZ response's first phone."""
    responses_df = tz.decode(
        read_feed(spark, tables, TZ_RESPONSES),
        "idCard",
        "data.mb_infos.credit_info.eveSums",
    )
    events = values.last_matching(
        F.get("data.mb_infos", 0)["credit_info"]["eveSums"], "slice_name", "m1"
    )
    return responses_df.withColumn("events", events).select(
        "line_id", "idCard", "events.*"
    )


def default_if_absent(spark: SparkSession, tables: str) -> DataFrame:
    """Return each TZ response's mean repayment level per slice, using "" for missing slices and keeping explicit nulls."""
    metrics = [
        tz.SliceMetric("refInfos", name, "ave_repay_amount_level")
        for name in ("m1", "m3", "m6", "m12")
    ]
    responses_df = tz.decode(
        read_feed(spark, tables, TZ_RESPONSES), "idCard", *tz.get_metric_paths(*metrics)
    )
    return responses_df.select(
        "line_id",
        "idCard",
        *(metric.text().alias(f"{metric.slice_name}_level") for metric in metrics),
    )


def to_text(spark: SparkSession, tables: str) -> DataFrame:
    """Return each TZ payload's scores as strings, whether they were sent as numbers or strings."""
    return records.extract_keys(
        read_feed(spark, tables, TZ_PAYLOADS), tz.SCORES
    ).select("line_id", *tz.SCORES)
