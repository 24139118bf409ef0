"""Provider BR: loan intent, risk decisions and special-list checks.

Each *call* to BR is identified by ``swift_number`` and appears in three feeds: as a nested response, as a flat
intent record and as a flat special-list record. In responses, each sub-document and each level of the
application tree may arrive as a JSON-encoded string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfeeds.functions.json_text import EncodedObjects, get_json_member
from riskfeeds.functions.values import ascii_lower
from riskfeeds.operators import records, validation
from riskfeeds.operators.selection import latest
from riskfeeds.schemas import (
    BR_FLAG,
    BR_HIT,
    BR_INTENT_COLUMNS,
    BR_INTENT_METRICS,
    BR_MATCHES,
    BR_PERIODS,
    BR_RESPONSE,
    BR_RULE_CODES,
    BR_SPECIAL_LIST_COLUMNS,
    BR_STRATEGY_FIELDS,
    prune_schema,
    map_type,
    struct_type,
)

ENCODED_FIELDS = EncodedObjects(at_any_level=["ApplyLoanStr"])

DECISIONS = ACCEPT, REVIEW, REJECT = ("accept", "review", "reject")
FINAL_DECISION = "RiskStrategy.final_decision"

# Values of flag_specialList_c; any other value means that the check failed.
LISTED = "1"
NOT_LISTED = "0"

# Maps each BR report feature to its JSON path in a response.
FEATURE_PATHS = {
    "tot_mons_str": "ApplyLoanStr.m3.id.nbank.tot_mons",
    "oth_orgnum_str": "ApplyLoanStr.m6.cell.nbank.oth_orgnum",
    "m12_nsloan_orgnum_str": "ApplyLoanStr.m12.id.nbank.nsloan_orgnum",
    "m12_night_allnum_str": "ApplyLoanStr.m12.cell.nbank.night_allnum",
}

# Maps each key of a flat intent record to its JSON path in a response.
INTENT_PATHS = {
    **{
        key: ".".join(["ApplyLoanStr", *key.split("_", 4)[1:]])
        for key in BR_INTENT_METRICS
    },
    "rs_Rule_decision": "RiskStrategy.Rule.decision",
    "rs_product_type": "RiskStrategy.product_type",
    "rs_scene": "RiskStrategy.scene",
    "rs_product_name": "RiskStrategy.product_name",
}

_APPLICATION_KEY_PATTERN = r"(?s)\Aals_[^_]+_[^_]+_[^_]+_."
_APPLICATION_LEVELS = ("period", "matched_by", "lender", "metric")


def normalise_decision(decision: Column | str) -> Column:
    """Lowercase a decision, returning null if it is not one of :data:`DECISIONS`."""
    lowercased = ascii_lower(decision)
    return F.when(lowercased.isin(*DECISIONS), lowercased)


def decode(lines: DataFrame, *paths: str) -> DataFrame:
    """Parse each JSON object line into typed, nested columns, pruned to ``paths`` if any are given."""
    schema = prune_schema(BR_RESPONSE, *paths) if paths else BR_RESPONSE
    return records.unpack(records.parse(lines, schema, encoded=ENCODED_FIELDS))


def decode_latest_per_call(lines: DataFrame, *paths: str) -> DataFrame:
    """Like :func:`decode`, but deduplicate by ``swift_number``, keeping the latest response."""
    return latest(
        decode(lines, "swift_number", *paths).drop("file_name"), "swift_number"
    )


def check_features(lines: DataFrame, *further: str) -> DataFrame:
    """Validate each response and extract the BR report features, plus the ``further`` top-level keys as strings."""
    top_level_paths = {key: key for key in ("idCard", *further)}
    return validation.check(
        records.add_path_columns(lines, {**top_level_paths, **FEATURE_PATHS}),
        [
            "idCard",
            *(F.coalesce(name, F.lit("")).alias(name) for name in FEATURE_PATHS),
            *further,
        ],
        no_id=F.col("idCard").isNull(),
        bad_level=F.col("broken"),
    )


def check_intent(lines: DataFrame) -> DataFrame:
    """Validate each flat intent record and extract six application metrics and four strategy fields."""
    return validation.check(
        records.parse(lines, struct_type(*BR_INTENT_COLUMNS)), ["record.*"]
    )


def check_special_list(lines: DataFrame) -> DataFrame:
    """Validate each special-list record and extract its fields, regardless of the check's outcome."""
    return validation.check(
        records.parse(lines, struct_type(*BR_SPECIAL_LIST_COLUMNS)), ["record.*"]
    )


def decode_envelopes(lines: DataFrame) -> DataFrame:
    """Return one row per response, leaving its four sub-documents as JSON strings."""
    return records.extract_keys(lines, BR_RESPONSE.names).select(
        "line_id", *BR_RESPONSE.names
    )


def decode_verdicts(lines: DataFrame) -> DataFrame:
    """Flatten each response into one row with the strategy decision, rule hits and flags."""
    return decode(
        lines, "idCard", "swift_number", "RiskStrategy", "Rule", "Flag"
    ).selectExpr(
        "line_id",
        "idCard",
        "swift_number",
        *(f"RiskStrategy.{name}" for name in BR_STRATEGY_FIELDS),
        "RiskStrategy.Rule.decision AS strategy_rule_decision",
        "RiskStrategy.Rule.weight AS strategy_rule_weight",
        "Rule.result.final_decision AS rule_decision",
        "Rule.result.final_weight AS rule_weight",
        *(
            f"Rule.hit_rules.ruleapplyloan.{code}.{name} AS {code.lower()}_{name}"
            for code in BR_RULE_CODES
            for name in BR_HIT.names
        ),
        *(f"Flag.{name} AS flag_{name}" for name in BR_FLAG.names),
    )


def explode_applications(lines: DataFrame) -> DataFrame:
    """Explode each response into one row per ``ApplyLoanStr.<period>.<matched_by>.<lender>.<metric>`` leaf."""
    branch_structs = ", ".join(
        f"struct('{period}' AS period, '{match}' AS matched_by, ApplyLoanStr.{period}.{match} AS lenders)"
        for period in BR_PERIODS
        for match in BR_MATCHES
    )
    branches_df = decode(lines, "idCard", "ApplyLoanStr").selectExpr(
        "line_id", "idCard", f"inline(array({branch_structs}))"
    )
    lenders_df = records.explode_map(branches_df, "lenders", "lender", "metrics")
    return records.explode_map(lenders_df, "metrics", "metric", "value")


def explode_flat_applications(lines: DataFrame) -> DataFrame:
    """Explode each flat intent record into one row per ``als_<period>_<matched_by>_<lender>_<metric>`` key."""
    intents_df = records.parse(lines, map_type()).select(
        "line_id",
        get_json_member("record", "swift_number").alias("swift_number"),
        "record",
    )
    return (
        records.explode_map(intents_df, "record", "key", "value")
        .where(F.col("key").rlike(_APPLICATION_KEY_PATTERN))
        .withColumn("pieces", F.split("key", "_", 5))
        .select(
            "line_id",
            "swift_number",
            *(
                F.col("pieces")[index].alias(name)
                for index, name in enumerate(_APPLICATION_LEVELS, 1)
            ),
            "value",
        )
    )


def flatten_to_intents(lines: DataFrame) -> DataFrame:
    """Flatten nested responses into the columns of a cleaned intent record."""
    return records.extract_paths(lines, INTENT_PATHS).select(
        "line_id", *BR_INTENT_COLUMNS
    )
