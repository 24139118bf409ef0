"""BR decision analytics: decision rates, rule hits, audit sampling and the predictive power of report features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeeds.functions.json_text import json_entries
from riskfeeds.functions.values import as_count
from riskfeeds.operators import records
from riskfeeds.operators.joins import join_group_totals
from riskfeeds.operators.selection import latest, join_latest_records, top_n_per_group
from riskfeeds.operators.validation import select_valid
from riskfeeds.providers import br
from riskfeeds.providers.feeds import TZ_RESPONSES
from riskfeeds.schemas import BR_FEATURES, TZ_FEATURES, map_type, struct_type
from riskfeeds.sources.scratch import materialize

_DIMENSIONS = ("product_type", "scene", "platform")
_ANY_RULE_HITS = struct_type(
    "swift_number",
    RiskStrategy=struct_type("strategy_id", "final_decision"),
    Rule=struct_type(
        hit_rules=struct_type(ruleapplyloan=map_type(struct_type("weight")))
    ),
)
_SMOOTHING = 0.5


def decision_rates(br_lines: DataFrame) -> DataFrame:
    """Count accepted, reviewed and rejected calls over a cube of product type, scene and platform.

    ``rolled_up`` is the grouping ID (bits 4, 2 and 1, in that order), which distinguishes subtotals from null values.
    """
    calls = br.decode_latest_per_call(
        br_lines, br.FINAL_DECISION, *(f"RiskStrategy.{name}" for name in _DIMENSIONS)
    )
    outcomes = {"accepted": br.ACCEPT, "reviewed": br.REVIEW, "rejected": br.REJECT}
    # Pre-aggregate so that the cube expands one row per group instead of one per call.
    group_counts = (
        calls.select(
            "RiskStrategy.*", br.normalise_decision(br.FINAL_DECISION).alias("decision")
        )
        .groupBy(*_DIMENSIONS)
        .agg(
            F.count("*").alias("calls"),
            *(
                F.count_if(F.col("decision") == decision).alias(name)
                for name, decision in outcomes.items()
            ),
        )
    )
    count_cols = ("calls", *outcomes)
    return (
        group_counts.cube(*_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .select(
            "rolled_up",
            *_DIMENSIONS,
            *count_cols,
            F.try_divide("rejected", sum(map(F.col, outcomes))).alias("reject_rate"),
        )
    )


def compute_rule_hit_stats(br_lines: DataFrame) -> DataFrame:
    """Return total hits, sole hits, rejections, hit rate and mean weight per strategy and rule."""
    fired_rules = F.filter(
        json_entries(F.col("Rule.hit_rules.ruleapplyloan")),
        lambda rule: rule["value"].isNotNull(),
    )
    responses = records.unpack(
        records.parse(br_lines, _ANY_RULE_HITS, encoded=br.ENCODED_FIELDS)
    ).select(
        "swift_number",
        "landed_at",
        "line_id",
        "RiskStrategy.strategy_id",
        br.normalise_decision(br.FINAL_DECISION).alias("decision"),
        fired_rules.alias("fired"),
    )
    # Count each call once after the explode: on its first hit, or on its null row if it has no hits.
    per_rule = materialize(
        latest(responses, "swift_number")
        .select("*", F.posexplode_outer("fired").alias("place", "hit"))
        .groupBy("strategy_id", F.col("hit.key").alias("rule_code"))
        .agg(
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("calls"),
            F.count("*").alias("hits"),
            F.count_if(F.size("fired") == 1).alias("sole_hits"),
            F.count_if(F.col("decision") == br.REJECT).alias("rejected"),
            F.avg(as_count("hit.value.weight")).alias("mean_weight"),
        )
    )
    per_strategy = per_rule.groupBy("strategy_id").agg(
        F.sum("calls").alias("strategy_calls")
    )
    return join_group_totals(
        per_rule.where(F.col("rule_code").isNotNull()), per_strategy, "strategy_id"
    ).select(
        "strategy_id",
        "rule_code",
        "hits",
        "sole_hits",
        "rejected",
        (F.col("hits") / F.col("strategy_calls")).alias("hit_rate"),
        "mean_weight",
    )


def draw_audit_sample(br_lines: DataFrame, seed: str, per_stratum: int) -> DataFrame:
    """Draw a stratified sample of up to ``per_stratum`` calls per strategy and decision, with sampling weights.

    Calls with the smallest SHA-256 of ``seed`` followed by the swift number are selected, so the sample is reproducible.
    """
    strata = ["strategy_id", "decision"]
    calls = materialize(
        br.decode_latest_per_call(
            br_lines, "RiskStrategy.strategy_id", br.FINAL_DECISION
        )
        .select(
            "swift_number",
            "line_id",
            "RiskStrategy.strategy_id",
            br.normalise_decision(br.FINAL_DECISION).alias("decision"),
        )
        .where(F.col("decision").isNotNull())
    )
    hashed_calls = calls.withColumn(
        "lot", F.sha2(F.concat(F.lit(seed), "swift_number"), 256)
    )
    stratum_sizes = calls.groupBy(*strata).agg(F.count("*").alias("stratum_calls"))
    weight = F.col("stratum_calls") / F.least("stratum_calls", F.lit(per_stratum))
    return join_group_totals(
        top_n_per_group(hashed_calls, strata, ["lot"], per_stratum),
        stratum_sizes,
        *strata,
    ).select(
        "swift_number", "line_id", *strata, "stratum_calls", weight.alias("weight")
    )


def compute_information_value(tz_lines: DataFrame, br_lines: DataFrame) -> DataFrame:
    """Compute weight of evidence per value and information value per TZ and BR feature, with rejection as the target.

    Each applicant is counted once, using their latest valid lines. Additive smoothing of 0.5 per count keeps
    the weight finite for values seen in only one class.
    """
    br_features = select_valid(br.check_features(br_lines, "RiskStrategy"))
    decisions = (
        records.parse(br_features, struct_type("final_decision"), text="RiskStrategy")
        .withColumn("decision", br.normalise_decision("record.final_decision"))
        .select("idCard", "landed_at", "line_id", "decision", *BR_FEATURES)
    )
    bins = materialize(
        join_latest_records(
            {"tz": TZ_RESPONSES.valid(tz_lines), "br": decisions}, "idCard"
        )
        .where(F.col("tz").isNotNull() & F.col("br.decision").isNotNull())
        .select(
            "br.decision",
            *(f"tz.{name}" for name in TZ_FEATURES),
            *(f"br.{name}" for name in BR_FEATURES),
        )
        .unpivot("decision", None, "feature", "feature_value")
        .groupBy("feature", "feature_value")
        .agg(
            F.count_if(F.col("decision") != br.REJECT).alias("goods"),
            F.count_if(F.col("decision") == br.REJECT).alias("bads"),
        )
    )
    goods = F.col("goods") + _SMOOTHING
    bads = F.col("bads") + _SMOOTHING
    totals = bins.groupBy("feature").agg(
        F.sum(goods).alias("all_goods"), F.sum(bads).alias("all_bads")
    )
    good_share = goods / F.col("all_goods")
    bad_share = bads / F.col("all_bads")
    # The totals have one row per feature, so they are small enough to broadcast.
    woe_bins = bins.join(F.broadcast(totals), "feature").withColumn(
        "woe", F.log(good_share / bad_share)
    )
    information_values = woe_bins.groupBy("feature").agg(
        F.sum((good_share - bad_share) * F.col("woe")).alias("information_value")
    )
    return woe_bins.join(F.broadcast(information_values), "feature").select(
        *bins.columns, "woe", "information_value"
    )
