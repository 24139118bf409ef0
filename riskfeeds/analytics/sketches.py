"""Approximate aggregations using mergeable sketches, computed in one pass without shuffling raw values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeeds.functions.times import month_of
from riskfeeds.functions.values import null_if_empty, is_non_empty
from riskfeeds.operators import records
from riskfeeds.providers import tz

ROLLUP_LABEL = "all"

# 2^14 HyperLogLog registers have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# A frequent-items sketch of this size has an error below 0.04% of the total count.
_MAX_ITEMS_TRACKED = 10_000


def build_applicant_sketches(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Build a HyperLogLog sketch of ID numbers and an exact line count per feed and month."""
    ids_by_feed = {
        name: records.extract_keys(lines, ["idCard"]) for name, lines in feeds.items()
    }
    return (
        records.union_labelled("feed", ids_by_feed)
        .where(is_non_empty("idCard"))
        .groupBy("feed", month_of("landed_at").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("idCard", _HLL_LG_CONFIG_K).alias("summary"),
        )
    )


def estimate_distinct_applicants(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct applicants per feed and month, per feed, per month and overall."""
    return (
        sketches.cube("feed", "month")
        .agg(
            F.sum("lines").alias("lines"),
            F.hll_sketch_estimate(F.hll_union_agg("summary")).alias("applicants"),
        )
        .fillna(ROLLUP_LABEL, ["feed", "month"])
    )


def estimate_score_percentiles(
    tz_lines: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of both TZ scores per carrier. Estimates are observed scores, not interpolated values."""
    carrier_path = "data.basic_info.operator_type"
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        tz.unpivot_scores(tz_lines, carrier_path)
        .groupBy("score", null_if_empty(carrier_path).alias("operator_type"))
        .agg(F.count("*").alias("lines"), estimates.alias("estimate"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "score",
            "operator_type",
            "lines",
            F.inline(F.arrays_zip("percentile", "estimate")),
        )
        .select("score", "operator_type", "percentile", "lines", "estimate")
    )


def find_heavy_hitters(
    br_lines: DataFrame, tz_lines: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find the ID numbers, mobile numbers and related phones that make up at least ``min_share`` of their field.

    The cutoff is lowered to 75% of ``min_share`` so that sketch error cannot cause false negatives.
    """
    if min_share * _MAX_ITEMS_TRACKED < 20:
        raise ValueError(
            f"a share of {min_share} is too small to be told from the summary's error"
        )
    identifiers = records.extract_keys(br_lines, ["idCard", "mobile"]).unpivot(
        [], ["idCard", "mobile"], "field", "value"
    )
    phones_path = "data.relationPhone_infos.phone_number"
    related_phones = tz.decode(tz_lines, phones_path).selectExpr(
        "'related_phone' AS field", f"explode({phones_path}) AS value"
    )
    candidates = F.expr(
        f"approx_top_k(value, {int(2 / min_share)}, {_MAX_ITEMS_TRACKED})"
    )
    return (
        identifiers.unionByName(related_phones)
        .where(is_non_empty("value"))
        .groupBy("field")
        .agg(candidates.alias("candidates"), F.count("*").alias("total"))
        .select("field", F.inline("candidates").alias("key_value", "estimate"), "total")
        .where(F.col("estimate") >= F.col("total") * min_share * 0.75)
    )
