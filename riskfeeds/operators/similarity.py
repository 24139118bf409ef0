"""Exact set-similarity and edit-distance joins that avoid a quadratic fan-out on frequent items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfeeds.operators.joins import lookup_join, salted_join
from riskfeeds.operators.timeline import (
    chunk_hot_keys,
    add_running_aggregates,
    running_sum,
)
from riskfeeds.sources.scratch import materialize

# Keeps floating-point error from ruling out a candidate that lies exactly on a bound.
_EPSILON = 1e-9


def find_similar_sets(
    memberships: DataFrame, min_jaccard: float, min_overlap: int
) -> DataFrame:
    """Return all set pairs meeting both thresholds, as ``(first, second, shared, jaccard)`` with ``first < second``.

    ``memberships`` has distinct rows ``(holder, item)``. Candidates come from prefix, length and position filters
    (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008): two similar sets
    must share one of their rarest items, so their most frequent items can be left out of the join. The
    filters produce no false negatives, and no set is ever collected into a single row.
    """
    memberships = materialize(memberships)
    sizes = (
        memberships.groupBy("holder")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") >= min_overlap)
    )
    item_rarity = (
        memberships.groupBy("item")
        .agg((-F.count("*")).alias("rarity"))
        .where(F.col("rarity") < -1)
    )
    eligible_items = materialize(
        lookup_join(lookup_join(memberships, item_rarity, "item"), sizes, "holder")
    )
    candidates = _generate_candidate_pairs(eligible_items, min_jaccard, min_overlap)

    items = eligible_items.select("holder", "item")
    probe_items = lookup_join(candidates, items.toDF("small", "item"), "small")
    overlap = F.col("shared")
    return (
        lookup_join(probe_items, items.toDF("large", "item"), "large", "item")
        .groupBy("small", "large", "sizes")
        .agg(F.count("*").alias("shared"))
        .select(
            F.least("small", "large").alias("first"),
            F.greatest("small", "large").alias("second"),
            overlap,
            (overlap / (F.col("sizes") - overlap)).alias("jaccard"),
        )
        .where((overlap >= min_overlap) & (F.col("jaccard") >= min_jaccard))
    )


def _generate_candidate_pairs(
    eligible_items: DataFrame, min_jaccard: float, min_overlap: int
) -> DataFrame:
    """Return distinct ``(small, large, sizes)`` candidates, a superset of the similar pairs."""
    order = ["rarity", "item"]
    ranked = add_running_aggregates(
        chunk_hot_keys(eligible_items, "holder", order),
        ["holder"],
        order,
        ahead=running_sum(F.lit(1)),
    )
    # If an item is the rarest that two sets share, their overlap is at most that item plus their more frequent items.
    max_overlap = F.col("reach")
    overlap_ratio = min_jaccard / (1 + min_jaccard)

    def can_meet_overlap(required_overlap: Column) -> Column:
        return max_overlap >= F.greatest(
            required_overlap - _EPSILON, F.lit(min_overlap)
        )

    prefixes = materialize(
        ranked.select(
            "item", "holder", "size", (F.col("ahead") + 1).alias("reach")
        ).where(can_meet_overlap(F.col("size") * min_jaccard))
    )
    small_set_prefixes = prefixes.where(
        can_meet_overlap(F.col("size") * 2 * overlap_ratio)
    )
    sides = [
        df.toDF("item", role, f"{role}_size", f"{role}_reach")
        for role, df in (("small", small_set_prefixes), ("large", prefixes))
    ]
    combined_size = F.col("small_size") + F.col("large_size")
    return (
        salted_join(sides, "item")
        .withColumn("reach", F.least("small_reach", "large_reach"))
        .where(
            F.expr("(small_size, small) < (large_size, large)")
            & can_meet_overlap(combined_size * overlap_ratio)
        )
        .select("small", "large", combined_size.alias("sizes"))
        .distinct()
    )


def match_within_one_edit(
    query_df: DataFrame, reference_df: DataFrame, longest: int
) -> DataFrame:
    """Fuzzy-join the distinct strings of two single-column DataFrames, with the edit distance (0 or 1) in ``slips``.

    An edit is an insertion, deletion, substitution or adjacent transposition (Damerau-Levenshtein). Strings are joined
    on their variants with at most one character deleted, so the alphabet size limits collisions per variant. Total
    variant size is quadratic in string length, so strings over ``longest`` characters only match exactly. Nulls never
    match.
    """

    def generate_deletion_variants(df: DataFrame, side: str) -> DataFrame:
        positions_expr = f"explode(sequence(if(length(text) > {longest}, length(text) + 1, 1), length(text) + 1)) AS gap"
        source_expr = f"struct(text, gap, substr(text, gap, 1) AS left_out) AS {side}"
        positions_df = df.toDF("text").distinct().selectExpr("text", positions_expr)
        return positions_df.selectExpr("overlay(text, '', gap, 1) AS form", source_expr)

    is_substitution = "a.gap = b.gap"
    is_insertion_or_deletion = "'' IN (a.left_out, b.left_out)"
    is_transposition = "abs(a.gap - b.gap) = 1 AND a.left_out = b.left_out"
    return (
        generate_deletion_variants(query_df, "a")
        .join(generate_deletion_variants(reference_df, "b"), "form")
        .where(
            f"{is_substitution} OR {is_insertion_or_deletion} OR ({is_transposition})"
        )
        .selectExpr("a.text", "b.text", "int(a.text != b.text)")
        .toDF(*query_df.columns, *reference_df.columns, "slips")
        .distinct()
    )
