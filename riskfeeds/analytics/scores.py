"""TZ score drift, migration and gains analysis, plus cross-provider agreement metrics."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfeeds.functions.times import exact_time, month_of
from riskfeeds.functions.values import as_count, is_non_empty
from riskfeeds.operators import records
from riskfeeds.operators.joins import lookup_join
from riskfeeds.operators.selection import (
    LANDING_ORDER,
    latest,
    join_latest_records,
    sortable_row_struct,
)
from riskfeeds.operators.timeline import with_count_below
from riskfeeds.providers import ja, tz
from riskfeeds.providers.feeds import PerProvider
from riskfeeds.sources.scratch import materialize

_SMOOTHING = 0.5
_PROVIDER_PAIRS = tuple(combinations(PerProvider._fields, 2))
_PAIR_KEYS = ["provider_a", "provider_b"]


def score_drift(tz_lines: DataFrame, band_width: int = 50) -> DataFrame:
    """Compute each score's monthly mean and population stability index (PSI) against its first month.

    Additive smoothing of 0.5 is applied to every band observed for the score, so PSI stays finite for empty bands.
    """
    histogram = materialize(
        tz.unpivot_scores(tz_lines)
        .groupBy(
            "score",
            month_of("landed_at").alias("month"),
            F.floor(F.col("value") / band_width).alias("band"),
        )
        .agg(F.count("*").alias("in_band"), F.sum("value").alias("points"))
    )
    # One row per score, with an array element per calendar month.
    monthly_stats = (
        histogram.groupBy("score", "month")
        .agg(
            F.sum("in_band").alias("lines"),
            (F.sum("points") / F.sum("in_band")).alias("mean_score"),
        )
        .groupBy("score")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("month", "lines", "mean_score"))
            ).alias("months")
        )
    )
    bands = histogram.groupBy("score", "band").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "in_band"))).alias(
            "by_month"
        )
    )
    bands_per_score = histogram.groupBy("score").agg(
        F.count_distinct("band").alias("bands")
    )

    def smoothed_share(month: Column) -> Column:
        band_count = F.coalesce(F.try_element_at("by_month", month["month"]), F.lit(0))
        return (band_count + _SMOOTHING) / (
            month["lines"] + _SMOOTHING * F.col("bands")
        )

    current = smoothed_share(F.col("current"))
    baseline = smoothed_share(F.col("months")[0])
    return (
        bands.join(F.broadcast(monthly_stats), "score")
        .join(F.broadcast(bands_per_score), "score")
        .withColumn("current", F.explode("months"))
        .groupBy("score", "current")
        .agg(F.sum((current - baseline) * F.log(current / baseline)).alias("psi"))
        .select("score", "current.*", "psi")
    )


def score_migration(tz_lines: DataFrame, band_width: int = 50) -> DataFrame:
    """Compute short-score band transitions between each returning applicant's first and latest reports.

    Reports are ordered by event time, so late or redelivered lines are not mistaken for newer reports. Bands are
    labelled by their lower bound, and ``share`` is the fraction of the applicants who started in ``from_band``.
    """
    reports = (
        tz.decode(tz_lines, "idCard", "data.score_s", "data.report_info.time")
        .select(
            "idCard",
            exact_time("data.report_info.time").alias("time"),
            *LANDING_ORDER,
            "data.score_s",
        )
        .where(is_non_empty("idCard"))
        .dropna()
    )
    report = sortable_row_struct(reports, ("time", *LANDING_ORDER), without=["idCard"])
    first_score = F.col("first.score_s")
    last_score = F.col("last.score_s")
    from_band, to_band = (
        F.floor(score / band_width) * band_width for score in (first_score, last_score)
    )
    transitions = materialize(
        reports.groupBy("idCard")
        .agg(F.min(report).alias("first"), F.max(report).alias("last"))
        .where(F.col("first.time") < F.col("last.time"))
        .groupBy(from_band.alias("from_band"), to_band.alias("to_band"))
        .agg(
            F.count("*").alias("applicants"),
            F.avg(last_score.cast("bigint") - first_score).alias("mean_change"),
        )
    )
    from_band_totals = transitions.groupBy("from_band").agg(
        F.sum("applicants").alias("starters")
    )
    return transitions.join(from_band_totals, "from_band").select(
        *transitions.columns, F.expr("applicants / starters AS share")
    )


def build_gains_table(tz_lines: DataFrame) -> DataFrame:
    """Build a gains table of total and overdue applicants by short-score decile. Tied scores share a decile."""
    reports = tz.decode(
        tz_lines, "idCard", "data.score_s", *tz.OVERDUES_IN_YEAR.paths
    ).select(
        "idCard",
        *LANDING_ORDER,
        "data.score_s",
        (tz.OVERDUES_IN_YEAR.value() > 0).alias("is_overdue"),
    )
    histogram = materialize(
        latest(reports, "idCard")
        .dropna(subset=["score_s", "is_overdue"])
        .groupBy("score_s")
        .agg(
            F.count("*").alias("applicants"), F.count_if("is_overdue").alias("overdue")
        )
    )
    total_applicants = histogram.agg(F.sum("applicants")).first()[0]
    decile = F.expr(f"int(1 + 10 * below div {total_applicants or 1})")
    deciles = (
        with_count_below(histogram, [], "score_s", "applicants")
        .groupBy(decile.alias("decile"))
        .agg(
            F.min("score_s").alias("min_score"),
            F.max("score_s").alias("max_score"),
            F.sum("applicants").alias("applicants"),
            F.sum("overdue").alias("overdue"),
        )
    )
    # Unpartitioned windows are safe here because there are at most ten rows.
    cumulative_window = Window.orderBy("decile")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    overdue = F.sum("overdue")
    non_overdue = F.sum(F.col("applicants") - F.col("overdue"))
    return deciles.withColumns(
        {
            "overdue_rate": F.col("overdue") / F.col("applicants"),
            "cum_overdue_share": F.try_divide(
                overdue.over(cumulative_window), overdue.over(total_window)
            ),
            "cum_other_share": F.try_divide(
                non_overdue.over(cumulative_window), non_overdue.over(total_window)
            ),
        }
    )


def provider_agreement(responses: PerProvider[DataFrame]) -> DataFrame:
    """Measure pairwise provider agreement on applicants' three-month loan application counts.

    ``rank_correlation`` is Spearman's coefficient. Ranks are computed from a histogram of the values to avoid
    sorting the applicants.
    """
    stack_args = ", ".join(
        f"'{a}', '{b}', {a}.applications, {b}.applications" for a, b in _PROVIDER_PAIRS
    )
    joint_counts = materialize(
        join_latest_records(_get_three_month_applications(responses), "idCard")
        .selectExpr(
            f"stack({len(_PROVIDER_PAIRS)}, {stack_args}) AS (provider_a, provider_b, a, b)"
        )
        .dropna(subset=["a", "b"])
        .groupBy(*_PAIR_KEYS, "a", "b")
        .count()
    )
    ranked = joint_counts
    for value_col in ("a", "b"):
        ranked = lookup_join(
            ranked,
            _compute_centred_ranks(joint_counts, value_col),
            *_PAIR_KEYS,
            value_col,
        )
    count, a, b, rank_a, rank_b = map(F.col, ("count", "a", "b", "rank_a", "rank_b"))
    denominator = F.sqrt(
        F.sum(count * rank_a * rank_a) * F.sum(count * rank_b * rank_b)
    )
    # Add a placeholder row per pair so pairs with no applicants in common still appear in the output.
    pair_literals = ", ".join(f"('{a}', '{b}')" for a, b in _PROVIDER_PAIRS)
    all_pairs = joint_counts.sparkSession.sql(f"VALUES {pair_literals}").toDF(
        *_PAIR_KEYS
    )
    return (
        records.union_all([ranked, all_pairs])
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.zeroifnull(F.sum(count)).alias("applicants"),
            F.zeroifnull(F.sum(F.when(a == b, count))).alias("equal_values"),
            (F.sum(count * F.abs(a.cast("double") - b)) / F.sum(count)).alias(
                "mean_abs_difference"
            ),
            F.try_divide(F.sum(count * rank_a * rank_b), denominator).alias(
                "rank_correlation"
            ),
        )
    )


def _get_three_month_applications(
    responses: PerProvider[DataFrame],
) -> dict[str, DataFrame]:
    br_paths = {"idCard": "idCard", "allnum": "ApplyLoanStr.m3.id.nbank.allnum"}
    measures = {
        "ja": (
            ja.decode_statistics(responses.ja, "TJXX_90d.apptimes"),
            as_count("stats.TJXX_90d.apptimes"),
        ),
        "tz": (
            tz.decode(responses.tz, "idCard", *tz.APPLICATIONS_IN_QUARTER.paths),
            tz.APPLICATIONS_IN_QUARTER.value(),
        ),
        "br": (records.extract_paths(responses.br, br_paths), as_count("allnum")),
    }
    return {
        provider: df.select("idCard", *LANDING_ORDER, measure.alias("applications"))
        for provider, (df, measure) in measures.items()
    }


def _compute_centred_ranks(joint_counts: DataFrame, value_col: str) -> DataFrame:
    """Return each value's average rank within its provider pair, minus the mean of all ranks."""
    histogram = joint_counts.groupBy(*_PAIR_KEYS, value_col).agg(
        F.sum("count").alias("tied")
    )
    # Small enough to broadcast: one row per provider pair.
    totals = F.broadcast(
        joint_counts.groupBy(*_PAIR_KEYS).agg(F.sum("count").alias("total"))
    )
    rank = F.col("below") + (F.col("tied") - F.col("total")) / 2
    ranked = with_count_below(histogram, _PAIR_KEYS, value_col, "tied").join(
        totals, _PAIR_KEYS
    )
    return ranked.select(*_PAIR_KEYS, value_col, rank.alias(f"rank_{value_col}"))
