"""Score document quality with hierarchical empirical Bayes, combining a text classifier with site-level priors.

A classifier predicts the probability that each text is high quality, and these are summed per path and per host.
A beta-binomial model shrinks each host's rate toward the corpus rate and each path's rate toward its host's, with
more shrinkage for sites with fewer documents. Prior strength is estimated by the method of moments: if sites do
not differ, they shrink fully. The path's posterior rate then serves as the prior that the text's evidence updates.
Site statistics are leave-one-out, so a document's own evidence is counted only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfeeds.llm.tables import (
    join_lookup,
    deduplicate_by_id,
    empty_if_null,
    materialize_to_parquet,
    without,
)
from riskfeeds.llm.text_classifier import apply_classifiers, fit_classifiers

# Structural features signal low quality, so its term weights are heavily regularised. Only terms signal toxicity.
_TERM_PENALTIES = {"quality": 10.0, "toxic": 0.1}
_PROBABILITY_EPSILON = 1e-6
_FIRST_SEGMENT_PATTERN = r"^[^/?#]*//[^/?#]*/([^/?#]*)/"


def extract_site(url: Column) -> tuple[Column, Column]:
    """Extract a URL's lowercased host and first directory, as ``host`` and ``path`` for :func:`classify`."""
    return F.lower(F.try_parse_url(url, F.lit("HOST"))), F.regexp_extract(
        url, _FIRST_SEGMENT_PATTERN, 1
    )


def classify(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    min_quality: float = 0.5,
    max_toxicity: float = 0.5,
    max_examples: int = 10_000,
) -> DataFrame:
    """Return ``(doc_id, kept, quality, text_quality, host_quality, path_quality, toxicity)`` for every document.

    ``labels`` has ``doc_id`` and the 0/1 columns ``quality`` and ``toxic``. The classifiers are trained on at most
    ``max_examples`` labelled documents, while site statistics cover all documents. ``quality`` is the posterior.
    Toxicity is scored on the text alone, so a high-quality site cannot offset it. A null host or path is treated
    as a regular site. Without any labels, all probabilities are 0.5 and the default thresholds keep everything.
    """
    site_keys = [
        F.xxhash64(host).alias("host"),
        F.xxhash64(F.xxhash64(host), path).alias("path"),
    ]
    texts_df = deduplicate_by_id(
        docs.select(
            F.col("doc_id").cast("long"),
            empty_if_null("text").alias("text"),
            *site_keys,
        )
    )
    classifiers = fit_classifiers(texts_df, labels, _TERM_PENALTIES, max_examples)
    scores_df = materialize_to_parquet(
        apply_classifiers(texts_df, classifiers)
    ).withColumnRenamed("quality", "log_odds")
    predictions_df = with_site_priors(
        scores_df, classifiers["quality"].prior_log_odds
    ).withColumn("toxicity", _sigmoid("toxic"))
    is_accepted = (F.col("quality") >= min_quality) & (
        F.col("toxicity") <= max_toxicity
    )
    return predictions_df.select(
        "doc_id",
        is_accepted.alias("kept"),
        "quality",
        "text_quality",
        "host_quality",
        "path_quality",
        "toxicity",
    )


def drop_rejected(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column
) -> DataFrame:
    """Filter out the documents rejected by :func:`classify`."""
    return without(docs, classify(docs, labels, host, path).where("NOT kept"))


def with_site_priors(scores_df: DataFrame, prior_log_odds: float) -> DataFrame:
    """Add ``text_quality``, ``host_quality``, ``path_quality`` and the posterior ``quality`` to classifier scores.

    ``scores_df`` is a materialized table with ``log_odds`` and integer keys ``host`` and ``path``, where each path
    belongs to one host. ``prior_log_odds`` is the classifier's learned prior, which the site prior replaces.
    """
    scores_df = scores_df.withColumn("text_quality", _sigmoid("log_odds"))
    text_quality = F.col("text_quality")
    # Decimal sums are exact, so the result does not depend on row order.
    quality_sum = F.sum(text_quality.cast("decimal(10,9)"))
    paths_df = materialize_to_parquet(
        scores_df.groupBy("host", "path").agg(
            F.count("*").alias("path_size"), quality_sum.alias("path_good")
        )
    )
    host_aggs = F.sum("path_size").alias("host_size"), F.sum("path_good").alias(
        "host_good"
    )
    hosts_df = materialize_to_parquet(paths_df.groupBy("host").agg(*host_aggs))
    n_docs, total_quality = hosts_df.select(
        F.zeroifnull(F.sum("host_size")), F.zeroifnull(F.sum("host_good"))
    ).first()
    corpus_rate = F.lit((float(total_quality) + 0.5) / (n_docs + 1))

    host_strength = _estimate_prior_strength(hosts_df, "host", corpus_rate)
    other_paths_rate = _smoothed_rate(
        "host", corpus_rate, host_strength, F.col("path_good"), F.col("path_size")
    )
    sites_df = materialize_to_parquet(join_lookup(paths_df, hosts_df, "host"))
    path_strength = _estimate_prior_strength(sites_df, "path", other_paths_rate)
    return (
        join_lookup(scores_df, sites_df, "host", "path")
        .withColumn(
            "host_quality",
            _smoothed_rate("host", corpus_rate, host_strength, text_quality, F.lit(1)),
        )
        .withColumn(
            "path_quality",
            _smoothed_rate(
                "path", F.col("host_quality"), path_strength, text_quality, F.lit(1)
            ),
        )
        .withColumn(
            "posterior",
            F.col("log_odds")
            - prior_log_odds
            + F.expr("ln(path_quality / (1 - path_quality))"),
        )
        .select(
            *scores_df.columns,
            "host_quality",
            "path_quality",
            _sigmoid("posterior").alias("quality"),
        )
    )


def _sigmoid(log_odds_col: str) -> Column:
    return 1 / (1 + F.exp(-F.col(log_odds_col)))


def _smoothed_rate(
    level: str,
    parent_rate: Column,
    strength: float,
    excluded_sum: Column,
    excluded_count: Column,
) -> Column:
    """Return a site's leave-one-out posterior rate, using a prior with a pseudo-count of ``strength`` documents."""
    quality_sum = F.col(f"{level}_good").cast("double") - excluded_sum.cast("double")
    rate = (quality_sum + strength * parent_rate) / (
        F.col(f"{level}_size") - excluded_count + strength
    )
    return F.least(
        F.greatest(rate, F.lit(_PROBABILITY_EPSILON)), F.lit(1 - _PROBABILITY_EPSILON)
    )


def _estimate_prior_strength(
    sites_df: DataFrame, level: str, parent_rate: Column
) -> float:
    """Estimate the parent rate's pseudo-count from the overdispersion across sites.

    A beta-binomial sum of ``n`` trials has variance ``n v (1 + (n - 1) / (strength + 1))``, where ``v`` is the variance
    of one document. Sites are weighted by size rather than size squared, so one very large site does not dominate.
    """
    n_docs = F.col(f"{level}_size")
    variance = parent_rate * (1 - parent_rate)
    excess_variance = (
        F.col(f"{level}_good").cast("double") - n_docs * parent_rate
    ) ** 2 / n_docs - variance
    sums = (
        sites_df.where(n_docs > 1)
        .select(F.sum(excess_variance), F.sum((n_docs - 1) * variance))
        .first()
    )
    correlation = sums[0] / sums[1] if sums[1] else 0
    return 1 / min(max(correlation, _PROBABILITY_EPSILON), 0.5) - 1
