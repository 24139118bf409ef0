"""Unsupervised models: applicant segmentation and outlier detection."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfeeds.functions.values import as_count, log_count
from riskfeeds.operators import records
from riskfeeds.operators.selection import LANDING_ORDER, latest, join_latest_records
from riskfeeds.providers import ja, tz
from riskfeeds.providers.feeds import PerProvider
from riskfeeds.schemas import JA_ACTIVITIES
from riskfeeds.sources.scratch import materialize

OUTLIER_THRESHOLD = 13.28
"""The 99th percentile of the chi-squared distribution with four degrees of freedom."""

_ACTIVITY_COUNTS = tuple(f"{activity}times" for activity in JA_ACTIVITIES)
_MAX_KMEANS_ATTEMPTS = 20
# Features are treated as linearly dependent if their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-10


def segment_applicants(
    ja_lines: DataFrame, model_path: str, num_segments: int = 5
) -> DataFrame:
    """Cluster applicants by ``ln(1 + count)`` of their registrations, applications, loans and rejections.

    The counts cover the last 180 days. Many applicants have identical counts, so k-means runs on the
    distinct points, weighted by applicant count. The saved ``KMeansModel`` holds the cluster centres.
    """
    metrics = [f"TJXX_180d.{name}" for name in _ACTIVITY_COUNTS]
    responses = ja.decode_statistics(ja_lines, "TJXX_90d.regfirsttime", *metrics)
    activity = responses.where(F.col("stats.TJXX_90d").isNotNull()).select(
        "idCard",
        *LANDING_ORDER,
        *(
            F.zeroifnull(as_count(f"stats.{metric}")).alias(name)
            for metric, name in zip(metrics, _ACTIVITY_COUNTS)
        ),
    )
    applicants = materialize(latest(activity, "idCard").drop(*LANDING_ORDER))
    points = materialize(applicants.groupBy(*_ACTIVITY_COUNTS).count())
    num_points = points.count()
    if num_points < 2:
        return applicants.withColumn("segment", F.lit(0))
    features = array_to_vector(
        F.array(*(log_count(F.col(name)) for name in _ACTIVITY_COUNTS))
    )
    model = _fit_segments(
        points.withColumn("features", features), min(num_segments, num_points)
    )
    model.save(model_path)
    return model.transform(applicants.withColumn("features", features)).drop("features")


def detect_outlier_applicants(
    responses: PerProvider[DataFrame], threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Flag outliers by squared Mahalanobis distance over TZ scores and JA and BR application counts."""
    br_paths = {"idCard": "idCard", "allnum": "ApplyLoanStr.m12.id.nbank.allnum"}
    keep_cols = ["idCard", *LANDING_ORDER]
    features_by_provider = {
        "ja": ja.decode_statistics(responses.ja, "TJXX_180d.apptimes").select(
            *keep_cols,
            F.log1p(as_count("stats.TJXX_180d.apptimes")).alias("ja_applications"),
        ),
        "tz": tz.decode(responses.tz, "idCard", "data.score_s", "data.score_l").select(
            *keep_cols, "data.*"
        ),
        "br": records.extract_paths(responses.br, br_paths).select(
            *keep_cols, F.log1p(as_count("allnum")).alias("br_applications")
        ),
    }
    applicants = materialize(
        join_latest_records(features_by_provider, "idCard")
        .select(
            "idCard",
            "tz.score_s",
            "tz.score_l",
            "ja.ja_applications",
            "br.br_applications",
        )
        .dropna()
    )
    distance = squared_mahalanobis(applicants, applicants.columns[1:])
    return applicants.select("idCard", distance.alias("distance")).withColumn(
        "unusual", F.col("distance") > threshold
    )


def squared_mahalanobis(df: DataFrame, columns: list[str]) -> Column:
    """Return each row's squared Mahalanobis distance, or null if the sample covariance is undefined or singular.

    A single aggregation computes the means and covariances. The small matrix is inverted on the driver and
    inlined as a column expression.
    """
    num_features = len(columns)
    index_pairs = list(combinations_with_replacement(range(num_features), 2))
    moments = df.agg(
        *map(F.avg, columns),
        *(F.covar_samp(columns[i], columns[j]) for i, j in index_pairs),
    ).first()
    null_distance = F.lit(None).cast("double")
    if None in tuple(moments):
        return null_distance
    covariance = np.empty((num_features, num_features))
    for (i, j), value in zip(index_pairs, moments[num_features:]):
        covariance[i, j] = covariance[j, i] = value
    stddevs = np.sqrt(covariance.diagonal())
    if (
        not stddevs.all()
        or np.linalg.eigvalsh(covariance / np.outer(stddevs, stddevs))[0]
        < _SINGULARITY_TOLERANCE
    ):
        return null_distance
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    centred = [F.col(name) - mean for name, mean in zip(columns, moments)]
    return sum(
        sum(float(whitening[i, j]) * centred[j] for j in range(i + 1)) ** 2
        for i in range(num_features)
    )


def _fit_segments(points: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if any cluster is empty."""
    for attempt in range(_MAX_KMEANS_ATTEMPTS):
        # One init step per cluster lets k-means|| find enough centres even with few, heavily skewed points.
        model = KMeans(
            k=num_segments,
            weightCol="count",
            predictionCol="segment",
            initSteps=num_segments,
            maxIter=300,
            seed=attempt,
        ).fit(points)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"k-means left a segment empty in each of {_MAX_KMEANS_ATTEMPTS} starts"
    )
