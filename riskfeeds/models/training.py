"""Shared helpers for the supervised models: the holdout split, fitting and saving."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT_ID_SUFFIXES = ("0", "1", "2")


def is_held_out() -> Column:
    """Flag applicants in the holdout set. The split depends only on ``idCard``, so it is stable across runs."""
    return F.substring("idCard", -1, 1).isin(*HOLDOUT_ID_SUFFIXES).alias("held_out")


def select_training_rows(applicants: DataFrame, target_col: str) -> DataFrame:
    """Return non-holdout applicants with a non-null ``target_col``, adding it as a numeric ``label``."""
    labelled_df = applicants.where(~F.col("held_out") & F.col(target_col).isNotNull())
    return labelled_df.withColumn("label", F.col(target_col).cast("double"))


def fit_and_save(
    estimator: Estimator, training_df: DataFrame, feature_cols: Sequence[str], path: str
) -> PipelineModel:
    """Fit a pipeline on numeric feature columns and save it to ``path`` for ``PipelineModel.load``."""
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            estimator,
        ]
    ).fit(training_df)
    model.save(path)
    return model


def fit_predict_probability(
    applicants: DataFrame,
    target_col: str,
    feature_cols: Sequence[str],
    estimator: LogisticRegression,
    path: str,
) -> DataFrame:
    """Fit a binary classifier and add its predicted ``probability``; null if the training set lacks either class."""
    training_df = select_training_rows(applicants, target_col)
    positive_rate = training_df.agg(F.avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        return applicants.withColumn("probability", F.lit(None).cast("double"))
    scored_df = fit_and_save(estimator, training_df, feature_cols, path).transform(
        applicants
    )
    return scored_df.select(
        *applicants.columns,
        vector_to_array(F.col("probability"))[1].alias("probability")
    )
