"""Latest-record and top-N selection. Rows are reduced map-side first, so a large group is never shuffled in full."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfeeds.functions.values import is_non_empty
from riskfeeds.operators.records import union_all

LANDING_ORDER = ("landed_at", "line_id")


def sortable_row_struct(
    df: DataFrame, order: Sequence[str], without: Sequence[str] = ()
) -> Column:
    """Pack the row into a struct that sorts by ``order``, so that ``min`` and ``max`` select whole rows."""
    return F.struct(
        *order, *(name for name in df.columns if name not in (*order, *without))
    )


def latest(df: DataFrame, key: str) -> DataFrame:
    """Return the latest record for each key by landing order, dropping rows with a null or empty key."""
    latest_record = F.max(sortable_row_struct(df, LANDING_ORDER, without=[key])).alias(
        "winner"
    )
    return (
        df.where(is_non_empty(key))
        .groupBy(key)
        .agg(latest_record)
        .select(key, "winner.*")
    )


def join_latest_records(
    dfs: Mapping[str, DataFrame], key: str, order: Sequence[str] = LANDING_ORDER
) -> DataFrame:
    """Full-outer-join each DataFrame's latest record per key in a single shuffle, as one nullable struct per input."""
    unioned = union_all(
        df.select(key, sortable_row_struct(df, order, without=[key]).alias(name))
        for name, df in dfs.items()
    )
    return (
        unioned.where(is_non_empty(key))
        .groupBy(key)
        .agg(*(F.max(name).alias(name) for name in dfs))
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in each task before the shuffle as long as ``n`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold``, which is 1000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", row_number).where(F.col("place") <= n)
