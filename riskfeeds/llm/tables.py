"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator
from functools import cache
from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import riskfeeds
from riskfeeds.operators.joins import lookup_join
from riskfeeds.operators.selection import top_n_per_group
from riskfeeds.session import overridden
from riskfeeds.sources import filesystem
from riskfeeds.sources.scratch import materialize, new_scratch_path

Batches = Iterator[pa.RecordBatch]

BROADCAST_CELLS = 2_000_000
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Small row groups limit writer memory usage and let many tasks read one file in parallel.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage as Parquet, clean up its shuffle files and read it back."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, **_PARQUET_OPTIONS)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``content_col`` value for each key.

    The duplicate check reads only the key column, so full rows are never shuffled if the keys are already unique.
    """
    df = df.where(F.col(key).isNotNull())
    if df.select(key).groupBy(key).count().where("count > 1").isEmpty():
        return df
    packed_df = df.select(key, F.struct("*").alias("row"))
    order_by = [
        F.col("row")[content_col].desc_nulls_last(),
        F.col("row").cast("string"),
    ]
    return top_n_per_group(packed_df, [key], order_by, 1).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` with unique, non-null ids and null text replaced by an empty string."""
    deduped_df = deduplicate_by_id(docs.select("doc_id", "text"))
    return deduped_df.select(
        F.col("doc_id").cast("long"), empty_if_null("text").alias("text")
    )


def empty_if_null(name: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized lookup table of fixed-width columns.

    Runs a count on the lookup table and broadcasts it if it has at most :data:`BROADCAST_CELLS` cells. Otherwise
    falls back to a shuffle join that lets adaptive query execution split skewed partitions.
    """
    if lookup_df.count() * len(lookup_df.columns) <= BROADCAST_CELLS:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return lookup_join(df, lookup_df, *keys, how=how)


def without(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` and anti-join them with ``excluded_df`` on ``doc_id``, preserving all their columns."""
    packed_df = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    )
    return join_lookup(
        packed_df,
        materialize_to_parquet(excluded_df.select("doc_id")),
        "doc_id",
        how="left_anti",
    ).select("row.*")


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this library so it need not be installed on the executors."""
    _add_library_to_executors(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


@cache
def _add_library_to_executors(context: SparkContext) -> None:
    spark = SparkSession.active()
    package_dir = Path(riskfeeds.__file__).parent
    if not package_dir.is_dir():
        return
    zip_buffer = BytesIO()
    with ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}.zip"
    filesystem.write_bytes(spark, path, zip_buffer.getvalue())
    context.addPyFile(path)
