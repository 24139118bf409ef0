"""Materialize intermediate tables in the cluster's shared storage.

Results reused across steps or iterations are written as Parquet. This avoids reparsing the source JSON,
tolerates executor loss, and gives the optimizer accurate size statistics.
"""

import tempfile
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from riskfeeds.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_FOLDER_BY_TABLE: WeakKeyDictionary[DataFrame, filesystem.ManagedFolder] = (
    WeakKeyDictionary()
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage whose contents are deleted on application exit."""
    return _create_scratch_folder(spark, prefix).path


def materialize(rows: DataFrame, **options: str | int) -> DataFrame:
    """Write rows to a scratch table and read it back to truncate lineage. ``options`` go to the Parquet writer."""
    folder = _create_scratch_folder(rows.sparkSession, "table")
    materialized_df = write_and_read(rows, folder.path, **options)
    _FOLDER_BY_TABLE[materialized_df] = folder
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete the files of a :func:`materialize` result, which must not be read again. No-op for other DataFrames."""
    if folder := _FOLDER_BY_TABLE.pop(df, None):
        folder.remove()


def replace_materialized(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the next iteration's rows, then release ``previous_df``."""
    materialized_df = materialize(rows)
    release(previous_df)
    return materialized_df


def write_and_read(
    rows: DataFrame, path: str, mode: str = "errorifexists", **options: str | int
) -> DataFrame:
    """Write rows to a Parquet table and read it back."""
    rows.write.mode(mode).options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _create_scratch_folder(
    spark: SparkSession, prefix: str
) -> filesystem.ManagedFolder:
    return filesystem.ManagedFolder(
        spark,
        _get_application_folder(spark, spark.conf.get(SHARED_FOLDER_SETTING, None)),
        prefix,
    )


@cache
def _get_application_folder(spark: SparkSession, shared_folder: str | None) -> str:
    shared_folder = shared_folder or spark.sparkContext.getCheckpointDir()
    if not shared_folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        shared_folder = f"file://{tempfile.gettempdir()}"
    return filesystem.make_temporary_folder(spark, shared_folder)
