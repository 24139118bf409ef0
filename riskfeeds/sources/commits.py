"""Append-only output directories with atomic, idempotent commits, so a job can be retried after any failure.

Nothing is overwritten or deleted. A commit is written to a hidden staging path and then renamed, which requires
a file system with atomic renames, such as HDFS, and a single writer per directory.
"""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskfeeds.sources import filesystem

_COMMIT_PREFIX = "commit="


class CommitPartitionedTable:
    """A directory of ``commit=<number>`` partitions, which any Spark reader can load as one table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def numbers(self) -> list[int]:
        """Return the IDs of the completed commits in ascending order."""
        names = filesystem.list_child_names(self.spark, self.path)
        return sorted(
            int(name.removeprefix(_COMMIT_PREFIX))
            for name in names
            if name.startswith(_COMMIT_PREFIX)
        )

    def next_number(self) -> int:
        """Return the ID after the last completed commit, or 0 if there is none."""
        return max(self.numbers(), default=-1) + 1

    def path_of(self, commit_id: int) -> str:
        """Return the partition path of a commit."""
        return f"{self.path}/{_COMMIT_PREFIX}{commit_id}"

    def commit(self, commit_id: int, write: Callable[[str], None]) -> None:
        """Call ``write`` with a staging path and publish its output atomically, unless the commit already exists."""
        if filesystem.exists(self.spark, self.path_of(commit_id)):
            return
        staging_path = f"{self.path}/_staged/{uuid4().hex}"
        write(staging_path)
        filesystem.rename(self.spark, staging_path, self.path_of(commit_id))

    def commit_rows(self, commit_id: int, df: DataFrame) -> None:
        """Commit a stored or cached DataFrame as Parquet. Only commit 0, which gives readers a schema, may be empty."""
        if commit_id == 0 or not df.isEmpty():
            self.commit(commit_id, df.write.parquet)


class UpsertTable:
    """A merge-on-read table with one row per key, maintained by streaming upserts.

    An upsert writes only its own rows, so its cost is independent of the table size. ``merge`` reduces the rows
    for each key to one. Readers apply it to the latest snapshot and all later upserts, and the table is
    compacted into a new snapshot every ``fold_every`` upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        fold_every: int = 1000,
    ):
        self._spark = spark
        self._snapshots = CommitPartitionedTable(spark, f"{path}/snapshots")
        self._upserts = CommitPartitionedTable(spark, f"{path}/upserts")
        self._schema = schema
        self._merge = merge
        self._fold_every = fold_every

    def upsert(self, df: DataFrame, commit_id: int) -> None:
        """Upsert rows into the table. Commit IDs must increase; repeating one leaves the data unchanged."""
        self._upserts.commit(commit_id, self._merge(df).write.parquet)
        if commit_id and commit_id % self._fold_every == 0:
            self._snapshots.commit(commit_id, self.read(as_of=commit_id).write.parquet)

    def read(self, as_of: float = float("inf")) -> DataFrame:
        """Read the current table, or its state after commit ``as_of``."""
        snapshot_id = max(
            (
                commit_id
                for commit_id in self._snapshots.numbers()
                if commit_id <= as_of
            ),
            default=-1,
        )
        paths = [self._snapshots.path_of(snapshot_id)] if snapshot_id >= 0 else []
        paths += [
            self._upserts.path_of(n)
            for n in self._upserts.numbers()
            if snapshot_id < n <= as_of
        ]
        return self._merge(read_parquet(self._spark, paths, self._schema))


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read the given Parquet directories, returning an empty DataFrame if ``paths`` is empty."""
    return spark.read.schema(schema).parquet(*paths)
