"""File and directory utilities for any Hadoop-compatible file system."""

from collections.abc import Sequence
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class ManagedFolder:
    """A uniquely named directory owned by the library, which never explicitly deletes any other path."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{purpose}-{uuid4().hex}"

    def remove(self) -> None:
        """Recursively delete the directory."""
        fs, hadoop_path = _locate(self._spark, self.path)
        fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory that is deleted on application exit, leaving ``parent`` in place."""
    temp_dir = f"{parent.rstrip('/')}/riskfeeds-{uuid4().hex}"
    make_folder(spark, temp_dir)
    fs, hadoop_path = _locate(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    if exists(spark, target):
        raise FileExistsError(target)
    fs, hadoop_path = _locate(spark, source)
    if not fs.rename(hadoop_path, _locate(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def can_concatenate(spark: SparkSession, path: str) -> bool:
    """Return whether the path's file system supports native concatenation, such as HDFS's zero-copy concat."""
    fs, hadoop_path = _locate(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concatenate(spark: SparkSession, parts: Sequence[str], target: str) -> None:
    """Natively concatenate ``parts`` into a new file. They must be non-empty and in the target's directory."""
    write_bytes(spark, target, b"")
    source_paths = spark.sparkContext._gateway.new_array(
        spark._jvm.org.apache.hadoop.fs.Path, len(parts)
    )
    for index, part in enumerate(parts):
        source_paths[index] = _locate(spark, part)[1]
    fs, hadoop_path = _locate(spark, target)
    fs.concat(hadoop_path, source_paths)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, failing if it already exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, failing if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
