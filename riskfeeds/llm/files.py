"""Binary file I/O from executor tasks, on any shared file system that Arrow supports."""

from collections.abc import Iterator
from contextlib import contextmanager
from io import BufferedReader
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from riskfeeds.sources import filesystem

_BUFFER_SIZE = 1 << 16


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder, or reuse an empty one, and return its fully qualified path for use on executors."""
    if filesystem.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.make_folder(spark, folder)
    return filesystem.qualify_path(spark, folder)


@contextmanager
def published(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it on success, so failed or retried tasks publish no partial file."""
    fs, fs_path = _locate(path)
    folder, _, name = fs_path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_SIZE
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def open_seekable(path: str) -> BufferedReader:
    """Open a file for buffered random-access reads."""
    fs, fs_path = _locate(path)
    return BufferedReader(fs.open_input_file(fs_path), _BUFFER_SIZE)


def _locate(path: str) -> tuple[FileSystem, str]:
    if ":/" not in path:
        return LocalFileSystem(), path
    return FileSystem.from_uri(quote(path, safe=":/@"))
