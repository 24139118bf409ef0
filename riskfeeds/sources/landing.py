"""Read and write raw feed lines in text directories and landing tables.

Every job starts from the same four columns, regardless of the source:

- ``line_id``: the line's position in its directory, unique within the feed;
- ``file_name`` and ``landed_at``: the source file and its modification time (UTC);
- ``line``: the raw text without its line terminator.

A landing table stores the contents of a feed's directory as Parquet with these columns.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType, TimestampNTZType

from riskfeeds.functions.times import from_instant, time_literal
from riskfeeds.schemas import TEXT, struct_type

LANDING_SCHEMA = struct_type(
    line_id=LongType(), file_name=TEXT, landed_at=TimestampNTZType(), line=TEXT
)

# By default, Spark silently skips files over a week older than the latest one, but backfill files can be of any age.
_MAX_FILE_AGE = "1000000d"

# Gzip files are not splittable, so cap the records per file to keep read tasks small.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 20_000}


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing table, excluding heartbeats."""
    return drop_heartbeats(
        spark.read.schema(LANDING_SCHEMA).parquet(path).select(*LANDING_SCHEMA.names)
    )


def stream_table(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream a landing table, including heartbeats, with at most ``max_files`` files per micro-batch."""
    return (
        create_file_stream_reader(spark, max_files)
        .schema(LANDING_SCHEMA)
        .parquet(path, recursiveFileLookup=True)
    )


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of every plain or gzipped text file in a directory.

    Line IDs are derived from the file splits, so they are stable across task retries but may change between
    reads if files are added.
    """
    lines = _select_landing_columns(spark.read.text(path, lineSep="\n"))
    return lines.select(F.monotonically_increasing_id().alias("line_id"), "*")


def stream_folder(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from a directory's existing and newly arriving files, without assigning line IDs."""
    return _select_landing_columns(
        create_file_stream_reader(spark, max_files).text(path, lineSep="\n")
    )


def create_file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age, at most ``max_files`` per micro-batch."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def write_folder(
    lines: DataFrame, path: str, by: tuple[str, ...] = (), compressed: bool = False
) -> None:
    """Append the raw line text to a directory, partitioned by the columns in ``by``.

    ``compressed`` enables gzip, which reduces the providers' JSON to about a tenth of its size.
    """
    options = _GZIP_OPTIONS if compressed else {}
    lines.select(*by, "line").write.mode("append").options(**options).partitionBy(
        *by
    ).text(path)


def write_table(lines: DataFrame, path: str) -> None:
    """Append lines to a landing table."""
    lines.select(*LANDING_SCHEMA.names).write.mode("append").parquet(path)


def write_heartbeat(spark: SparkSession, path: str, timestamp: datetime) -> None:
    """Append a heartbeat to a landing table, signalling that the feed is complete up to ``timestamp``.

    Watermarks advance only when rows arrive, so an idle or finished feed would never emit its open sessions or
    unmatched rows. A heartbeat is a row with only a landing time, and is excluded from all results.
    """
    null_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in LANDING_SCHEMA
    }
    write_table(
        spark.range(1, numPartitions=1).withColumns(
            {**null_columns, "landed_at": time_literal(timestamp)}
        ),
        path,
    )


def filter_by_landing_time(
    lines: DataFrame, since: datetime | None, until: datetime
) -> DataFrame:
    """Return lines with ``landed_at`` in ``[since, until)``, with no lower bound if ``since`` is ``None``."""
    filtered_df = lines.where(F.col("landed_at") < time_literal(until))
    return (
        filtered_df.where(F.col("landed_at") >= time_literal(since))
        if since
        else filtered_df
    )


def drop_heartbeats(df: DataFrame) -> DataFrame:
    """Filter out heartbeat rows, which have a null ``line_id``."""
    return df.where(F.col("line_id").isNotNull())


def _select_landing_columns(text_df: DataFrame) -> DataFrame:
    landed_at = from_instant("_metadata.file_modification_time")
    return text_df.select(
        "_metadata.file_name",
        landed_at.alias("landed_at"),
        F.col("value").alias("line"),
    )
