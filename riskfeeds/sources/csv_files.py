"""Read, append to and compact directories of headerless CSV files."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from riskfeeds.functions.csv_text import (
    READ_OPTIONS,
    WRITE_OPTIONS,
    has_unpaired_quote,
    has_valid_quoting,
    count_delimiters,
)
from riskfeeds.functions.values import is_blank
from riskfeeds.operators.joins import lookup_join
from riskfeeds.operators.timeline import (
    chunk_hot_keys,
    add_running_aggregates,
    running_max,
)
from riskfeeds.session import get_shuffle_partitions
from riskfeeds.sources import filesystem, landing
from riskfeeds.sources.scratch import materialize

_CORRUPT_RECORD_COLUMN = "_misfit"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV directory by column position, distinguishing null from ``""``.

    Without a schema, columns are strings named ``_c0``, ``_c1`` and so on. Set ``multi_line`` if quoted
    values contain line breaks; Spark then reads each file in a single task.
    """
    reader = spark.read.options(**READ_OPTIONS)
    if multi_line:
        reader = reader.options(
            multiLine=True,
            lineSep="\n",
            columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        )
    schema = schema or reader.csv(path, recursiveFileLookup=True).schema
    if not multi_line:
        return reader.csv(path, schema=schema).select(*schema.names)
    # Spark skips whitespace-only lines in single-line mode, but treats them as corrupt records in multiline mode.
    df = reader.csv(
        path, schema=StructType([*schema]).add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    is_whitespace = is_blank(schema.names[0]) & is_blank(_CORRUPT_RECORD_COLUMN)
    return df.where(~is_whitespace.eqNullSafe(True)).select(*schema.names)


def read_raw_records(spark: SparkSession, path: str, num_fields: int) -> DataFrame:
    """Read unparsed CSV records with the landing columns and their source ``file``. Files are read in splits.

    Records end with LF or CRLF, and blank records are dropped. Consecutive lines are merged only if the result has
    valid quoting and exactly ``num_fields`` fields, so a line truncated inside quotes does not corrupt later records.
    """
    lines = landing.read_folder(spark, path).withColumns(
        {
            "file": F.col("_metadata.file_path"),
            "split": F.col("_metadata.file_block_start"),
        }
    )
    if not lines.where(has_unpaired_quote("line")).isEmpty():
        lines = _merge_multiline_records(materialize(lines), num_fields)
    return (
        lines.where(~is_blank("line"))
        .withColumn("line", F.regexp_replace("line", r"\r\z", ""))
        .drop("split")
    )


def append_csv(df: DataFrame, path: str, strip: bool = False) -> None:
    """Append rows as new CSV files, which become visible only if the whole write succeeds.

    ``strip`` trims leading and trailing spaces from string columns.
    """
    if strip:
        string_columns = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
        df = df.withColumns({name: F.trim(name) for name in string_columns})
    df.write.mode("append").options(**WRITE_OPTIONS).csv(path)


def compact_csv(
    spark: SparkSession, source: str, destination: str, num_fields: int, files: int = 1
) -> None:
    """Compact :func:`raw CSV records <read_raw_records>` into ``files`` files appended to ``destination``.

    Record text is unchanged. If the file system supports concatenation, tasks write part files in parallel and
    the file system concatenates them. Otherwise, each output file is written by a single task.
    """
    if files < 1:
        raise ValueError("files must be at least 1")
    records_df = read_raw_records(spark, source, num_fields).select("line")
    if not filesystem.can_concatenate(spark, destination) or records_df.isEmpty():
        landing.write_folder(records_df.repartition(files), destination)
        return
    staging = filesystem.ManagedFolder(spark, destination, "_parts")
    repartitioned_df = records_df.repartition(
        files * -(-get_shuffle_partitions(spark) // files)
    )
    landing.write_folder(
        repartitioned_df.withColumn("file", F.spark_partition_id() % files),
        staging.path,
        by=("file",),
    )
    partition_dirs = [
        f"{staging.path}/{name}"
        for name in filesystem.list_child_names(spark, staging.path)
        if "=" in name
    ]
    for directory in partition_dirs:
        parts = [
            f"{directory}/{name}"
            for name in filesystem.list_child_names(spark, directory)
            if name.startswith("part-")
        ]
        filesystem.concatenate(spark, parts, f"{directory}/whole")
    for directory in partition_dirs:
        filesystem.rename(
            spark, f"{directory}/whole", f"{destination}/part-{uuid4().hex}.txt"
        )
    staging.remove()


def _merge_multiline_records(lines: DataFrame, num_fields: int) -> DataFrame:
    """Merge the lines from one unpaired quote to the next in the same file if they form a valid record."""
    position = F.struct("split", "line_id")
    is_unpaired = has_unpaired_quote("line")
    quote = F.lit('"')
    order_by = ["split", "line_id"]
    candidates_df = materialize(
        add_running_aggregates(
            chunk_hot_keys(lines, "file", order_by),
            ["file"],
            order_by,
            open=running_max(F.when(is_unpaired, position)),
        )
        .select(*lines.columns, F.col("open.line_id").alias("follows"))
        .where(is_unpaired | F.col("follows").isNotNull())
    )
    # Balance the quotes on each line of a candidate record so that it can be validated independently.
    starts_df = candidates_df.where(is_unpaired).withColumns(
        {"record": F.col("line_id"), "closed": F.concat("line", quote)}
    )
    balanced_line = F.concat(quote, "line", F.when(is_unpaired, "").otherwise(quote))
    fragments_df = starts_df.union(
        candidates_df.dropna(subset="follows").withColumns(
            {"record": F.col("follows"), "closed": balanced_line}
        )
    )
    is_well_formed = F.every(has_valid_quoting("closed")) & (
        F.sum(count_delimiters("closed")) == num_fields - 1
    )
    valid_df = materialize(
        fragments_df.groupBy("record")
        .agg(
            (is_well_formed & (F.count_if(is_unpaired) == 2)).alias("is_sound"),
            F.min_by("follows", position).alias("follows"),
        )
        .where("is_sound")
    )
    # Drop overlapping candidates: a line that ends one record cannot start the next.
    record_ids_df = valid_df.join(
        valid_df.select(F.col("record").alias("follows")), "follows", "left_anti"
    ).select("record")
    record_lines_df = materialize(
        lookup_join(fragments_df, record_ids_df, "record").select(
            "record", *lines.columns
        )
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct(position, "line")))["line"], "\n"
    )
    merged_df = record_lines_df.groupBy("record", "file", "file_name", "landed_at").agg(
        record_text.alias("line")
    )
    unmerged_df = lines.join(record_lines_df.select("line_id"), "line_id", "left_anti")
    return unmerged_df.unionByName(
        merged_df.withColumnRenamed("record", "line_id"), allowMissingColumns=True
    )
