"""Read and parse the report archive: the CSV lines that earlier runs appended to the report directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds.functions.csv_text import parse_csv_line, has_valid_quoting
from riskfeeds.functions.values import is_blank
from riskfeeds.operators import records
from riskfeeds.operators.selection import latest
from riskfeeds.schemas import REPORT
from riskfeeds.sources.csv_files import read_raw_records


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a report directory as raw landing lines, keeping each multiline record in a single row."""
    return read_raw_records(spark, path, len(REPORT))


def decode(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into the ten report fields."""
    parsed_df = records.evaluate_once(
        lines.where(~is_blank("line")), "record", parse_csv_line("line", REPORT)
    )
    return records.unpack(parsed_df).drop("file_name", "file")


def decode_physical_lines(lines: DataFrame) -> DataFrame:
    """Like :func:`decode`, but return one row per physical line and null out values that could be misaligned.

    All fields are null for a line with malformed quoting, and for each line of a multiline record.
    """
    is_valid_line = has_valid_quoting("line") & ~F.col("line").contains("\n")
    exploded_df = lines.withColumn("part", F.explode(F.split("line", "\n"))).where(
        ~is_blank("part")
    )
    return decode(
        exploded_df.withColumn(
            "line", F.when(is_valid_line, F.col("line")).otherwise(",")
        ).drop("part")
    )


def get_latest_reports(lines: DataFrame) -> DataFrame:
    """Return the latest archived report row for each applicant."""
    return latest(decode(lines), "idCard")
