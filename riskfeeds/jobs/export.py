"""Export the report folder with file compaction, deduplication or PII masking."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds.functions.values import is_non_empty
from riskfeeds.jobs.report import run_report
from riskfeeds.providers import archive
from riskfeeds.providers.feeds import PerProvider
from riskfeeds.schemas import REPORT, REPORT_COLUMNS, REPORT_FEATURES, struct_type
from riskfeeds.sources.csv_files import append_csv, compact_csv
from riskfeeds.sources.scratch import materialize

MASKED_REPORT_SCHEMA = struct_type("masked_name", "id_token", *REPORT_FEATURES)


def export_report(
    spark: SparkSession, source: str, destination: str, files: int = 1
) -> DataFrame:
    """Append the report folder verbatim to ``destination`` as ``files`` files and return all destination rows."""
    compact_csv(spark, source, destination, len(REPORT), files)
    return archive.decode(archive.read_folder(spark, destination)).select(
        *REPORT_COLUMNS
    )


def run_daily_cycle(
    spark: SparkSession,
    input_paths: PerProvider[str],
    report_folder: str,
    destination: str,
    quarantine_path: str | None = None,
    files: int = 1,
) -> DataFrame:
    """Append a new report to the report folder, export the whole folder and return the exported rows."""
    run_report(spark, input_paths, report_folder, quarantine_path)
    return export_report(spark, report_folder, destination, files)


def deduplicate_reports(lines: DataFrame) -> DataFrame:
    """Deduplicate archived report rows, adding each row's occurrence count and first and last landing times."""
    return (
        archive.decode(lines)
        .groupBy(*REPORT_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def compact_archive(lines: DataFrame, destination: str, files: int) -> DataFrame:
    """Compact the report folder's lines into ``files`` CSV files, dropping duplicates appended by reruns."""
    reports = materialize(deduplicate_reports(lines))
    append_csv(reports.select(*REPORT_COLUMNS).repartition(files), destination)
    return reports


def mask_report(reports: DataFrame, salt: str) -> DataFrame:
    """Mask all but the first character of each name and replace ID numbers with salted SHA-256 tokens.

    Tokens are deterministic, so rows can still be grouped by person. The ID number space is small enough to
    brute-force, so the salt must be kept secret.
    """

    def mask_if_non_empty(col_name: str, masked_value: Column) -> Column:
        return F.when(is_non_empty(col_name), masked_value).otherwise(F.col(col_name))

    masked_name = F.concat(
        F.substring("realName", 1, 1), F.repeat(F.lit("*"), F.length("realName") - 1)
    )
    id_token = F.sha2(F.concat(F.lit(salt), "idCard"), 256)
    masked = reports.select(
        mask_if_non_empty("realName", masked_name),
        mask_if_non_empty("idCard", id_token),
        *REPORT_FEATURES
    )
    return masked.toDF(*MASKED_REPORT_SCHEMA.names)


def export_masked(
    spark: SparkSession, source: str, destination: str, salt: str
) -> None:
    """Mask each non-blank line of a report folder with :func:`mask_report` and append it to a CSV folder.

    Incomplete or incorrectly quoted records become all-null rows, because their PII could be in any field.
    """
    if not salt:
        raise ValueError(
            "without a salt, the tokens would give the identity numbers away"
        )
    append_csv(
        mask_report(
            archive.decode_physical_lines(archive.read_folder(spark, source)), salt
        ),
        destination,
    )
