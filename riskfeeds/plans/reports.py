"""Plans that build, store and export the customer report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds.analytics import report_views
from riskfeeds.functions.times import month_of
from riskfeeds.jobs import derived_tables, export, intake, report
from riskfeeds.jobs.incremental_report import IncrementalReport
from riskfeeds.jobs.report_table import ReportTable
from riskfeeds.operators.joins import salted_join
from riskfeeds.operators.validation import InvalidLineError
from riskfeeds.plans import inputs
from riskfeeds.providers import archive
from riskfeeds.providers.feeds import (
    BR_RESPONSES,
    JA_RESPONSES,
    RESPONSE_FEEDS,
    TZ_RESPONSES,
    Feed,
    PerProvider,
)
from riskfeeds.schemas import JA_FEATURES, REPORT, TZ_FEATURES
from riskfeeds.session import map_concurrently
from riskfeeds.sources import filesystem, landing
from riskfeeds.sources.csv_files import read_csv
from riskfeeds.sources.scratch import materialize, new_scratch_path

DEMO_SALT = "demo-salt:"

# Pre-aggregate each view by join key so duplicate keys multiply counts instead of fanning out rows.
PAIRS_BY_REPAYMENT_LEVEL = r"""
WITH ja_keys AS (SELECT idCard, count(*) AS lines FROM ja GROUP BY idCard),
tz_keys AS (SELECT idCard, ave_repay_amount_level, count(*) AS lines FROM tz GROUP BY ALL),
night_keys AS (
    SELECT DISTINCT idCard FROM br WHERE int(regexp_substr(m12_night_allnum_str, r'\A[0-9]{1,9}\z')) > 0
)
SELECT
    ave_repay_amount_level,
    sum(ja_keys.lines * tz_keys.lines) AS pairs,
    count(*) AS id_cards,
    count(night_keys.idCard) AS id_cards_with_nights
FROM ja_keys
JOIN tz_keys ON tz_keys.idCard = ja_keys.idCard
LEFT JOIN night_keys ON night_keys.idCard = ja_keys.idCard
GROUP BY ave_repay_amount_level
"""


def customer_report(spark: SparkSession, tables: str) -> DataFrame:
    """Run the batch job that builds the ten-column report from three raw response directories and appends it as CSV."""
    work_dir = new_scratch_path(spark, "report")
    return report.run_report(
        spark,
        inputs.write_response_folders(spark, tables),
        f"{work_dir}/report",
        f"{work_dir}/quarantine",
    )


def customer_report_fail_fast(spark: SparkSession, tables: str) -> DataFrame:
    """Run the strict batch job on the raw feeds, then on their valid lines, and return each attempt's outcome."""
    work_dir = new_scratch_path(spark, "strict-report")
    output_dir = f"{work_dir}/report"
    filesystem.make_folder(spark, output_dir)

    def count_published_rows() -> int:
        return archive.read_folder(spark, output_dir).count()

    def run_attempt(name: str, input_dirs: PerProvider[str]) -> DataFrame:
        initial_count = count_published_rows()
        aborted = False
        try:
            report.run_report(spark, input_dirs, output_dir)
        except InvalidLineError:
            aborted = True
        outcome_sql = (
            "SELECT :name AS attempt, :aborted AS aborted, bigint(:added) AS rows_added"
        )
        return spark.sql(
            outcome_sql,
            {
                "name": name,
                "aborted": aborted,
                "added": count_published_rows() - initial_count,
            },
        )

    raw_dirs = inputs.write_response_folders(spark, tables)

    def clean_feed(feed: Feed) -> str:
        accepted_dir = f"{work_dir}/repaired/{feed.name}"
        lines_df = landing.read_folder(spark, raw_dirs.by_feed()[feed.name])
        intake.quarantine_invalid_lines(
            feed, lines_df, accepted_dir, f"{work_dir}/quarantine", compressed=True
        )
        return accepted_dir

    raw_outcome_df = run_attempt("raw", raw_dirs)
    return raw_outcome_df.union(
        run_attempt(
            "repaired",
            PerProvider(*map_concurrently(spark, clean_feed, RESPONSE_FEEDS)),
        )
    )


def join_ja_tz(spark: SparkSession, tables: str) -> DataFrame:
    """Run the report's first join, returning every pair of valid JA and TZ rows with the same ID number."""
    feature_dfs = (
        feed.valid(inputs.read_feed(spark, tables, feed))
        for feed in (JA_RESPONSES, TZ_RESPONSES)
    )
    joined_df = salted_join(map_concurrently(spark, materialize, feature_dfs), "idCard")
    return joined_df.select("realName", "idCard", *JA_FEATURES, *TZ_FEATURES)


def join_br(spark: SparkSession, tables: str) -> DataFrame:
    """Run both report joins directly on the landing tables without publishing the result."""
    return report.build_customer_report(inputs.read_responses(spark, tables))


def sql_over_features(spark: SparkSession, tables: str) -> DataFrame:
    """Count joined pairs per repayment level with an ad hoc SQL query on the ja, tz and br views."""
    return report_views.query_features(
        inputs.read_responses(spark, tables), PAIRS_BY_REPAYMENT_LEVEL
    )


def customer_report_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest report row for each applicant, even if a provider's response is missing."""
    return report_views.build_latest_report(inputs.read_responses(spark, tables))


def customer_report_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Build a point-in-time report of the applicant's data as of each BR response's landing time."""
    return report_views.build_point_in_time_report(inputs.read_responses(spark, tables))


def customer_report_incremental(spark: SparkSession, tables: str) -> DataFrame:
    """Build the report incrementally, one run per calendar month, and tag each row with its run month."""
    response_dfs = inputs.read_responses(spark, tables)
    store = IncrementalReport(spark, new_scratch_path(spark, "incremental-report"))
    for _, cutoff in inputs.get_landing_month_ranges(response_dfs):
        store.run(response_dfs, cutoff)
    report_df = store.read().withColumn(
        "last_day", F.date_sub(F.col("run_until").cast("date"), 1)
    )
    return report_df.select(*REPORT.names, month_of("last_day").alias("run_month"))


def report_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Load the archive into a table keyed by applicant, upsert the latest report and return the result."""
    table = ReportTable(spark, new_scratch_path(spark, "report-table"))
    table.create(inputs.read_archive_lines(spark, tables))
    table.merge(
        report_views.build_latest_report(
            inputs.read_responses(spark, tables), complete_only=True
        )
    )
    return table.read()


def br_feature_history(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the history of each applicant's BR features."""
    return derived_tables.write_br_history(
        inputs.read_feed(spark, tables, BR_RESPONSES),
        new_scratch_path(spark, "history"),
    )


def export_report(spark: SparkSession, tables: str) -> DataFrame:
    """Export the report directory as a single file and read it back."""
    source_dir = inputs.write_scratch_folder(inputs.read_archive_lines(spark, tables))
    return export.export_report(spark, source_dir, new_scratch_path(spark, "export"))


def report_append_and_export(spark: SparkSession, tables: str) -> DataFrame:
    """Run the daily cycle: append a new report to the archive and export all reports as a single file."""
    work_dir = new_scratch_path(spark, "daily-cycle")
    report_dir = inputs.write_scratch_folder(inputs.read_archive_lines(spark, tables))
    input_dirs = inputs.write_response_folders(spark, tables)
    return export.run_daily_cycle(
        spark, input_dirs, report_dir, f"{work_dir}/export", f"{work_dir}/quarantine"
    )


def compact_report_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Compact the report archive, removing duplicates appended by reruns, and return each row with its copy count."""
    output_dir = new_scratch_path(spark, "compacted")
    num_files = spark.sparkContext.defaultParallelism
    return export.compact_archive(
        inputs.restore_archive(spark, tables), output_dir, num_files
    )


def masked_report_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export the archive with masked names and tokenized ID numbers, using a demo salt."""
    output_dir = new_scratch_path(spark, "masked-report")
    export.export_masked(
        spark,
        inputs.write_scratch_folder(inputs.read_archive_lines(spark, tables)),
        output_dir,
        DEMO_SALT,
    )
    return read_csv(spark, output_dir, export.MASKED_REPORT_SCHEMA)
