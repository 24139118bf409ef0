"""Build the customer report: eight risk features from three providers, joined on ID number.

Join keys must match exactly. A null ``idCard`` never matches, ``""`` is a valid key, and an ID number
with ``a``, ``b`` and ``c`` valid lines in the three feeds produces ``a * b * c`` rows.
"""

from pyspark.sql import DataFrame, SparkSession

from riskfeeds.jobs.intake import append_quarantine
from riskfeeds.operators import validation
from riskfeeds.operators.joins import salted_join
from riskfeeds.providers.feeds import (
    RESPONSE_FEEDS,
    Feed,
    PerProvider,
    extract_valid_features,
)
from riskfeeds.schemas import REPORT_COLUMNS
from riskfeeds.session import map_concurrently
from riskfeeds.sources import landing
from riskfeeds.sources.csv_files import append_csv
from riskfeeds.sources.scratch import materialize


def run_report(
    spark: SparkSession,
    input_paths: PerProvider[str],
    output_path: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Build the report from three folders of JSON lines and append it to ``output_path`` as headerless CSV.

    Without a ``quarantine_path`` the run fails fast: the first invalid line raises
    :class:`~riskfeeds.operators.validation.InvalidLineError` and nothing is published. Leading and trailing
    spaces are trimmed in the CSV; the returned rows keep the providers' original values.
    """

    def extract_features(feed_and_folder: tuple[Feed, str]) -> DataFrame:
        feed, folder = feed_and_folder
        validated = feed.check(landing.read_folder(spark, folder))
        if quarantine_path is None:
            with validation.raising_invalid_line():
                return materialize(validation.require_valid(validated, feed.name))
        validated = materialize(validation.clear_valid_raw_text(validated))
        append_quarantine(validated, feed, quarantine_path)
        return validation.select_valid(validated)

    report = join_features(
        PerProvider(
            *map_concurrently(spark, extract_features, zip(RESPONSE_FEEDS, input_paths))
        )
    )
    append_csv(report, output_path, strip=True)
    return report


def build_customer_report(responses: PerProvider[DataFrame]) -> DataFrame:
    """Build the report from the valid response lines without publishing it."""
    return join_features(materialize_features(responses))


def materialize_features(responses: PerProvider[DataFrame]) -> PerProvider[DataFrame]:
    """Extract the report fields from valid lines and materialize them for reuse."""
    return PerProvider(
        *map_concurrently(
            responses.ja.sparkSession, materialize, extract_valid_features(responses)
        )
    )


def join_features(features: PerProvider[DataFrame]) -> DataFrame:
    """Join the providers' materialized feature tables into report rows."""
    join_inputs = [
        df.select("line_id", *feed.columns)
        for feed, df in zip(RESPONSE_FEEDS, features)
    ]
    return salted_join(join_inputs, "idCard").select(*REPORT_COLUMNS)
