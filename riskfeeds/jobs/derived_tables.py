"""Write tables derived from provider responses: feature history, backfills and sketches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskfeeds.analytics import report_views, sketches
from riskfeeds.functions.csv_text import to_csv_line
from riskfeeds.providers import br
from riskfeeds.schemas import BR_INTENT_COLUMNS
from riskfeeds.sources.scratch import materialize, write_and_read


def write_br_history(br_lines: DataFrame, path: str) -> DataFrame:
    """Write each applicant's BR feature history to a new Parquet table and return it."""
    return write_and_read(report_views.build_br_feature_history(br_lines), path)


def backfill_intents(br_lines: DataFrame, folder: str) -> DataFrame:
    """Backfill the intent cleaner's output for these calls and return the appended rows with their line ids.

    The cleaner reads only flat keys, so it would produce all nulls for a nested response. ``folder`` must not
    be a streaming sink directory, which only accepts commits from its own stream.
    """
    intents = materialize(br.flatten_to_intents(br_lines))
    intents.select(to_csv_line(BR_INTENT_COLUMNS)).write.mode("append").text(folder)
    return intents


def append_applicant_sketches(feeds: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Append applicant sketches for a batch of new lines to a table and return the full table.

    :func:`riskfeeds.analytics.sketches.estimate_distinct_applicants` merges them, even if a month has several.
    """
    return write_and_read(sketches.build_applicant_sketches(feeds), path, mode="append")
