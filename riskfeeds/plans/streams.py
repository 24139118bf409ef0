"""Plans that replay the landing tables through a streaming job, with a restart midway, and read its output."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds.jobs.intake import read_quarantine
from riskfeeds.operators import records, validation
from riskfeeds.plans.inputs import read_archive_lines, read_feed
from riskfeeds.providers import tz
from riskfeeds.providers.feeds import (
    BR_INTENT,
    BR_RESPONSES,
    BR_SPECIAL_LIST,
    JA_PAYLOADS,
    RESPONSE_FEEDS,
    STREAM_FEEDS,
    TZ_PAYLOADS,
    Feed,
    PerProvider,
)
from riskfeeds.sources import landing
from riskfeeds.sources.scratch import new_scratch_path
from riskfeeds.streaming import alerts, cleaning, joins, live_tables, runner
from riskfeeds.streaming.landing_stream import start_landing
from riskfeeds.streaming.replay import replay

# Longer than any session gap or join time bound, so that all pending state is flushed.
_WATERMARK_ADVANCE = timedelta(days=7)


class _Replay:
    """Input data and scratch directories for a single replay of the given feeds."""

    def __init__(self, spark: SparkSession, tables: str, *feeds: Feed):
        work_dir = new_scratch_path(spark, "replay")
        self._spark = spark
        self.history = {
            f"{work_dir}/landing/{feed.name}": read_feed(spark, tables, feed)
            for feed in feeds
        }
        self.sources = list(self.history)
        self.output = f"{work_dir}/output"
        self.set_aside = f"{work_dir}/set-aside"
        self.quarantine = f"{work_dir}/quarantine"
        self.schedule = runner.Schedule(f"{work_dir}/checkpoint", every=None)

    def as_tables(
        self, start: Callable, then_quiet_for: timedelta | None = None
    ) -> None:
        replay(self._spark, self.history, start, then_quiet_for=then_quiet_for)

    def as_text(self, start: Callable) -> None:
        replay(
            self._spark,
            self.history,
            start,
            land=partial(landing.write_folder, compressed=True),
        )

    def output_rows(self) -> DataFrame:
        return self._spark.read.parquet(self.output).drop("commit")


def clean_all_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """Run the streaming application on all four feeds and union the cleaned records as columns c1 to c10."""
    cleaned_dfs, _ = _clean_feeds(spark, tables, STREAM_FEEDS)
    positional_dfs = {
        name: df.toDF(*(f"c{index + 1}" for index in range(len(df.columns))))
        for name, df in cleaned_dfs.items()
    }
    return records.union_labelled("feed", positional_dfs)


def run_streams(spark: SparkSession, tables: str) -> DataFrame:
    """Run the streaming application and count lines by feed and outcome (cleaned, or the quarantine reason)."""
    cleaned_dfs, quarantine_path = _clean_feeds(spark, tables, STREAM_FEEDS)
    cleaned_outcomes = {
        name: df.select(F.lit("cleaned").alias("outcome"))
        for name, df in cleaned_dfs.items()
    }
    quarantined_df = read_quarantine(spark, quarantine_path).select(
        "feed", F.col("reason").alias("outcome")
    )
    outcomes_df = records.union_labelled("feed", cleaned_outcomes).unionByName(
        quarantined_df
    )
    return outcomes_df.groupBy("feed", "outcome").agg(F.count("*").alias("lines"))


def clean_ja_carrier(spark: SparkSession, tables: str) -> DataFrame:
    """Stream JA payloads and return the cleaned phone carriers and locations."""
    return _clean_feed(spark, tables, JA_PAYLOADS)


def clean_tz_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Stream TZ payloads and return the cleaned scores and personal details."""
    return _clean_feed(spark, tables, TZ_PAYLOADS).withColumns(
        {name: F.col(name).cast("int") for name in tz.SCORES}
    )


def clean_br_intent(spark: SparkSession, tables: str) -> DataFrame:
    """Stream BR flat intent records and return the cleaned application metrics and strategy fields."""
    return _clean_feed(spark, tables, BR_INTENT)


def clean_br_special_list(spark: SparkSession, tables: str) -> DataFrame:
    """Stream BR special-list checks and return the five cleaned fields of each."""
    return _clean_feed(spark, tables, BR_SPECIAL_LIST)


def stream_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally ingest the special-list feed's files into a landing table and return its raw lines."""
    run = _Replay(spark, tables, BR_SPECIAL_LIST)
    run.as_text(lambda: start_landing(spark, *run.sources, run.output, run.schedule))
    return landing.read_table(spark, run.output).select("line")


def append_stream_text(spark: SparkSession, tables: str) -> DataFrame:
    """Append a stream of valid special-list checks to a text sink and read the output back."""
    run = _Replay(spark, tables, BR_SPECIAL_LIST)

    def start_query():
        valid_df = validation.select_valid(
            BR_SPECIAL_LIST.check(landing.stream_folder(spark, *run.sources))
        )
        return runner.append_text(
            valid_df.select(*BR_SPECIAL_LIST.columns), run.output, run.schedule
        )

    run.as_text(start_query)
    return cleaning.read_cleaned(spark, BR_SPECIAL_LIST, run.output)


def stream_customer_report(spark: SparkSession, tables: str) -> DataFrame:
    """Emit a report row as soon as all three responses have landed within a day of the JA response."""
    run = _Replay(spark, tables, *RESPONSE_FEEDS)
    sources = PerProvider(*run.sources)
    run.as_tables(
        lambda: joins.start_report(
            spark, sources, run.output, run.quarantine, run.schedule
        )
    )
    return run.output_rows()


def stream_intent_special_join(spark: SparkSession, tables: str) -> DataFrame:
    """Left join loan intents to the special-list checks that arrive within six hours."""
    run = _Replay(spark, tables, BR_INTENT, BR_SPECIAL_LIST)
    start_query = partial(
        joins.start_intent_checks,
        spark,
        *run.sources,
        run.output,
        run.quarantine,
        run.schedule,
    )
    run.as_tables(start_query, _WATERMARK_ADVANCE)
    return run.output_rows()


def stream_profile_enrichment(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich incoming TZ scores with the applicant's latest archived report."""
    run = _Replay(spark, tables, TZ_PAYLOADS)
    archive_df = read_archive_lines(spark, tables)
    start_query = partial(
        joins.start_profile_enrichment,
        spark,
        *run.sources,
        archive_df,
        run.output,
        run.schedule,
    )
    replay(spark, run.history, start_query, fit_partitions=False)
    return run.output_rows()


def stream_special_list_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Emit one alert per call with a special-list hit, deduplicating redelivered results."""
    run = _Replay(spark, tables, BR_SPECIAL_LIST)
    run.as_tables(
        lambda: alerts.start_special_list_alerts(
            spark, *run.sources, run.output, run.schedule
        )
    )
    return run.output_rows()


def stream_inquiry_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """Detect bursts of three or more BR inquiries for the same applicant."""
    run = _Replay(spark, tables, BR_RESPONSES)
    start_query = partial(
        alerts.start_inquiry_bursts,
        spark,
        *run.sources,
        run.output,
        run.quarantine,
        run.schedule,
    )
    run.as_tables(start_query, _WATERMARK_ADVANCE)
    return run.output_rows()


def stream_profile_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert each applicant's latest TZ scores from the stream and return the resulting table."""
    run = _Replay(spark, tables, TZ_PAYLOADS)
    profiles = live_tables.ApplicantProfiles(spark, run.output)
    run.as_tables(lambda: profiles.start(*run.sources, run.schedule))
    return profiles.read()


def stream_decision_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the rule reject rate per product over 24-hour windows that slide every six hours."""
    run = _Replay(spark, tables, BR_INTENT)
    windows = live_tables.DecisionWindows(spark, run.output)
    run.as_tables(lambda: windows.start(*run.sources, run.schedule))
    return windows.read()


def stream_score_days(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily TZ score statistics by event time; late reports are counted and written separately."""
    run = _Replay(spark, tables, TZ_PAYLOADS)
    daily_stats = live_tables.DailyScoreStats(spark, run.output)
    run.as_tables(
        lambda: daily_stats.start(
            *run.sources, run.set_aside, run.quarantine, run.schedule
        )
    )
    return daily_stats.read()


def _clean_feeds(
    spark: SparkSession, tables: str, feeds: Sequence[Feed]
) -> tuple[dict[str, DataFrame], str]:
    """Run the cleaning streams and return the cleaned records by feed name, plus the quarantine path."""
    run = _Replay(spark, tables, *feeds)
    source_paths = dict(zip(feeds, run.sources))
    run.as_text(
        lambda: cleaning.start_cleaners(
            spark, source_paths, run.output, run.quarantine, run.schedule
        )
    )
    cleaned_dfs = {
        feed.name: cleaning.read_cleaned(spark, feed, f"{run.output}/{feed.name}")
        for feed in feeds
    }
    return cleaned_dfs, run.quarantine


def _clean_feed(spark: SparkSession, tables: str, feed: Feed) -> DataFrame:
    cleaned_dfs, _ = _clean_feeds(spark, tables, [feed])
    return cleaned_dfs[feed.name]
