"""Stream-stream joins between feeds and stream-static joins against the archive."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskfeeds.functions.values import null_if_empty
from riskfeeds.operators import records, validation
from riskfeeds.operators.joins import lookup_join, prefilter_by_keys
from riskfeeds.providers import archive, tz
from riskfeeds.providers.feeds import (
    BR_INTENT,
    BR_SPECIAL_LIST,
    RESPONSE_FEEDS,
    Feed,
    PerProvider,
)
from riskfeeds.schemas import REPORT_COLUMNS, REPORT_FEATURES, struct_type
from riskfeeds.sources import landing
from riskfeeds.sources.commits import CommitPartitionedTable
from riskfeeds.sources.scratch import materialize
from riskfeeds.streaming.runner import Query, Schedule, append_table, for_each_batch
from riskfeeds.streaming.staging import Source
from riskfeeds.streaming.timed_join import IntervalJoin, drop_spurious_unmatched_rows


def start_report(
    spark: SparkSession,
    tables: PerProvider[str],
    output: str,
    quarantine: str,
    schedule: Schedule,
    within: timedelta = timedelta(hours=24),
) -> list[Query]:
    """Append report rows joining each JA line to the applicant's TZ and BR lines that landed ``within`` of it."""

    def validate_with_join_key(feed: Feed, lines: DataFrame) -> DataFrame:
        return feed.check(lines).withColumn("key", F.col("idCard"))

    sources = {
        feed.name: Source(table, partial(validate_with_join_key, feed))
        for feed, table in zip(RESPONSE_FEEDS, tables)
    }
    line_ids = [
        F.col(f"{feed.name}.line_id").alias(f"{feed.provider}_line_id")
        for feed in RESPONSE_FEEDS
    ]
    column_paths = {
        name: f"{feed.name}.{name}" for feed in RESPONSE_FEEDS for name in feed.columns
    }

    def start_sink(joined_df: DataFrame, join_schedule: Schedule) -> StreamingQuery:
        return append_table(
            joined_df.select(*line_ids, *map(column_paths.get, REPORT_COLUMNS)),
            output,
            join_schedule,
        )

    return IntervalJoin(spark, sources, within, quarantine, schedule).start(start_sink)


def start_intent_checks(
    spark: SparkSession,
    intent_table: str,
    special_table: str,
    output: str,
    quarantine: str,
    schedule: Schedule,
    within: timedelta = timedelta(hours=6),
) -> list[Query]:
    """Left join loan intents to special-list checks of the same call that landed at most ``within`` apart.

    Results are appended to ``output``. An unmatched intent is emitted with nulls once both feeds' watermarks
    have passed its join interval.
    """
    intent_alias = BR_INTENT.name
    check_alias = BR_SPECIAL_LIST.name
    intent_fields = ("swift_number", "rs_product_name", "rs_Rule_decision")
    output_table = CommitPartitionedTable(spark, output)

    def validate_with_join_key(fields: tuple[str, ...], lines: DataFrame) -> DataFrame:
        parsed_df = records.parse(lines, struct_type(*fields))
        return validation.check(
            parsed_df, ["record.*", null_if_empty("record.swift_number").alias("key")]
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_df = drop_spurious_unmatched_rows(
            batch_df, intent_alias, check_alias
        ).select(
            F.col(f"{intent_alias}.line_id").alias("intent_line_id"),
            F.col(f"{check_alias}.line_id").alias("special_line_id"),
            *(f"{intent_alias}.{field}" for field in intent_fields),
            f"{check_alias}.flag_specialList_c",
        )
        output_table.commit(batch_id, output_df.write.parquet)

    def start_sink(joined_df: DataFrame, join_schedule: Schedule) -> StreamingQuery:
        return for_each_batch(joined_df, write_batch, join_schedule)

    sources = {
        intent_alias: Source(
            intent_table, partial(validate_with_join_key, intent_fields)
        ),
        check_alias: Source(
            special_table,
            partial(validate_with_join_key, ("swift_number", "flag_specialList_c")),
        ),
    }
    return IntervalJoin(spark, sources, within, quarantine, schedule).start(
        start_sink, how="left"
    )


def start_profile_enrichment(
    spark: SparkSession,
    payload_table: str,
    archive_lines: DataFrame,
    output: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Append each TZ payload's scores, enriched with features from the applicant's latest archived report, if any.

    The archive is deduplicated to one row per applicant at startup and is not refreshed until the next start.
    """
    latest_reports_df = materialize(
        archive.get_latest_reports(archive_lines).select(
            F.col("idCard").alias("applicant"),
            F.col("landed_at").alias("archived_at"),
            *REPORT_FEATURES,
        )
    )
    field_paths = ("data.basic_info.idcard", "data.score_s", "data.score_l")
    profiles_df = (
        tz.decode(
            landing.stream_table(spark, payload_table, schedule.max_files),
            *field_paths,
            enveloped=False,
        )
        .where(F.col("data.basic_info").isNotNull())
        .select("line_id", *field_paths)
    )
    output_table = CommitPartitionedTable(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = lookup_join(
            batch_df,
            prefilter_by_keys(latest_reports_df, batch_df, "applicant"),
            "applicant",
            how="left",
        )
        output_table.commit(batch_id, enriched_df.drop("applicant").write.parquet)

    return for_each_batch(
        profiles_df.withColumn("applicant", null_if_empty("idcard")),
        write_batch,
        schedule,
    )
