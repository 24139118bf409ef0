"""Streaming alerts for special-list hits and bursts of inquiries about an applicant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskfeeds.functions.values import null_if_empty, is_non_empty
from riskfeeds.operators import records, validation
from riskfeeds.operators.selection import LANDING_ORDER
from riskfeeds.providers import br
from riskfeeds.providers.feeds import BR_RESPONSES
from riskfeeds.schemas import BR_RESPONSE, prune_schema
from riskfeeds.session import overridden
from riskfeeds.sources import landing
from riskfeeds.sources.commits import CommitPartitionedTable
from riskfeeds.streaming.runner import (
    EVENT_TIME,
    Schedule,
    append_table,
    for_each_batch,
)
from riskfeeds.streaming.staging import Source, StagedFeeds

_ALERT_KEYS = ("swift_number", "rs_strategy_id", "rs_product_name")
# Merge sessions within each partition first to reduce shuffle volume for hot applicant keys.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_special_list_alerts(
    spark: SparkSession, table: str, output: str, schedule: Schedule
) -> StreamingQuery:
    """Append one alert per call that matches the special list, using its earliest hit.

    Subsequent hits are deduplicated with no time limit, so the state store retains a row for every alert. A hit
    without a swift number cannot be deduplicated and produces its own alert.

    Each micro-batch reads all available files, ignoring ``schedule.max_files``: the earliest hit may be in any
    file of a delivery, and only hits are retained after the scan.
    """
    lines = landing.stream_table(spark, table)
    hits_df = (
        records.extract_keys(lines, [*_ALERT_KEYS, "flag_specialList_c"])
        .where(F.col("flag_specialList_c") == br.LISTED)
        .withColumn("batch_time", F.current_timestamp())
    )
    # dropDuplicates would shuffle every hit and keep an arbitrary one; aggregating selects the earliest.
    # current_timestamp() is constant within a micro-batch, so a call is new if all its hits share one batch_time.
    alerts_df = (
        hits_df.groupBy(
            null_if_empty("swift_number").alias("call"),
            F.when(~is_non_empty("swift_number"), F.col("line_id")).alias("lone_line"),
        )
        .agg(
            F.min(F.struct(*LANDING_ORDER, *_ALERT_KEYS)).alias("hit"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .where("is_new")
        .select("hit.line_id", "hit.landed_at", *(f"hit.{key}" for key in _ALERT_KEYS))
    )
    output_table = CommitPartitionedTable(spark, output)
    return for_each_batch(
        alerts_df,
        lambda df, batch_id: output_table.commit(batch_id, df.write.parquet),
        schedule,
        "update",
    )


def start_inquiry_bursts(
    spark: SparkSession,
    table: str,
    output: str,
    quarantine: str,
    schedule: Schedule,
    gap: str = "6 hours",
    min_lines: int = 3,
) -> list[StreamingQuery]:
    """Sessionize BR responses per applicant by ``gap`` and append closed sessions of at least ``min_lines`` rows."""
    staged_feeds = StagedFeeds(
        spark,
        {BR_RESPONSES.name: Source(table, _validate_inquiries)},
        quarantine,
        schedule,
    )
    staged_feeds.catch_up()
    # Prevent predicate pushdown, which would drop heartbeats before they could advance the watermark.
    bursts_df = (
        records.evaluate_once(
            staged_feeds.stream(BR_RESPONSES.name), "is_named", is_non_empty("idCard")
        )
        .where("is_named")
        .groupBy("idCard", F.session_window(EVENT_TIME, gap))
        .agg(
            F.min("landed_at").alias("first_at"),
            F.max("landed_at").alias("last_at"),
            F.count("*").alias("lines"),
            F.count_if(F.col("decision") == br.REJECT).alias("rejected"),
        )
        .where(F.col("lines") >= min_lines)
        .drop("session_window")
    )
    with overridden(spark, _MERGE_BEFORE_SHUFFLE):
        return [
            append_table(bursts_df, output, schedule.part("sessions")),
            *staged_feeds.follow(),
        ]


def _validate_inquiries(lines: DataFrame) -> DataFrame:
    parsed_df = records.parse(
        lines,
        prune_schema(BR_RESPONSE, "idCard", br.FINAL_DECISION),
        encoded=br.ENCODED_FIELDS,
    )
    return validation.check(
        parsed_df,
        [
            "record.idCard",
            br.normalise_decision(f"record.{br.FINAL_DECISION}").alias("decision"),
        ],
    )
