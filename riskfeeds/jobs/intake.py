"""Validate, route and deduplicate landed lines before the report or a stream reads them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskfeeds.functions.json_text import json_entries
from riskfeeds.functions.values import null_if_empty
from riskfeeds.operators import records, validation
from riskfeeds.operators.selection import LANDING_ORDER
from riskfeeds.providers.feeds import FEEDS, Feed
from riskfeeds.schemas import TEXT, map_type
from riskfeeds.session import overridden
from riskfeeds.sources import landing
from riskfeeds.sources.scratch import materialize, release

QUARANTINED_LINE_SCHEMA = StructType([*landing.LANDING_SCHEMA]).add("reason", TEXT)

# Codec for materialized tables containing raw line text, which is twice as large with Parquet's default codec.
_TEXT_CODEC = "zstd"

# Top-level key patterns that identify each provider's record shapes. The first match wins.
_ENVELOPES = {"envelope": "idCard|realName|mobile", "short_envelope": "code|msg|data"}
_SHAPE_KEYS = {
    "ja": {**_ENVELOPES, "payload": "ISPNUM|RSL|ECL"},
    "tz": {**_ENVELOPES, "payload": "mb_infos|basic_info|report_info"},
    "br": {"nested": "idCard|ApplyLoanStr|RiskStrategy", "flat": "als_.*|rs_.*"},
}

# Allow one open writer per provider and shape, so tasks avoid sorting (and spilling) by partition columns.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def append_quarantine(validated: DataFrame, feed: Feed, quarantine_path: str) -> None:
    """Append invalid lines, unchanged and with their rejection reasons, to the feed's quarantine."""
    validation.rejected(validated).write.mode("append").parquet(
        get_quarantine_path(feed, quarantine_path)
    )


def get_quarantine_path(feed: Feed, quarantine_path: str) -> str:
    """Return the path of a feed's partition in the quarantine folder."""
    return f"{quarantine_path}/feed={feed.name}"


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Read the lines quarantined by batch and streaming jobs, each with its ``feed`` and ``reason``."""
    schema = StructType([*QUARANTINED_LINE_SCHEMA]).add("feed", TEXT)
    feed = F.coalesce(
        "feed",
        null_if_empty(F.regexp_extract("_metadata.file_path", r".*/feed=(\w+)/", 1)),
    )
    lines = spark.read.schema(schema).parquet(quarantine_path, recursiveFileLookup=True)
    return lines.select(feed.alias("feed"), *QUARANTINED_LINE_SCHEMA.names)


def quarantine_invalid_lines(
    feed: Feed,
    lines: DataFrame,
    valid_path: str,
    quarantine_path: str,
    compressed: bool = False,
) -> None:
    """Append valid lines to the text folder ``valid_path`` and invalid lines to the quarantine, both unchanged.

    If ``compressed`` is set, valid lines are written as gzip files.
    """
    validated = materialize(
        feed.check(lines).select(*QUARANTINED_LINE_SCHEMA.names),
        compression=_TEXT_CODEC,
    )
    append_quarantine(validated, feed, quarantine_path)
    landing.write_folder(
        validated.where(F.col("reason").isNull()), valid_path, compressed=compressed
    )
    release(validated)


def with_shape(lines: DataFrame, provider: str) -> DataFrame:
    """Add a ``shape`` column that classifies a provider's lines by their top-level keys with non-null values."""
    non_null_keys = F.filter(
        json_entries(F.col("record")), lambda entry: entry["value"].isNotNull()
    )["key"]

    def has_matching_key(pattern: str) -> Column:
        return F.exists("keys", lambda key: key.rlike(rf"(?s)\A(?:{pattern})\z"))

    shape = F.when(F.col("keys").isNull(), "malformed")
    for name, pattern in _SHAPE_KEYS[provider].items():
        shape = shape.when(has_matching_key(pattern), name)
    parsed = records.parse(lines, map_type()).withColumn("keys", non_null_keys)
    return parsed.select(*lines.columns, shape.otherwise("unknown").alias("shape"))


def route_by_shape(
    feeds: Mapping[str, DataFrame], output_path: str, compressed: bool = False
) -> DataFrame:
    """Append every line, unchanged, to ``output_path/provider=<p>/shape=<s>`` and return each line's partition.

    The report reads envelopes and nested records, the cleaners read payloads and flat records, and each
    would reject or misparse the other's shape. If ``compressed`` is set, gzip files are written.
    """
    classified = {
        name: with_shape(lines, FEEDS[name].provider).withColumn(
            "provider", F.lit(FEEDS[name].provider)
        )
        for name, lines in feeds.items()
    }
    routed = materialize(
        records.union_labelled("feed", classified), compression=_TEXT_CODEC
    )
    with overridden(routed.sparkSession, _CONCURRENT_WRITER_CONF):
        landing.write_folder(
            routed, output_path, by=("provider", "shape"), compressed=compressed
        )
    return routed.select("feed", "line_id", "provider", "shape")


def get_first_deliveries(lines: DataFrame) -> DataFrame:
    """Return the first delivery of each distinct line, with its delivery count and last landing time.

    Lines are grouped by SHA-256, so each task shuffles one digest per distinct line instead of the full text.
    """
    return (
        lines.groupBy(F.unhex(F.sha2("line", 256)))
        .agg(
            F.min(F.struct(*LANDING_ORDER)).alias("earliest"),
            F.count("*").alias("deliveries"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .select(
            "earliest.line_id", "earliest.landed_at", "deliveries", "last_landed_at"
        )
    )


def write_deduplicated_lines(
    lines: DataFrame, output_path: str, compressed: bool = False
) -> None:
    """Append the distinct lines to a folder. Each task deduplicates map-side before the shuffle.

    If ``compressed`` is set, gzip files are written.
    """
    landing.write_folder(
        lines.select("line").distinct(), output_path, compressed=compressed
    )
