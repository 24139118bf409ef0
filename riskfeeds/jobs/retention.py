"""Data retention job: purge applicants who have not been seen since a cutoff from all tables.

Each line is attributed to the person it identifies. BR's flat records have no ID number, so they are attributed to
everyone identified in a response to the same call. ID matching ignores surrounding spaces and ASCII case.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfeeds.functions.csv_text import parse_csv_line
from riskfeeds.functions.times import time_literal
from riskfeeds.functions.values import ascii_upper, null_if_empty
from riskfeeds.operators import records
from riskfeeds.operators.joins import lookup_join
from riskfeeds.providers.feeds import (
    BR_INTENT,
    BR_RESPONSES,
    BR_SPECIAL_LIST,
    FEEDS,
    TZ_PAYLOADS,
)
from riskfeeds.schemas import REPORT, TZ_PAYLOAD, prune_schema, struct_type
from riskfeeds.session import map_concurrently
from riskfeeds.sources.scratch import materialize, write_and_read

ARCHIVE = "report_archive"
PII_TABLES = (*FEEDS, ARCHIVE, "manual_responses")

_FLAT_FEEDS = (BR_INTENT.name, BR_SPECIAL_LIST.name)


def purge(
    tables: Mapping[str, DataFrame], cutoff: datetime, retained_path: str, log_path: str
) -> DataFrame:
    """Write the result of :func:`find_lines_to_purge` to a new table at ``log_path`` and return it.

    All other lines are copied unchanged to new landing tables at ``retained_path/<name>.parquet``. Replacing the
    original tables is left to their owner.
    """
    purge_log = write_and_read(find_lines_to_purge(tables, cutoff), log_path)

    def write_retained(name: str) -> None:
        # Flat records are the only recent lines that can be purged, so other recent lines skip the anti join.
        is_candidate = F.lit(name in _FLAT_FEEDS) | _is_before_cutoff(cutoff)
        retained = (
            tables[name]
            .where(is_candidate)
            .join(purge_log.where(F.col("feed") == name), "line_id", "left_anti")
        )
        tables[name].where(~is_candidate).unionByName(retained).write.parquet(
            f"{retained_path}/{name}.parquet"
        )

    map_concurrently(purge_log.sparkSession, write_retained, tables)
    return purge_log


def find_lines_to_purge(tables: Mapping[str, DataFrame], cutoff: datetime) -> DataFrame:
    """Return ``(feed, line_id, file_name, reason)`` for each line to purge, without any PII.

    A person expires if all lines identifying them landed before the cutoff. A line attributed only to expired people
    is ``expired`` regardless of its age. A line from before the cutoff with no associated person is ``unattributed``.
    """
    subject_keys = materialize(
        records.union_labelled(
            "feed",
            {
                name: _extract_subject_keys(name, lines)
                for name, lines in tables.items()
            },
        )
    )
    identified = subject_keys.dropna(subset="person")
    person_expiry = identified.groupBy("person").agg(
        F.every(_is_before_cutoff(cutoff)).alias("is_expired")
    )
    identified = materialize(
        lookup_join(identified, person_expiry, "person").drop("person")
    )
    call_expiry = (
        identified.dropna(subset="call")
        .groupBy("call")
        .agg(F.every("is_expired").alias("is_expired"))
    )
    is_linked_by_call = F.col("feed").isin(*_FLAT_FEEDS) & F.col("call").isNotNull()
    flat_records = lookup_join(
        subject_keys.where(is_linked_by_call), call_expiry, "call", how="left"
    )
    line_expiry = records.union_all(
        [
            identified,
            flat_records,
            subject_keys.where(F.isnull("person") & ~is_linked_by_call),
        ]
    )
    reason = F.when(F.col("is_expired"), "expired").when(
        F.isnull("is_expired") & _is_before_cutoff(cutoff), "unattributed"
    )
    return line_expiry.select(
        "feed", "line_id", "file_name", reason.alias("reason")
    ).dropna(subset="reason")


def _is_before_cutoff(cutoff: datetime) -> Column:
    return F.col("landed_at") < time_literal(cutoff)


def _extract_subject_keys(table_name: str, lines: DataFrame) -> DataFrame:
    """Return each line's metadata, normalized ID number (``person``) and BR call id (``call``), without its text."""
    id_number = call_id = F.lit(None).cast("string")
    if table_name == ARCHIVE:
        id_number = parse_csv_line("line", REPORT)["idCard"]
    elif table_name == TZ_PAYLOADS.name:
        lines = records.parse(lines, prune_schema(TZ_PAYLOAD, "basic_info.idcard"))
        id_number = F.col("record.basic_info.idcard")
    else:
        lines = records.parse(lines, struct_type("idCard", "swift_number"))
        if table_name not in _FLAT_FEEDS:
            id_number = F.col("record.idCard")
        if table_name in (BR_RESPONSES.name, *_FLAT_FEEDS):
            call_id = null_if_empty("record.swift_number")
    person_id = null_if_empty(ascii_upper(F.trim(id_number)))
    return lines.select(
        "line_id",
        "file_name",
        "landed_at",
        person_id.alias("person"),
        call_id.alias("call"),
    )
