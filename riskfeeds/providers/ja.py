"""Provider JA: an applicant's activity across lenders, and their phone carrier.

The *statistics* are a JSON-encoded string in the first result entry, ``data.RSL[0].RS.desc``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeeds.functions.values import list_length
from riskfeeds.operators import records, validation
from riskfeeds.schemas import (
    JA_ENVELOPE,
    JA_PERIODS,
    JA_RESPONSE,
    JA_STATS,
    prune_schema,
)

CARRIER_COLUMNS = ("city", "isp", "province")

_STATISTICS_PATH = "data.RSL.RS.desc"
_STATISTICS_TEXT = "get(record.data.RSL, 0).RS.desc"


def decode(lines: DataFrame, *paths: str, enveloped: bool = True) -> DataFrame:
    """Parse each JSON object line into typed, nested columns, pruned to ``paths`` if any are given."""
    return records.unpack(_parse(lines, paths, enveloped))


def decode_statistics(
    lines: DataFrame, *metrics: str, paths: tuple[str, ...] = ("idCard",)
) -> DataFrame:
    """Like :func:`decode`, but add a ``stats`` column, which is null if the statistics are not a JSON object.

    ``metrics`` are paths such as ``TJXX_90d.apptimes``; all metrics are parsed if none are given.
    """
    return records.unpack(
        _with_statistics(_parse(lines, (*paths, _STATISTICS_PATH)), metrics)
    )


def check_features(lines: DataFrame) -> DataFrame:
    """Validate each response and extract the JA report fields: name, ID and first registration within 90 days."""
    parsed_df = _with_statistics(
        _parse(lines, ("realName", "idCard", _STATISTICS_PATH)),
        ("TJXX_90d.regfirsttime",),
    )
    return validation.check(
        parsed_df,
        ["record.realName", "record.idCard", "stats.TJXX_90d.regfirsttime"],
        no_result=F.expr(_STATISTICS_TEXT).isNull(),
        bad_stats=F.col("stats").isNull(),
        no_period=F.col("stats.TJXX_90d").isNull(),
    )


def check_carrier(lines: DataFrame, enveloped: bool = False) -> DataFrame:
    """Validate each payload and extract the phone's carrier and location."""
    return validation.check(
        _parse(lines, ("data.ISPNUM",), enveloped),
        [f"record.data.ISPNUM.{name}" for name in CARRIER_COLUMNS],
        no_carrier=F.col("record.data.ISPNUM").isNull(),
    )


def summary(lines: DataFrame, enveloped: bool = True) -> DataFrame:
    """Flatten each record into one row with its envelope, carrier, and result and error counts."""
    paths = (*JA_ENVELOPE, "data.ISPNUM", "data.RSL.IFT", "data.ECL.IFT")
    return decode(lines, *paths, enveloped=enveloped).select(
        "line_id",
        *JA_ENVELOPE,
        "data.ISPNUM.*",
        list_length("data.RSL").alias("results"),
        list_length("data.ECL").alias("errors"),
    )


def explode_entries(lines: DataFrame) -> DataFrame:
    """Explode each response into one row per result entry (``RSL``) and error entry (``ECL``)."""
    arrays_df = decode(lines, "idCard", "data.RSL", "data.ECL").selectExpr(
        "line_id",
        "idCard",
        "transform(data.RSL, e -> struct(e.RS.code AS code, e.RS.desc AS description, e.IFT AS IFT)) AS RSL",
        "data.ECL",
    )
    return records.explode_arrays(arrays_df, ["line_id", "idCard"], ["RSL", "ECL"])


def explode_statistics(lines: DataFrame) -> DataFrame:
    """Explode each response into one row per reported look-back period, with its metrics as strings."""
    period_structs = ", ".join(
        f"struct('{period}' AS period, stats.{period} AS metrics)"
        for period in JA_PERIODS
    )
    return (
        decode_statistics(lines)
        .selectExpr("line_id", "idCard", f"inline(array({period_structs}))")
        .where(F.col("metrics").isNotNull())
        .select("line_id", "idCard", "period", "metrics.*")
    )


def _parse(
    lines: DataFrame, paths: tuple[str, ...], enveloped: bool = True
) -> DataFrame:
    return records.parse_response(
        lines, prune_schema(JA_RESPONSE, *paths) if paths else JA_RESPONSE, enveloped
    )


def _with_statistics(df: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    return records.parse(
        df,
        prune_schema(JA_STATS, *metrics) if metrics else JA_STATS,
        _STATISTICS_TEXT,
        "stats",
    )
