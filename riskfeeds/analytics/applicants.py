"""Applicant analytics: special list screening, inquiry velocity, multi-lender activity and regional rollups."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeeds.functions.values import as_count, null_if_empty, is_non_empty
from riskfeeds.operators import records, timeline
from riskfeeds.operators.joins import lookup_join
from riskfeeds.operators.selection import LANDING_ORDER, latest, top_n_per_group
from riskfeeds.providers import br, ja
from riskfeeds.providers.feeds import JA_PAYLOADS
from riskfeeds.sources.scratch import materialize

_REGION_LEVELS = ("province", "city", "isp")


def screen_against_special_list(
    br_lines: DataFrame, special_lines: DataFrame
) -> DataFrame:
    """Return total, checked and hit call counts per applicant, with status ``listed``, ``clear`` or ``unchecked``."""
    calls = (
        records.extract_keys(br_lines, ["idCard", "swift_number"])
        .where(is_non_empty("idCard"))
        .select("idCard", null_if_empty("swift_number").alias("swift_number"))
        .distinct()
    )
    flag = F.col("flag_specialList_c")
    checks = (
        records.extract_keys(special_lines, ["swift_number", "flag_specialList_c"])
        .where(flag.isin(br.LISTED, br.NOT_LISTED))
        .groupBy("swift_number")
        .agg(
            F.count("*").alias("checks"),
            F.min(F.when(flag == br.LISTED, F.col("landed_at"))).alias("hit_at"),
        )
    )
    status = F.when(F.col("hit_calls") > 0, "listed").when(
        F.col("checked_calls") > 0, "clear"
    )
    return (
        lookup_join(calls, checks, "swift_number", how="left")
        .groupBy("idCard")
        .agg(
            F.count("swift_number").alias("calls"),
            F.count("checks").alias("checked_calls"),
            F.count("hit_at").alias("hit_calls"),
            F.min("hit_at").alias("first_hit_at"),
        )
        .withColumn("status", status.otherwise("unchecked"))
    )


def get_listed_applicants(br_lines: DataFrame, special_lines: DataFrame) -> DataFrame:
    """Return the ``idCard`` of every applicant with at least one special list hit."""
    calls = records.extract_keys(br_lines, ["idCard", "swift_number"]).where(
        is_non_empty("idCard")
    )
    hits = (
        records.extract_keys(special_lines, ["swift_number", "flag_specialList_c"])
        .where(
            (F.col("flag_specialList_c") == br.LISTED) & is_non_empty("swift_number")
        )
        .select("swift_number")
        .distinct()
    )
    return (
        lookup_join(calls, hits, "swift_number", how="left_semi")
        .select("idCard")
        .distinct()
    )


def compute_inquiry_velocity(
    br_lines: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Return the applicant's rolling inquiry counts and previous inquiry time as of each BR response."""
    inquiries = (
        records.extract_keys(br_lines, ["idCard"])
        .where(is_non_empty("idCard"))
        .drop("file_name")
    )
    windows = {f"last_{days}d": timedelta(days=days) for days in window_days}
    with_counts = timeline.add_rolling_counts(inquiries, "idCard", windows)
    return with_counts.select(
        "line_id", "idCard", "landed_at", *windows, "previous_landed_at"
    )


def get_top_multi_lender_applicants(
    ja_lines: DataFrame, per_province: int
) -> DataFrame:
    """Return the top applicants per province, ranked by platforms applied to in 90 days, then by amount requested."""
    metrics = ("appplatforms", "apptimes", "appmoney")
    responses = ja.decode_statistics(
        ja_lines,
        *(f"TJXX_90d.{name}" for name in metrics),
        paths=("idCard", "data.ISPNUM.province"),
    )
    activity = responses.where(F.col("stats.TJXX_90d").isNotNull()).select(
        "idCard",
        *LANDING_ORDER,
        null_if_empty("data.ISPNUM.province").alias("province"),
        *(as_count(f"stats.TJXX_90d.{name}").alias(name) for name in metrics),
    )
    active_applicants = latest(activity, "idCard").where(F.col("appplatforms") > 0)
    order_by = [F.desc("appplatforms"), F.desc_nulls_last("appmoney"), "idCard"]
    return top_n_per_group(
        active_applicants, ["province"], order_by, per_province
    ).select(
        "province",
        "place",
        "idCard",
        "appplatforms",
        "apptimes",
        F.col("appmoney").cast("bigint"),
    )


def compute_carrier_rollup(ja_payloads: DataFrame) -> DataFrame:
    """Roll up payload counts by province, city and carrier (``depth`` 0 to 3), with each group's share of its parent."""
    leaf_counts = (
        JA_PAYLOADS.valid(ja_payloads)
        .groupBy(*(null_if_empty(name).alias(name) for name in _REGION_LEVELS))
        .count()
    )
    depth = (len(_REGION_LEVELS) - F.bit_count(F.grouping_id())).alias("depth")
    groups = materialize(
        leaf_counts.rollup(*_REGION_LEVELS).agg(depth, F.sum("count").alias("lines"))
    )
    path = F.array(*_REGION_LEVELS)
    parents = groups.select(
        F.slice(path, 1, "depth").alias("parent"), F.col("lines").alias("parent_lines")
    )
    children = groups.withColumn(
        "parent", F.slice(path, 1, F.greatest(F.col("depth") - 1, F.lit(0)))
    )
    return children.join(parents, "parent").select(
        "depth",
        *_REGION_LEVELS,
        "lines",
        (F.col("lines") / F.col("parent_lines")).alias("share_of_parent"),
    )
