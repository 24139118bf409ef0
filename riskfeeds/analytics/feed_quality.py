"""Data quality checks for feed delivery, completeness and consistency."""

from collections.abc import Mapping
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfeeds.functions.times import month_of
from riskfeeds.functions.values import (
    as_count,
    null_if_empty,
    is_non_empty,
    most_frequent,
)
from riskfeeds.operators import records
from riskfeeds.operators.selection import LANDING_ORDER, latest
from riskfeeds.providers import br, ja
from riskfeeds.providers.feeds import PerProvider, extract_valid_features
from riskfeeds.schemas import (
    BR_INTENT_METRICS,
    JA_ACTIVITIES,
    JA_PERIODS,
    REPORT_FEATURES,
    struct_type,
)

SUCCESS_CODE = "00"

# The JA metrics compared in consistency checks are named as an activity followed by one of these suffixes.
_SUFFIXES = ("times", "times_bank", "times_nonbank", "platforms")


def compute_daily_health(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count files, lines, bytes, malformed lines and failed calls per feed and day, filling date gaps with zeros."""
    parsed = records.union_labelled(
        "feed",
        {
            name: records.parse(lines, struct_type("code"))
            for name, lines in feeds.items()
        },
    )
    metrics = {
        "lines": F.count("*"),
        "text_bytes": F.sum(F.octet_length("line")),
        "malformed": F.count_if(F.col("record").isNull()),
        "failed_calls": F.count_if(F.col("record.code") != SUCCESS_CODE),
    }
    per_day = (
        parsed.groupBy(
            "feed", F.col("landed_at").cast("date").alias("active_day"), "file_name"
        )
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .groupBy("feed", "active_day")
        .agg(
            F.count("*").alias("files"), *(F.sum(name).alias(name) for name in metrics)
        )
    )
    next_active_day = F.lead("active_day").over(
        Window.partitionBy("feed").orderBy("active_day")
    )
    is_active = F.col("day") == F.col("active_day")
    return (
        per_day.withColumn(
            "silent_until", F.coalesce(F.date_sub(next_active_day, 1), "active_day")
        )
        .withColumn("day", F.explode(F.sequence("active_day", "silent_until")))
        .select(
            "feed",
            "day",
            *(
                F.when(is_active, F.col(name)).otherwise(0).alias(name)
                for name in ("files", *metrics)
            ),
        )
    )


def compute_call_completeness(
    br_lines: DataFrame, intent_lines: DataFrame, special_lines: DataFrame
) -> DataFrame:
    """Return call counts for each of BR's three feeds and completion latency, grouped by first-seen date.

    A call is ``complete`` once it appears in all three feeds. Latency is measured from its first line to that point.
    """
    feeds = {"responses": br_lines, "intents": intent_lines, "checks": special_lines}
    calls = {
        name: records.extract_keys(lines, ["swift_number"])
        for name, lines in feeds.items()
    }
    arrival_times = (
        F.min(F.when(F.col("feed") == name, F.col("landed_at"))).alias(name)
        for name in feeds
    )
    is_complete = reduce(and_, (F.col(name).isNotNull() for name in feeds))
    latency_minutes = F.when(
        is_complete,
        (F.greatest(*feeds) - F.least(*feeds)).cast("decimal(19, 6)").cast("double")
        / 60,
    )
    return (
        records.union_labelled("feed", calls)
        .where(is_non_empty("swift_number"))
        .groupBy("swift_number")
        .agg(*arrival_times)
        .groupBy(F.least(*feeds).cast("date").alias("day"))
        .agg(
            F.count("*").alias("calls"),
            *(F.count(name).alias(f"in_{name}") for name in feeds),
            F.count(latency_minutes).alias("complete"),
            F.avg(latency_minutes).alias("mean_wait_minutes"),
            F.max(latency_minutes).alias("max_wait_minutes"),
        )
    )


def profile_feature_completeness(responses: PerProvider[DataFrame]) -> DataFrame:
    """Return null, empty and distinct value counts and the most frequent value per report feature and month."""
    values = records.union_all(
        features.withColumn("month", month_of("landed_at")).unpivot(
            "month",
            [name for name in features.columns if name in REPORT_FEATURES],
            "feature",
            "value",
        )
        for features in extract_valid_features(responses)
    )

    def line_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("count")).otherwise(0)

    return (
        values.groupBy("feature", "month", "value")
        .count()
        .groupBy("feature", "month")
        .agg(
            F.sum("count").alias("lines"),
            F.sum(line_count_if(F.col("value").isNull())).alias("null_values"),
            F.sum(line_count_if(F.col("value") == "")).alias("empty_values"),
            F.count_if(is_non_empty("value")).alias("distinct_values"),
            most_frequent(null_if_empty("value"), F.col("count")).alias("top_value"),
            F.max(line_count_if(is_non_empty("value"))).alias("top_lines"),
        )
    )


def find_ja_inconsistencies(ja_lines: DataFrame) -> DataFrame:
    """Return one row per consistency rule violation for each response, period and activity.

    - ``lender_sum``: bank and non-bank counts do not add up to the total;
    - ``platforms``: there are more platforms than events;
    - ``period_order``: a period has more events than the next longer one.

    A rule applies only when all its inputs are valid counts.
    """
    times = F.col("times")
    actual = F.col("found")
    bound = F.col("bound")
    rules = {
        "lender_sum": (times, F.col("times_bank") + F.col("times_nonbank")),
        "platforms": (F.col("platforms"), times),
        "period_order": (times, F.col("longer_times")),
    }
    checks = F.stack(
        F.lit(len(rules)),
        *(arg for name, operands in rules.items() for arg in (F.lit(name), *operands)),
    )
    return (
        _extract_activity_counts(ja_lines)
        .select(
            "line_id",
            "idCard",
            "period",
            "activity",
            checks.alias("check_name", "found", "bound"),
        )
        .where(
            F.when(F.col("check_name") == "lender_sum", actual != bound).otherwise(
                actual > bound
            )
        )
    )


def find_br_mismatches(br_lines: DataFrame, intent_lines: DataFrame) -> DataFrame:
    """Return the metrics that differ between each call's latest nested record and latest flat record."""
    columns = ["swift_number", *BR_INTENT_METRICS]
    paths = {name: br.INTENT_PATHS.get(name, name) for name in columns}

    def get_latest_metrics(calls: DataFrame, output_col: str) -> DataFrame:
        metrics = F.array(*BR_INTENT_METRICS).alias(output_col)
        return latest(
            calls.select("swift_number", *LANDING_ORDER, metrics), "swift_number"
        ).drop(*LANDING_ORDER)

    return (
        get_latest_metrics(records.extract_paths(br_lines, paths), "nested_value")
        .join(
            get_latest_metrics(
                records.extract_keys(intent_lines, columns), "flat_value"
            ),
            "swift_number",
        )
        .withColumn("metric", F.lit(list(BR_INTENT_METRICS)))
        .select(
            "swift_number",
            F.inline(F.arrays_zip("metric", "nested_value", "flat_value")),
        )
        .where(~F.col("nested_value").eqNullSafe(F.col("flat_value")))
    )


def _extract_activity_counts(ja_lines: DataFrame) -> DataFrame:
    """Unpivot counts to one row per response, period and activity, adding the next longer period's event count."""
    metrics = (
        f"{period}.{name}{suffix}"
        for period, name, suffix in product(JA_PERIODS, JA_ACTIVITIES, _SUFFIXES)
    )
    longer_periods = [*(f"stats.{period}" for period in JA_PERIODS[1:]), "NULL"]
    period_args = ", ".join(
        f"'{period}', stats.{period}, {next_period}"
        for period, next_period in zip(JA_PERIODS, longer_periods)
    )
    activity_args = ", ".join(
        ", ".join(
            [
                f"'{name}'",
                *(f"own.{name}{suffix}" for suffix in _SUFFIXES),
                f"longer.{name}times",
            ]
        )
        for name in JA_ACTIVITIES
    )
    count_cols = (*_SUFFIXES, "longer_times")
    return (
        ja.decode_statistics(ja_lines, *metrics)
        .selectExpr(
            "line_id",
            "idCard",
            f"stack({len(JA_PERIODS)}, {period_args}) AS (period, own, longer)",
        )
        .selectExpr(
            "*",
            f"stack({len(JA_ACTIVITIES)}, {activity_args}) AS (activity, {', '.join(count_cols)})",
        )
        .withColumns({name: as_count(name).cast("bigint") for name in count_cols})
    )
