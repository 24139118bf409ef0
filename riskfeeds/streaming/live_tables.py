"""Tables maintained by streaming upserts: latest profiles, reject rates and daily score statistics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskfeeds.functions.times import exact_time, from_instant, to_instant
from riskfeeds.functions.values import is_non_empty
from riskfeeds.operators import records, validation
from riskfeeds.operators.selection import LANDING_ORDER, sortable_row_struct
from riskfeeds.providers import br, tz
from riskfeeds.schemas import TZ_PAYLOAD, prune_schema
from riskfeeds.sources import landing
from riskfeeds.sources.commits import CommitPartitionedTable, UpsertTable
from riskfeeds.streaming.runner import Schedule, for_each_batch


class ApplicantProfiles:
    """Latest TZ scores per applicant, by report time, so a late-arriving report never overwrites a newer one."""

    _SCHEMA = (
        "idcard string, report_time timestamp_ntz, landed_at timestamp_ntz, line_id bigint,"
        " name string, phone_number string, score_s int, score_l int, lines bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = UpsertTable(spark, path, self._SCHEMA, self._merge)

    def start(self, payload_table: str, schedule: Schedule) -> StreamingQuery:
        """Upsert each micro-batch of TZ payloads. All state is kept in the target table."""
        identity_paths = [
            f"data.basic_info.{field}" for field in ("idcard", "name", "phone_number")
        ]
        field_paths = (*identity_paths, "data.score_s", "data.score_l")
        lines = landing.stream_table(self._spark, payload_table, schedule.max_files)
        profiles_df = tz.decode(
            lines, *field_paths, "data.report_info.time", enveloped=False
        ).select(
            *LANDING_ORDER,
            *field_paths,
            exact_time("data.report_info.time").alias("report_time"),
            F.lit(1).alias("lines"),
        )
        return for_each_batch(
            profiles_df.where(is_non_empty("idcard")),
            self._table.upsert,
            schedule,
            cached=False,
        )

    def read(self) -> DataFrame:
        """Return one row per applicant, with their total record count in ``lines``."""
        return self._table.read().select(
            "idcard",
            "line_id",
            "report_time",
            "name",
            "phone_number",
            "score_s",
            "score_l",
            "lines",
        )

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        latest_record = F.max(
            sortable_row_struct(
                df, ("report_time", *LANDING_ORDER), without=["idcard", "lines"]
            )
        )
        merged_df = df.groupBy("idcard").agg(
            latest_record.alias("newest"), F.sum("lines").alias("lines")
        )
        return merged_df.select("idcard", "newest.*", "lines")


class DecisionWindows:
    """The rule reject rate per product over sliding windows, including those that are still open."""

    _KEYS = ("window_start", "rs_product_name")
    _COUNTS = ("lines", "decided", "rejected")
    _SCHEMA = "window_start timestamp_ntz, rs_product_name string, lines bigint, decided bigint, rejected bigint"

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = UpsertTable(spark, path, self._SCHEMA, self._merge)

    def start(
        self,
        intent_table: str,
        schedule: Schedule,
        length: str = "24 hours",
        slide: str = "6 hours",
    ) -> StreamingQuery:
        """Upsert windowed loan intent counts. Sums are order-independent, so late data is never dropped."""
        lines = landing.stream_table(self._spark, intent_table, schedule.max_files)
        decision = br.normalise_decision("rs_Rule_decision")
        counts_df = records.extract_keys(
            lines, ["rs_product_name", "rs_Rule_decision"]
        ).select(
            from_instant(
                F.window(to_instant("landed_at"), length, slide)["start"]
            ).alias("window_start"),
            "rs_product_name",
            F.lit(1).alias("lines"),
            decision.isNotNull().cast("int").alias("decided"),
            decision.eqNullSafe(br.REJECT).cast("int").alias("rejected"),
        )
        return for_each_batch(counts_df, self._table.upsert, schedule, cached=False)

    def read(self) -> DataFrame:
        """Return the counts and reject rate for each window and product."""
        return self._table.read().withColumn(
            "reject_rate", F.try_divide("rejected", "decided")
        )

    @classmethod
    def _merge(cls, df: DataFrame) -> DataFrame:
        return df.groupBy(*cls._KEYS).agg(
            *(F.sum(name).alias(name) for name in cls._COUNTS)
        )


class DailyScoreStats:
    """Daily statistics for the TZ short score, grouped by report date.

    Lateness depends only on a record's report time and landing time. A watermark would make it depend on
    micro-batch boundaries, and would drop late reports without counting them.
    """

    _SUMS = ("on_time", "late", "scored", "points")
    _SCHEMA = (
        "report_day date, on_time bigint, late bigint, scored bigint, points bigint,"
        " min_score_s int, max_score_s int"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = UpsertTable(spark, path, self._SCHEMA, self._merge)

    def start(
        self,
        payload_table: str,
        late_records_path: str,
        quarantine: str,
        schedule: Schedule,
        allowed_lateness: timedelta = timedelta(hours=48),
    ) -> StreamingQuery:
        """Update the statistics from each micro-batch of TZ payloads, writing late and invalid lines separately."""
        late_table = CommitPartitionedTable(self._spark, late_records_path)
        quarantine_table = CommitPartitionedTable(self._spark, quarantine)
        is_late = F.col("landed_at") > F.col("report_time") + F.lit(allowed_lateness)
        on_time_score = F.when(~is_late, F.col("score_s"))
        stats_columns = [
            F.col("report_time").cast("date").alias("report_day"),
            (~is_late).cast("int").alias("on_time"),
            is_late.cast("int").alias("late"),
            on_time_score.isNotNull().cast("int").alias("scored"),
            *(
                on_time_score.alias(name)
                for name in ("points", "min_score_s", "max_score_s")
            ),
        ]

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            quarantine_table.commit_rows(batch_id, validation.rejected(batch_df))
            late_table.commit_rows(
                batch_id, batch_df.where(is_late).select(*landing.LANDING_SCHEMA.names)
            )
            self._table.upsert(
                validation.select_valid(batch_df).select(*stats_columns), batch_id
            )

        lines = landing.drop_heartbeats(
            landing.stream_table(self._spark, payload_table, schedule.max_files)
        )
        report_time = exact_time("record.report_info.time")
        validated_df = validation.check(
            records.parse(
                lines, prune_schema(TZ_PAYLOAD, "report_info.time", "score_s")
            ),
            [report_time.alias("report_time"), "record.score_s"],
            no_report_time=report_time.isNull(),
        )
        invalid_or_late_line = F.when(
            F.col("reason").isNotNull() | is_late, F.col("line")
        )
        return for_each_batch(
            validated_df.withColumn("line", invalid_or_late_line), write_batch, schedule
        )

    def read(self) -> DataFrame:
        """Return one row per report date. Score statistics include only on-time reports."""
        mean_score = F.try_divide("points", "scored").alias("mean_score_s")
        return self._table.read().select(
            "report_day", "on_time", "late", mean_score, "min_score_s", "max_score_s"
        )

    @classmethod
    def _merge(cls, df: DataFrame) -> DataFrame:
        return df.groupBy("report_day").agg(
            *(F.sum(name).alias(name) for name in cls._SUMS),
            F.min("min_score_s").alias("min_score_s"),
            F.max("max_score_s").alias("max_score_s"),
        )
