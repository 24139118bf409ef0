"""Store TZ credit reports in a typed table with one row per report number, partitioned by report day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, TimestampNTZType

from riskfeeds.functions.times import exact_time
from riskfeeds.functions.values import is_non_empty
from riskfeeds.operators import records, validation
from riskfeeds.operators.selection import LANDING_ORDER, latest
from riskfeeds.schemas import INT, TEXT, TZ_RESPONSE, prune_schema, struct_type
from riskfeeds.sources import filesystem
from riskfeeds.sources.commits import CommitPartitionedTable
from riskfeeds.sources.scratch import materialize

_SCHEMA = struct_type(
    report_no=TEXT,
    report_day=DateType(),
    idCard=TEXT,
    score_s=INT,
    score_l=INT,
    line_id=LongType(),
    landed_at=TimestampNTZType(),
)
_DAY_PARTITION_PREFIX = "report_day="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TzReportStore:
    """A table partitioned as ``commit=<n>/report_day=<day>``, where each day's latest commit is current.

    A load rewrites only the affected day partitions and commits them atomically.
    """

    def __init__(self, spark: SparkSession, path: str, quarantine: str):
        self._spark = spark
        self._commits = CommitPartitionedTable(spark, path)
        self._quarantine = CommitPartitionedTable(spark, quarantine)

    def load(self, lines: DataFrame, load_number: int) -> None:
        """Upsert response lines by report number, keeping the latest by landing order regardless of load order.

        ``load_number`` identifies this batch in the quarantine. Loads are idempotent.
        """
        validated = materialize(
            validation.clear_valid_raw_text(validate_reports(lines))
        )
        self._quarantine.commit(
            load_number, validation.rejected(validated).write.parquet
        )
        stored = self.read()
        changes = materialize(
            _filter_newer_than_stored(
                latest(validation.select_valid(validated), "report_no"), stored
            )
        )
        # A redelivered report may have a new timestamp, so its previous partition must be rewritten too.
        previous_days = changes.where(F.col("old").isNotNull()).select("old.report_day")
        affected_days = [
            row.report_day
            for row in changes.select("report_day")
            .union(previous_days)
            .distinct()
            .collect()
        ]
        if affected_days:
            self._rewrite(affected_days, stored, changes.select(*_SCHEMA.names))

    def read(self) -> DataFrame:
        """Read the current table. Filters on ``report_day`` use partition pruning."""
        reader = self._spark.read.schema(_SCHEMA)
        partition_paths = list(self.day_folders().values())
        if partition_paths:
            reader = reader.option("basePath", self._commits.path)
        return reader.parquet(*partition_paths).select(*_SCHEMA.names)

    def day_folders(self) -> dict[str, str]:
        """Map each day partition to its current path. Other day folders are superseded and safe to delete."""
        return {
            name: f"{self._commits.path_of(commit_number)}/{name}"
            for commit_number in self._commits.numbers()
            for name in filesystem.list_child_names(
                self._spark, self._commits.path_of(commit_number)
            )
            if name.startswith(_DAY_PARTITION_PREFIX)
        }

    def _rewrite(
        self, affected_days: list[date | None], stored: DataFrame, changes: DataFrame
    ) -> None:
        report_day = F.col("report_day")
        is_affected = report_day.isin([day for day in affected_days if day]) | (
            report_day.isNull() & F.lit(None in affected_days)
        )
        merged = (
            stored.where(is_affected)
            .join(changes, "report_no", "left_anti")
            .unionByName(changes)
        )

        def write_commit(path: str) -> None:
            merged.hint("rebalance", "report_day").write.partitionBy(
                "report_day"
            ).parquet(path)
            # A partition with no remaining reports needs an empty folder to supersede its previous version.
            written = filesystem.list_child_names(self._spark, path)
            for name in {
                f"{_DAY_PARTITION_PREFIX}{day or _NULL_PARTITION}"
                for day in affected_days
            }.difference(written):
                filesystem.make_folder(self._spark, f"{path}/{name}")

        self._commits.commit(self._commits.next_number(), write_commit)


def validate_reports(lines: DataFrame) -> DataFrame:
    """Parse response lines into the table's columns, flagging those without a report number (the merge key)."""
    schema = prune_schema(
        TZ_RESPONSE, "idCard", "data.report_info", "data.score_s", "data.score_l"
    )
    return validation.check(
        records.parse(lines, schema),
        [
            "record.data.report_info.report_no",
            exact_time("record.data.report_info.time").cast("date").alias("report_day"),
            "record.idCard",
            "record.data.score_s",
            "record.data.score_l",
        ],
        no_report_no=~is_non_empty("record.data.report_info.report_no"),
    )


def _filter_newer_than_stored(reports: DataFrame, stored: DataFrame) -> DataFrame:
    ordering_key = F.struct(*LANDING_ORDER)
    existing = stored.select(
        "report_no", F.struct(ordering_key.alias("stamp"), "report_day").alias("old")
    )
    return reports.join(existing, "report_no", "left").where(
        F.col("old").isNull() | (ordering_key > F.col("old.stamp"))
    )
