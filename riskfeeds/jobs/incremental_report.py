"""Build the customer report incrementally, parsing only the lines that landed since the last run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from riskfeeds.functions.times import time_literal
from riskfeeds.jobs.intake import QUARANTINED_LINE_SCHEMA
from riskfeeds.operators import records, validation
from riskfeeds.operators.joins import lookup_join, salted_join
from riskfeeds.providers.feeds import RESPONSE_FEEDS, PerProvider
from riskfeeds.schemas import REPORT_COLUMNS, struct_type
from riskfeeds.session import run_concurrently
from riskfeeds.sources.commits import CommitPartitionedTable, read_parquet
from riskfeeds.sources.landing import filter_by_landing_time
from riskfeeds.sources.scratch import materialize

_CUT_OFF_FORMAT = "%Y%m%d%H%M%S"
_FEATURES_SCHEMA = struct_type("feed", *REPORT_COLUMNS, line_id=LongType())
_REPORT_SCHEMA = struct_type(*REPORT_COLUMNS, run_until=TimestampNTZType())
_QUARANTINE_SCHEMA = struct_type(
    "feed", **{field.name: field.dataType for field in QUARANTINED_LINE_SCHEMA}
)


class IncrementalReport:
    """A report stored as one commit per run, named after the run's cutoff time.

    Each commit contains the run's ``features``, ``quarantine`` and new ``report`` rows. Commits are atomic,
    so the latest one also serves as the high-water mark for the feeds.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._runs = CommitPartitionedTable(spark, path)

    def run(self, responses: PerProvider[DataFrame], until: datetime) -> None:
        """Process lines that landed from the last cutoff up to ``until`` (exclusive, truncated to seconds).

        The input must be complete for that interval. An already processed cutoff is a no-op.
        """
        until = until.replace(microsecond=0)
        since = self.read_until()
        if since and until <= since:
            return
        new_lines = {
            feed.name: feed.check(filter_by_landing_time(lines, since, until))
            for feed, lines in zip(RESPONSE_FEEDS, responses)
        }
        validated = materialize(
            validation.clear_valid_raw_text(records.union_labelled("feed", new_lines))
        )
        features = validation.select_valid(validated).select(*_FEATURES_SCHEMA.names)

        def write_report(path: str) -> None:
            self._newly_complete(features).withColumn(
                "run_until", time_literal(until)
            ).write.parquet(path)

        def write_commit(path: str) -> None:
            run_concurrently(
                self._spark,
                lambda: features.write.parquet(f"{path}/features"),
                lambda: validation.rejected(validated).write.parquet(
                    f"{path}/quarantine"
                ),
                lambda: write_report(f"{path}/report"),
            )

        self._runs.commit(int(until.strftime(_CUT_OFF_FORMAT)), write_commit)

    def read_until(self) -> datetime | None:
        """Return the cutoff of the last committed run, or ``None`` if there is none."""
        commit_numbers = self._runs.numbers()
        return (
            datetime.strptime(str(commit_numbers[-1]), _CUT_OFF_FORMAT)
            if commit_numbers
            else None
        )

    def read(self) -> DataFrame:
        """Read all committed report rows. ``run_until`` is the cutoff of the run that wrote each row."""
        return self._read("report", _REPORT_SCHEMA)

    def read_quarantine(self) -> DataFrame:
        """Read the quarantined lines from all committed runs."""
        return self._read("quarantine", _QUARANTINE_SCHEMA)

    def _read(self, dataset: str, schema: StructType) -> DataFrame:
        paths = [
            f"{self._runs.path_of(commit_number)}/{dataset}"
            for commit_number in self._runs.numbers()
        ]
        return read_parquet(self._spark, paths, schema)

    def _newly_complete(self, new_features: DataFrame) -> DataFrame:
        """Build the report rows that involve at least one new line, without recomputing existing rows."""
        lines = new_features.withColumn("is_new", F.lit(True))
        if self._runs.numbers():
            affected_ids = new_features.select("idCard").distinct()
            old_features = materialize(
                lookup_join(
                    self._read("features", _FEATURES_SCHEMA),
                    affected_ids,
                    "idCard",
                    how="left_semi",
                )
            )
            lines = lines.unionByName(old_features.withColumn("is_new", F.lit(False)))
        join_inputs = [
            _key_by_first_new_provider(lines, feed_index)
            for feed_index in range(len(RESPONSE_FEEDS))
        ]
        return salted_join(
            [join_inputs[0], *(df.drop("idCard") for df in join_inputs[1:])], "key"
        ).select(*REPORT_COLUMNS)


def _key_by_first_new_provider(lines: DataFrame, feed_index: int) -> DataFrame:
    """Return one provider's lines with a join key of ID number and the first provider to contribute a new line.

    In a joined row, that provider's line must be new, earlier providers' must be old, and later ones may be either.
    """
    feed = RESPONSE_FEEDS[feed_index]
    first_new = F.col("first_new")
    is_new = F.col("is_new")
    return (
        lines.where(F.col("feed") == feed.name)
        .withColumn("first_new", F.explode(F.lit(list(range(len(RESPONSE_FEEDS))))))
        .where((first_new < feed_index) | (is_new == (first_new == feed_index)))
        .select(
            F.concat(first_new.cast("string"), "idCard").alias("key"),
            "line_id",
            *feed.columns,
        )
    )
