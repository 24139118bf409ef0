"""A persisted report table with one row per applicant, updated by upserting new reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds.providers import archive
from riskfeeds.schemas import INT, REPORT_COLUMNS, struct_type
from riskfeeds.sources.commits import CommitPartitionedTable, read_parquet

_NON_KEY_COLUMNS = tuple(name for name in REPORT_COLUMNS if name != "idCard")
_SCHEMA = struct_type(*REPORT_COLUMNS, "action", changed_fields=INT)


class ReportTable:
    """A versioned report table. Each merge commits a full snapshot, so a failure leaves the previous one intact.

    ``action`` records the last merge's effect on a row: ``inserted``, ``replaced`` or ``kept``. For a replaced
    row, ``changed_fields`` counts the fields that differ from the previous version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = CommitPartitionedTable(spark, path)

    def create(self, archive_lines: DataFrame) -> None:
        """Initialize the table with each applicant's latest archived row. No-op if already initialized."""
        audit_columns = {
            "action": F.lit("kept"),
            "changed_fields": F.lit(None).cast(INT),
        }
        snapshot = (
            archive.get_latest_reports(archive_lines)
            .select(*REPORT_COLUMNS)
            .withColumns(audit_columns)
        )
        self._versions.commit(0, snapshot.write.parquet)

    def merge(self, reports: DataFrame) -> None:
        """Upsert ``reports``, which must have one row per ``idCard``. Matched rows are replaced in full."""
        self._versions.commit(
            self._versions.next_number(),
            upsert_reports(self.read(), reports).write.parquet,
        )

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        latest_paths = [
            self._versions.path_of(version) for version in self._versions.numbers()[-1:]
        ]
        return read_parquet(self._spark, latest_paths, _SCHEMA)


def upsert_reports(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` into ``target`` by ``idCard``, keeping unmatched target rows."""
    old, new = F.col("old"), F.col("new")
    joined = target.select("idCard", F.struct(*_NON_KEY_COLUMNS).alias("old")).join(
        source.select("idCard", F.struct(*_NON_KEY_COLUMNS).alias("new")),
        "idCard",
        "full",
    )
    changed_field_count = sum(
        (~old[name].eqNullSafe(new[name])).cast("int") for name in _NON_KEY_COLUMNS
    )
    merged = joined.select(
        "idCard",
        F.coalesce(new, old).alias("fields"),
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .otherwise("replaced")
        .alias("action"),
        F.when(old.isNotNull() & new.isNotNull(), changed_field_count).alias(
            "changed_fields"
        ),
    )
    return merged.select("*", "fields.*").select(*_SCHEMA.names)
