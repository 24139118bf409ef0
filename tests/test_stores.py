"""Tests that stored tables stay consistent across reruns and failures. All personal data is synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskfeeds.jobs.incremental_report import IncrementalReport
from riskfeeds.jobs.report_table import ReportTable
from riskfeeds.jobs.tz_report_store import TzReportStore
from riskfeeds.providers.feeds import PerProvider
from riskfeeds.schemas import REPORT
from riskfeeds.session import overridden
from riskfeeds.sources import filesystem, scratch
from riskfeeds.sources.commits import CommitPartitionedTable, UpsertTable
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.lines import (
    br_line,
    read_data_files,
    hours_after_start,
    ja_line,
    landed,
    table,
    tz_line,
)


def make_tz_report(report_no, day, score=1):
    return tz_line(
        "A",
        score_s=score,
        report_info={"report_no": report_no, "time": f"2024-01-{day} 10:00:00"},
    )


def test_materialize_writes_to_shared_folder(spark, tmp_path):
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {scratch.SHARED_FOLDER_SETTING: str(tmp_path)}):
            df = scratch.materialize(spark.range(3))
    assert df.count() == 3
    assert all(str(tmp_path) in path for path in df.inputFiles())


def test_scratch_path_requires_shared_folder_on_cluster():
    class ClusterSession:
        conf = {}
        sparkContext = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.new_scratch_path(ClusterSession(), "table")


def test_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = CommitPartitionedTable(spark, str(tmp_path))

    def write_then_fail(path):
        spark.range(5).write.parquet(path)
        raise OSError("the run breaks off here")

    with pytest.raises(OSError):
        table.commit(0, write_then_fail)
    assert table.numbers() == [] and not read_data_files(tmp_path)
    table.commit(0, spark.range(2).write.parquet)
    table.commit(0, spark.range(9).write.parquet)
    assert_same_rows(spark.read.parquet(str(tmp_path)), [(0, 0), (1, 0)])


def test_upserts_are_applied_exactly_once_across_snapshots(spark, tmp_path):
    schema = "key string, n bigint"
    totals_table = UpsertTable(
        spark,
        str(tmp_path),
        schema,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        fold_every=2,
    )
    assert totals_table.read().isEmpty()
    for commit_number in (0, 1, 1, 2, 2, 3):
        totals_table.upsert(
            table(spark, [("all", 1), (f"only {commit_number % 2}", 10)], schema),
            commit_number,
        )
    assert_same_rows(totals_table.read(), [("all", 4), ("only 0", 20), ("only 1", 20)])
    scanned_partitions = {
        Path(path).parent.parts[-2:] for path in totals_table.read().inputFiles()
    }
    assert scanned_partitions == {("snapshots", "commit=2"), ("upserts", "commit=3")}


def test_incremental_report_writes_each_row_exactly_once(spark, tmp_path, breaking_off):
    responses = PerProvider(
        landed(spark, [ja_line("A", "old"), "", ja_line("A", "new")], hours=[0, 1, 10]),
        landed(spark, [tz_line("A", 1), tz_line("A", 2)], hours=[0, 10]),
        landed(
            spark,
            [br_line("A", 1), br_line("A", 2), br_line("A", 3)],
            hours=[9, 19, 20],
        ),
    )
    store = IncrementalReport(spark, str(tmp_path))
    store.run(responses, hours_after_start(10))
    store.run(responses, hours_after_start(10))
    with breaking_off(published=False), pytest.raises(OSError):
        store.run(responses, hours_after_start(15))
    assert (store.read_until(), store.read().count()) == (hours_after_start(10), 1)

    IncrementalReport(spark, str(tmp_path)).run(responses, hours_after_start(20))
    expected_rows = [
        (name, loans, months)
        for name in ("old", "new")
        for loans in "12"
        for months in "12"
    ]
    assert_same_rows(
        store.read().select("realName", "loan_offer_sum", "tot_mons_str", "run_until"),
        [
            (*row, hours_after_start(10 if row == ("old", "1", "1") else 20))
            for row in expected_rows
        ],
    )
    assert collect_rows(store.read_quarantine().select("feed", "reason")) == [
        ("ja_responses", "malformed")
    ]


def test_report_table_stays_consistent_after_failed_and_repeated_merges(
    spark, tmp_path
):
    report_table = ReportTable(spark, str(tmp_path))
    report_table.create(landed(spark, ["older,A,1", "old,A,1", "stays,B", 'nobody,""']))
    source_df = table(spark, [("new", "A"), ("fresh", "C")], REPORT)

    def read_summary():
        return report_table.read().select(
            "realName", "regfirsttime", "action", "changed_fields"
        )

    with pytest.raises(PySparkException):
        report_table.merge(
            source_df.repartition(2).withColumn(
                "verif_count", F.raise_error("lost").cast("string")
            )
        )
    unchanged_row = ("stays", None, "kept", None)
    assert_same_rows(read_summary(), [("old", "1", "kept", None), unchanged_row])
    report_table.merge(source_df)
    assert_same_rows(
        read_summary(),
        [
            ("new", None, "replaced", 2),
            unchanged_row,
            ("fresh", None, "inserted", None),
        ],
    )
    report_table.merge(source_df)
    assert_same_rows(
        read_summary(),
        [("new", None, "replaced", 0), unchanged_row, ("fresh", None, "replaced", 0)],
    )


def test_tz_load_rewrites_only_changed_day_partitions(spark, tmp_path):
    store = TzReportStore(
        spark, str(tmp_path / "reports"), str(tmp_path / "quarantine")
    )
    first_batch = [
        make_tz_report("stays", "01"),
        make_tz_report("moves", "02"),
        make_tz_report("undated", "99"),
        make_tz_report("", "01"),
        "{",
    ]
    store.load(landed(spark, first_batch, hours=[5] * 5), 1)
    partitions_before = store.day_folders()

    second_batch = [
        make_tz_report("moves", "03", 2),
        make_tz_report("undated", "03", 2),
        make_tz_report("stays", "01", 2),
    ]
    second_batch = landed(spark, second_batch, hours=[6, 6, 4], first_id=10)
    store.load(second_batch, 2)
    assert_same_rows(
        store.read().select("report_no", F.day("report_day"), "score_s"),
        [("stays", 1, 1), ("moves", 3, 2), ("undated", 3, 2)],
    )
    assert (
        store.day_folders()["report_day=2024-01-01"]
        == partitions_before["report_day=2024-01-01"]
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_same_rows(
        quarantined_df.select("reason"), zip(["no_report_no", "malformed"])
    )

    files_before_rerun = read_data_files(tmp_path)
    store.load(second_batch, 2)
    assert read_data_files(tmp_path) == files_before_rerun


def test_replace_materialized_deletes_only_scratch_tables(spark, tmp_path):
    external_df = scratch.write_and_read(spark.range(3), str(tmp_path / "given"))
    first_df = scratch.replace_materialized(external_df, external_df.where("id > 0"))
    scratch_files = first_df.inputFiles()
    second_df = scratch.replace_materialized(first_df, first_df.where("id > 1"))
    assert (external_df.count(), second_df.count()) == (3, 1)
    assert scratch_files and not any(
        filesystem.exists(spark, path) for path in scratch_files
    )
