"""Tests that each CLI command runs its job. All personal data is synthetic."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from riskfeeds.cli import main
from riskfeeds.jobs.intake import read_quarantine
from riskfeeds.jobs.report_table import ReportTable
from riskfeeds.plans import sql
from riskfeeds.providers.feeds import FEEDS
from riskfeeds.sources import landing
from riskfeeds.streaming.live_tables import (
    DecisionWindows,
    ApplicantProfiles,
    DailyScoreStats,
)
from tests.support.compare import TABLE_NAMES, assert_same_rows, collect_rows
from tests.support.lines import br_line, ja_line, land_file, read_text_lines, tz_line

REPORT_LINE = 'Name,A,2020-01-05,1,"","",1,"","",""'
RESPONSE_ARGS = "--ja @ja --tz @tz --br @br"


@pytest.fixture
def run(spark, samples, tmp_path):
    """Return a CLI runner that expands ``@name`` to a temporary path and ``TABLES`` to the sample tables path."""
    for name, line in (
        ("ja", ja_line("A")),
        ("tz", tz_line("A")),
        ("br", br_line("A")),
    ):
        land_file(tmp_path / name, [line])

    def run_command(command, *extra_args):
        args = (
            arg.replace("@", f"{tmp_path}/").replace("TABLES", f"{samples}/sf0.001")
            for arg in command.split()
        )
        return main([*args, *extra_args])

    return run_command


def test_builds_exports_compacts_and_masks_report(run, tmp_path):
    # Dummy salt for testing only.
    (tmp_path / "salt").write_text("pepper\n")
    assert run(f"report {RESPONSE_ARGS} --output @report") == 0
    assert run(f"report {RESPONSE_ARGS} --output @report --export @daily") == 0
    assert run("export @report @export") == run("compact @report @compacted") == 0
    assert run("mask @compacted @masked --salt-file @salt") == 0
    assert (
        read_text_lines(tmp_path / "daily")
        == read_text_lines(tmp_path / "export")
        == [REPORT_LINE] * 2
    )
    assert read_text_lines(tmp_path / "compacted") == [REPORT_LINE]
    assert read_text_lines(tmp_path / "masked")[0].startswith("N***,")


def test_newline_in_name_does_not_leak_id_number(run, tmp_path):
    # Dummy salt for testing only.
    (tmp_path / "salt").write_text("pepper")
    land_file(tmp_path / "report", ['"Doe\nJr, A",SECRET-ID,,,,,,,,'])
    run("mask @report @masked --salt-file @salt")
    assert read_text_lines(tmp_path / "masked") == [",,,,,,,,,"] * 2


def test_batch_and_streaming_jobs_can_share_quarantine(spark, run, tmp_path):
    land_file(tmp_path / "br", [""])
    run(f"report {RESPONSE_ARGS} --output @report --quarantine @bad")
    run(
        "clean --br-intent-flat @br --output @cleaned --quarantine @bad --checkpoint @state --drain"
    )
    feeds_df = read_quarantine(spark, str(tmp_path / "bad")).select("feed")
    assert sorted(collect_rows(feeds_df)) == [("br_intent_flat",), ("br_responses",)]


def test_report_fails_on_invalid_line_until_feed_is_repaired(run, tmp_path, capsys):
    land_file(tmp_path / "br", ["", br_line("A")])
    assert run(f"report {RESPONSE_ARGS} --output @report") == 1
    assert "br_responses: malformed" in capsys.readouterr().err
    run("validate @br @valid --feed br_responses --quarantine @quarantine")
    run("dedupe @valid @once")
    run("route @once @shapes --feed br_responses")
    assert (
        run(
            "report --ja @ja --tz @tz --br @shapes/provider=br/shape=nested --output @report"
        )
        == 0
    )
    assert read_text_lines(tmp_path / "report") == [REPORT_LINE]


def test_query_commands_write_parquet(spark, run, tmp_path):
    run(
        f"sql {RESPONSE_ARGS} --output @answer",
        "SELECT realName, tot_mons_str FROM ja NATURAL JOIN br",
    )
    run("extract @br months=ApplyLoanStr.m3.id.nbank.tot_mons --output @paths")
    run("run ja_features --tables TABLES --output @features")
    assert collect_rows(spark.read.parquet(str(tmp_path / "answer"))) == [("Name", "1")]
    assert spark.read.parquet(str(tmp_path / "paths")).first().months == "1"
    assert not spark.read.parquet(str(tmp_path / "features")).isEmpty()


@pytest.fixture
def tables(samples, tmp_path):
    """Split the sample tables into time-overlapping files, like a ``land`` backlog. Each feed ends with a heartbeat."""
    for name in TABLE_NAMES:
        table = pq.read_table(f"{samples}/sf0.001/{name}.parquet")
        folder = tmp_path / "tables" / f"{name}.parquet"
        folder.mkdir(parents=True)
        heartbeat = pa.Table.from_pylist(
            [{"landed_at": datetime(2025, 1, 1)}] * (name in FEEDS), table.schema
        )
        pq.write_table(
            pa.concat_tables([table[1::2], heartbeat]), folder / "first.parquet"
        )
        pq.write_table(table[::2], folder / "second.parquet")
    return str(tmp_path / "tables")


def read_committed_rows(spark, path):
    return spark.read.parquet(path).drop("commit")


def test_upsert_backfill_and_land_write_expected_rows(spark, run, tmp_path):
    run(f"upsert {RESPONSE_ARGS} --output @table")
    assert collect_rows(
        ReportTable(spark, f"{tmp_path}/table").read().select("idCard", "tot_mons_str")
    ) == [("A", "1")]
    run("backfill @br @intents")
    assert read_text_lines(tmp_path / "intents") == [",,,,,,,,,"]
    run("land @br @landed --checkpoint @state --drain --max-files 1")
    assert_same_rows(
        landing.read_table(spark, f"{tmp_path}/landed").select("line"),
        zip(read_text_lines(tmp_path / "br")),
    )


def test_fitted_model_can_be_loaded(run, tmp_path):
    run("fit long-score --tables TABLES --save-to @model")
    assert len(PipelineModel.load(f"{tmp_path}/model").stages) == 2


def test_lists_plans(capsys):
    assert main(["plans"]) == 0
    assert "customer_report: The batch job" in capsys.readouterr().out
