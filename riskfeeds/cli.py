"""Run the jobs that turn credit-data providers' JSON feeds into risk reports."""

import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from riskfeeds.analytics.report_views import build_latest_report, query_features
from riskfeeds.jobs import derived_tables, export, intake, retention
from riskfeeds.jobs.incremental_report import IncrementalReport
from riskfeeds.jobs.report import run_report
from riskfeeds.jobs.report_table import ReportTable
from riskfeeds.jobs.tz_report_store import TzReportStore
from riskfeeds.models import credit, profiles
from riskfeeds.operators.records import extract_paths
from riskfeeds.operators.validation import InvalidLineError
from riskfeeds.plans import inputs
from riskfeeds.plans.catalog import PLANS
from riskfeeds.providers import archive, feeds
from riskfeeds.providers.feeds import FEEDS, STREAM_FEEDS, PerProvider
from riskfeeds.session import build_session
from riskfeeds.sources.landing import filter_by_landing_time, read_folder
from riskfeeds.streaming import alerts, joins, live_tables
from riskfeeds.streaming.cleaning import start_cleaners
from riskfeeds.streaming.landing_stream import start_landing
from riskfeeds.streaming.runner import Schedule, await_all

Command = Callable[[SparkSession, Namespace], None]

_MODELS = {
    "overdue": lambda responses, path: credit.overdue_scorecard(
        responses.tz, responses.br, path
    ),
    "reject": credit.reject_prediction,
    "long-score": lambda responses, path: credit.impute_long_score(responses.tz, path),
    "segments": lambda responses, path: profiles.segment_applicants(responses.ja, path),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        print("\n".join(f"{name}: {plan.__doc__}" for name, plan in PLANS.items()))
        return 0
    try:
        args.command(build_session(args.master), args)
    except InvalidLineError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _report(spark: SparkSession, args: Namespace) -> None:
    """Join three folders of responses into the customer report and append it as CSV."""
    folders = PerProvider(args.ja, args.tz, args.br)
    if args.export:
        export.run_daily_cycle(
            spark, folders, args.output, args.export, args.quarantine, args.files
        )
    else:
        run_report(spark, folders, args.output, args.quarantine)


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Watch feed folders and append each feed's flattened records to a separate folder."""
    folders = {
        feed: getattr(args, feed.name)
        for feed in STREAM_FEEDS
        if getattr(args, feed.name)
    }
    if not folders:
        raise SystemExit("name at least one feed folder to watch")
    await_all(
        start_cleaners(spark, folders, args.output, args.quarantine, _schedule(args))
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Merge the report folder's files and append them to another folder."""
    export.export_report(spark, args.source, args.destination, args.files)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the report folder, removing duplicates appended by reruns."""
    num_files = args.files or spark.sparkContext.defaultParallelism
    export.compact_archive(
        archive.read_folder(spark, args.source), args.destination, num_files
    )


def _mask(spark: SparkSession, args: Namespace) -> None:
    """Export the report folder with masked names and tokenized ID numbers."""
    salt = args.salt_file.read_text(encoding="utf-8").strip()
    export.export_masked(spark, args.source, args.destination, salt)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Copy a folder's valid lines to another folder and quarantine the rest."""
    lines = read_folder(spark, args.source)
    intake.quarantine_invalid_lines(
        FEEDS[args.feed], lines, args.destination, args.quarantine, args.gzip
    )


def _dedupe(spark: SparkSession, args: Namespace) -> None:
    """Copy a folder's lines, dropping redelivered duplicates."""
    intake.write_deduplicated_lines(
        read_folder(spark, args.source), args.destination, args.gzip
    )


def _route(spark: SparkSession, args: Namespace) -> None:
    """Route mixed records into a separate folder per record shape."""
    intake.route_by_shape(
        {args.feed: read_folder(spark, args.source)}, args.destination, args.gzip
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill cleaned intent records from a folder of nested BR responses."""
    derived_tables.backfill_intents(read_folder(spark, args.source), args.destination)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Extract named key paths from a folder of JSON lines."""
    _write_or_show(
        extract_paths(read_folder(spark, args.source), dict(args.paths)), args
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement over the feature tables ja, tz and br."""
    _write_or_show(query_features(_read_responses(spark, args), args.statement), args)


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert each applicant's latest report into a table with one row per applicant."""
    table = ReportTable(spark, args.output)
    if args.archive:
        table.create(archive.read_folder(spark, args.archive))
    table.merge(build_latest_report(_read_responses(spark, args), complete_only=True))


def _land(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder and append its lines to a landing table."""
    await_all([start_landing(spark, args.source, args.destination, _schedule(args))])


def _incremental_report(spark: SparkSession, args: Namespace) -> None:
    """Append the report rows completed by lines that landed since the last run."""
    IncrementalReport(spark, args.output).run(
        inputs.read_responses(spark, args.tables), args.until
    )


def _load_tz(spark: SparkSession, args: Namespace) -> None:
    """Merge the TZ reports that landed in the given time range into a table partitioned by report day."""
    lines = filter_by_landing_time(
        inputs.read_feed(spark, args.tables, feeds.TZ_RESPONSES), args.since, args.until
    )
    TzReportStore(spark, args.output, args.quarantine).load(
        lines, int(f"{args.until:%Y%m%d%H%M%S}")
    )


def _purge(spark: SparkSession, args: Namespace) -> None:
    """Copy the landing tables, excluding applicants last seen before --until, and log the deletions."""
    retention.purge(
        inputs.read_pii_tables(spark, args.tables), args.until, args.output, args.log
    )


def _stream_report(spark: SparkSession, args: Namespace) -> None:
    """Append report rows as soon as all three providers' responses have landed."""
    tables = PerProvider(
        *(inputs.get_table_path(args.tables, feed) for feed in feeds.RESPONSE_FEEDS)
    )
    await_all(
        joins.start_report(spark, tables, args.output, args.quarantine, _schedule(args))
    )


def _stream_checks(spark: SparkSession, args: Namespace) -> None:
    """Append loan intents joined to their special-list checks, or unmatched if no check arrives in time."""
    tables = (
        inputs.get_table_path(args.tables, feed)
        for feed in (feeds.BR_INTENT, feeds.BR_SPECIAL_LIST)
    )
    await_all(
        joins.start_intent_checks(
            spark, *tables, args.output, args.quarantine, _schedule(args)
        )
    )


def _stream_enriched(spark: SparkSession, args: Namespace) -> None:
    """Append new TZ scores enriched with the applicant's latest archived report."""
    table = inputs.get_table_path(args.tables, feeds.TZ_PAYLOADS)
    archive_lines = inputs.read_archive_lines(spark, args.tables)
    await_all(
        [
            joins.start_profile_enrichment(
                spark, table, archive_lines, args.output, _schedule(args)
            )
        ]
    )


def _stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Append one alert per call with a special-list hit."""
    table = inputs.get_table_path(args.tables, feeds.BR_SPECIAL_LIST)
    await_all(
        [alerts.start_special_list_alerts(spark, table, args.output, _schedule(args))]
    )


def _stream_bursts(spark: SparkSession, args: Namespace) -> None:
    """Append completed inquiry bursts per applicant."""
    table = inputs.get_table_path(args.tables, feeds.BR_RESPONSES)
    await_all(
        alerts.start_inquiry_bursts(
            spark, table, args.output, args.quarantine, _schedule(args)
        )
    )


def _stream_profiles(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of each applicant's latest TZ scores."""
    table = inputs.get_table_path(args.tables, feeds.TZ_PAYLOADS)
    await_all(
        [
            live_tables.ApplicantProfiles(spark, args.output).start(
                table, _schedule(args)
            )
        ]
    )


def _stream_decisions(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the reject rate per product over sliding windows."""
    table = inputs.get_table_path(args.tables, feeds.BR_INTENT)
    await_all(
        [live_tables.DecisionWindows(spark, args.output).start(table, _schedule(args))]
    )


def _stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of daily TZ score statistics, routing late reports to a separate folder."""
    table = inputs.get_table_path(args.tables, feeds.TZ_PAYLOADS)
    daily_stats = live_tables.DailyScoreStats(spark, args.output)
    await_all([daily_stats.start(table, args.late, args.quarantine, _schedule(args))])


def _fit(spark: SparkSession, args: Namespace) -> None:
    """Fit a model on the landing tables, save it and score every applicant."""
    _write_or_show(
        _MODELS[args.model](inputs.read_responses(spark, args.tables), args.save_to),
        args,
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a plan on the landing tables."""
    _write_or_show(PLANS[args.plan](spark, args.tables), args)


def _read_responses(spark: SparkSession, args: Namespace) -> PerProvider[DataFrame]:
    return PerProvider(
        *(read_folder(spark, folder) for folder in (args.ja, args.tz, args.br))
    )


def _schedule(args: Namespace) -> Schedule:
    return Schedule(
        args.checkpoint,
        None if args.drain else args.every,
        args.max_files,
        args.max_disorder,
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show()


def _parse_named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not name or not path:
        raise ArgumentTypeError(f"expected NAME=PATH, not {text!r}")
    return name, path


def _build_parent_parsers() -> dict[str, ArgumentParser]:
    names = "responses tables copy gzip files feed output preview quarantine until schedule".split()
    parsers = {name: ArgumentParser(add_help=False) for name in names}
    for provider in PerProvider._fields:
        parsers["responses"].add_argument(
            f"--{provider}", required=True, help="folder of JSON response lines"
        )
    parsers["tables"].add_argument(
        "--tables", required=True, help="folder of the landing tables"
    )
    parsers["copy"].add_argument("source")
    parsers["copy"].add_argument("destination")
    parsers["gzip"].add_argument(
        "--gzip", action="store_true", help="write the lines as gzip files"
    )
    parsers["files"].add_argument(
        "--files", type=int, default=1, help="files to export"
    )
    parsers["feed"].add_argument("--feed", required=True, choices=FEEDS)
    parsers["output"].add_argument(
        "--output", required=True, help="folder of the results"
    )
    parsers["preview"].add_argument(
        "--output", help="new Parquet folder; without it, some rows are shown"
    )
    parsers["quarantine"].add_argument(
        "--quarantine", required=True, help="folder for invalid lines"
    )
    parsers["until"].add_argument(
        "--until", required=True, type=datetime.fromisoformat, help="UTC, excluded"
    )
    parsers["schedule"].add_argument(
        "--checkpoint", required=True, help="shared folder for progress and state"
    )
    parsers["schedule"].add_argument(
        "--every", default=Schedule.every, help="interval between batches"
    )
    parsers["schedule"].add_argument(
        "--drain", action="store_true", help="work off the backlog and stop"
    )
    parsers["schedule"].add_argument(
        "--max-files", type=int, help="most files in one batch"
    )
    parsers["schedule"].add_argument(
        "--max-disorder",
        default=Schedule.max_disorder,
        help="lines further out of order are quarantined as late",
    )
    return parsers


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="riskfeeds", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="command")
    parent_parsers = _build_parent_parsers()

    def add_command(name: str, command: Command, *options: str) -> ArgumentParser:
        parents = [parent_parsers[option] for option in options]
        subparser = commands.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    report = add_command("report", _report, "responses", "output", "files")
    report.add_argument(
        "--quarantine", help="folder for invalid lines; without it, one fails the run"
    )
    report.add_argument(
        "--export", help="afterwards export the whole report folder to this one"
    )
    clean = add_command("clean", _clean, "output", "quarantine", "schedule")
    for feed in STREAM_FEEDS:
        clean.add_argument(f"--{feed.name.replace('_', '-')}", help="folder to watch")
    add_command("export", _export, "copy", "files")
    add_command("compact", _compact, "copy").add_argument(
        "--files", type=int, help="files to write; by default one per core"
    )
    add_command("mask", _mask, "copy").add_argument(
        "--salt-file", required=True, type=Path, help="holds the secret salt"
    )
    add_command("validate", _validate, "copy", "gzip", "feed", "quarantine")
    add_command("dedupe", _dedupe, "copy", "gzip")
    add_command("backfill", _backfill, "copy")
    add_command("route", _route, "copy", "gzip", "feed")
    extract = add_command("extract", _extract, "preview")
    extract.add_argument("source")
    extract.add_argument(
        "paths", nargs="+", type=_parse_named_path, metavar="NAME=PATH"
    )
    add_command("sql", _sql, "responses", "preview").add_argument("statement")
    add_command("upsert", _upsert, "responses", "output").add_argument(
        "--archive", help="report folder to start from"
    )
    add_command("land", _land, "copy", "schedule")
    add_command("grow", _incremental_report, "tables", "output", "until")
    add_command(
        "load-tz", _load_tz, "tables", "output", "quarantine", "until"
    ).add_argument("--since", type=datetime.fromisoformat, help="UTC, included")
    add_command("purge", _purge, "tables", "output", "until").add_argument(
        "--log", required=True, help="new Parquet folder"
    )
    stream_options = ("tables", "output", "schedule")
    add_command("stream-report", _stream_report, *stream_options, "quarantine")
    add_command("stream-checks", _stream_checks, *stream_options, "quarantine")
    add_command("stream-enriched", _stream_enriched, *stream_options)
    add_command("stream-alerts", _stream_alerts, *stream_options)
    add_command("stream-bursts", _stream_bursts, *stream_options, "quarantine")
    add_command("stream-profiles", _stream_profiles, *stream_options)
    add_command("stream-decisions", _stream_decisions, *stream_options)
    add_command(
        "stream-scores", _stream_scores, *stream_options, "quarantine"
    ).add_argument(
        "--late", required=True, help="folder for reports that land too late"
    )
    fit = add_command("fit", _fit, "tables", "preview")
    fit.add_argument("model", choices=_MODELS)
    fit.add_argument("--save-to", required=True, help="new folder for the fitted model")
    add_command("run", _run, "tables", "preview").add_argument(
        "plan", choices=PLANS, metavar="plan"
    )
    commands.add_parser("plans", help="List the plans.").set_defaults(command=None)
    return parser
