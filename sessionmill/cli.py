"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from sessionmill.plans.ingest import bans, file_state, loader
from sessionmill.plans.ingest.raw_table import open_raw_table
from sessionmill.plans.insights import (
    attribution,
    delegation,
    estimates,
    tools,
    usage,
    waste,
)
from sessionmill.plans.labelling import digests, labels, prompts
from sessionmill.plans.labelling.run import label_records
from sessionmill.plans.learning import outliers, topics
from sessionmill.plans.records.storage import write_typed_table
from sessionmill.plans.records.typed import get_records_for_analyses
from sessionmill.plans.reports import standard
from sessionmill.plans.reports.publishing import refresh_reports
from sessionmill.plans.sessions.sharing import export_shareable_sessions
from sessionmill.plans.threads import links
from sessionmill.session import build_session
from sessionmill.sources.filesystem import escape_glob
from sessionmill.sources.labelling_files import read_label_log, read_prompt_files
from sessionmill.sources.outputs import read_published
from sessionmill.streaming.changes import ChangeFeed
from sessionmill.streaming.ingest import watch_fleet, watch_logs
from sessionmill.streaming.reports import LIVE_REPORTS
from sessionmill.streaming.runner import Schedule

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], object]

_INSIGHTS = (usage, tools, waste, attribution, delegation, estimates)
_ANALYSES = {
    name: function
    for module in (standard, *_INSIGHTS, links, outliers, topics)
    for name, function in vars(module).items()
    if hasattr(function, "fields")
}
_LIVE_REPORTS = {report.name: report for report in LIVE_REPORTS}
_OPTIONS = {
    "log_root": {"help": "the agent's log folder; * covers many machines"},
    "roots": {
        "help": "a JSONL file or folder with each machine's log_root and metadata"
    },
    "output": {"help": "the folder to write to"},
    "name": {"choices": _ANALYSES, "metavar": "name", "help": "one of: %(choices)s"},
    "live_names": {
        "choices": _LIVE_REPORTS,
        "nargs": "+",
        "metavar": "name",
        "help": "%(choices)s",
    },
    "digests": {
        "help": "a JSON array of digests, or the output of the digests command"
    },
    "label_log": {"help": "a JSONL file or folder of labels"},
    "folder": {"help": "a folder of numbered prompt files"},
    "model": {"help": "a function from prompt to reply, as package.module:function"},
    "--metadata": {
        "default": "{}",
        "help": "JSON tags for every row, such as user and team",
    },
    "--interval": {"type": float, "default": 600, "help": "seconds between passes"},
    "--concurrency": {
        "type": int,
        "help": "model calls at once (default: one per core)",
    },
    "--records": {"help": "read this output of the records command, not the raw table"},
    "--once": {"action": "store_true", "help": "stop after one pass"},
    "--strict": {
        "action": "store_true",
        "help": "fail on a file with over a tenth bad lines",
    },
}
_COMMANDS: dict[str, tuple[Job, tuple[str, ...]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = job, options
        return job

    return register


def _read_raw_history(spark: SparkSession, args: Arguments) -> DataFrame:
    return open_raw_table(spark, args.database, args.table).history()


def _build_schedule(args: Arguments) -> Schedule:
    return Schedule(timedelta(seconds=args.interval), once=args.once)


@_register_command("ingest", "log_root", "--metadata", "--strict")
def _ingest(spark: SparkSession, args: Arguments) -> object:
    """Load all log files under a root."""
    return loader.ingest_once(
        spark,
        args.log_root,
        args.database,
        args.table,
        args.metadata,
        strict=args.strict,
    )


@_register_command("upload", "log_root")
def _upload(spark: SparkSession, args: Arguments) -> object:
    """Load sessions and history without metadata or subagent files."""
    return loader.manual_upload(spark, args.log_root, args.database, args.table)


@_register_command("watch", "log_root", "--metadata", "--interval", "--once")
def _watch(spark: SparkSession, args: Arguments) -> None:
    """Load new and changed log files at an interval."""
    watch_logs(
        spark,
        args.log_root,
        args.database,
        args.table,
        args.metadata,
        _build_schedule(args),
    )


@_register_command("fleet", "roots", "--interval", "--once")
def _fleet(spark: SparkSession, args: Arguments) -> None:
    """Load new and changed log files from many machines at an interval, with per-machine tags."""
    reader = spark.read.schema("log_root string, metadata string").option(
        "mode", "FAILFAST"
    )
    raw_table = open_raw_table(spark, args.database, args.table)
    watch_fleet(
        raw_table, lambda: reader.json(escape_glob(args.roots)), _build_schedule(args)
    )


@_register_command("live", "live_names", "--interval", "--once")
def _run_live_reports(spark: SparkSession, args: Arguments) -> None:
    """Keep the selected live report tables in sync with the raw table."""
    raw_table = open_raw_table(spark, args.database, args.table)
    ChangeFeed.follow_table(
        raw_table, map(_LIVE_REPORTS.get, args.live_names), _build_schedule(args)
    )


@_register_command("compact")
def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the raw table and its file state, dropping superseded rows."""
    raw_table = open_raw_table(spark, args.database, args.table)
    raw_table.compact()
    file_state.open_file_state(raw_table).compact()


@_register_command("records", "output")
def _publish_records(spark: SparkSession, args: Arguments) -> None:
    """Publish the typed records as the table `records`."""
    write_typed_table(_read_raw_history(spark, args), args.output, args.database)


@_register_command("report", "name", "--records")
def _show_report(spark: SparkSession, args: Arguments) -> object:
    """Show one report or analysis."""
    analysis = _ANALYSES[args.name]
    if args.records:
        return analysis(read_published(spark, args.records))
    return analysis(get_records_for_analyses(_read_raw_history(spark, args), analysis))


@_register_command("reports", "output")
def _publish_reports(spark: SparkSession, args: Arguments) -> object:
    """Publish all standard reports."""
    return refresh_reports(_read_raw_history(spark, args), args.output, args.database)


@_register_command("digests", "output")
def _export_digests(spark: SparkSession, args: Arguments) -> None:
    """Export the sessions as digests for labelling."""
    digests.export_digests(_read_raw_history(spark, args), args.output)


@_register_command("prompts", "digests", "label_log", "output")
def _write_prompts(spark: SparkSession, args: Arguments) -> object:
    """Write prompt files for unlabelled sessions."""
    prompts_df = prompts.prepare_prompts(
        spark, args.digests, args.label_log, args.output
    )
    return prompts.batch_manifest(prompts_df).orderBy("batch_id")


@_register_command("manifest", "folder")
def _build_manifest(spark: SparkSession, args: Arguments) -> object:
    """Count the sessions in each pending prompt file."""
    return prompts.batch_manifest(read_prompt_files(spark, args.folder)).orderBy(
        "batch_id"
    )


@_register_command("load-labels", "label_log")
def _load_labels(spark: SparkSession, args: Arguments) -> None:
    """Load a label log into the classification table."""
    table = labels.open_classification_table(spark, args.database)
    labels.load_label_log(table, read_label_log(spark, args.label_log))


@_register_command("label", "model", "output", "--concurrency")
def _label(spark: SparkSession, args: Arguments) -> object:
    """Use a model to label stored sessions that are missing from the classification table."""
    model = pkgutil.resolve_name(args.model)
    table = labels.open_classification_table(spark, args.database)
    records_df = get_records_for_analyses(_read_raw_history(spark, args), label_records)
    return label_records(
        records_df, model, table, args.output, concurrency=args.concurrency
    )


@_register_command("export", "output")
def _export(spark: SparkSession, args: Arguments) -> object:
    """Export the sessions that are labelled free of sensitive information."""
    labels_df = labels.open_classification_table(spark, args.database).current()
    decisions_df = export_shareable_sessions(
        _read_raw_history(spark, args), labels_df, args.output
    )
    return decisions_df.groupBy("decision").count()


@_register_command("erase")
def _erase(spark: SparkSession, args: Arguments) -> None:
    """Erase sessions labelled sensitive from the raw table and block their re-ingestion."""
    labels_df = labels.open_classification_table(spark, args.database).current()
    raw_table = open_raw_table(spark, args.database, args.table)
    for folder in bans.erase_sensitive_sessions(raw_table, labels_df):
        logging.getLogger(__name__).warning(
            "erased rows may remain until you remove %s", folder
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sessionmill")
    parser.add_argument("--database", default="agent_logs", help="default: %(default)s")
    parser.add_argument(
        "--table", default="raw", help="the raw table (default: %(default)s)"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="how many result rows to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected by `argv`. Exceptions propagate, so a failed job exits non-zero."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sessionmill").setLevel(logging.INFO)
    result = args.job(build_session(), args)
    if isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
