"""The command line: one subcommand per job. Cluster settings come from spark-submit as usual."""

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from runclock.operators.representatives import MEAN, MODES, TIME_TO_FINISH
from runclock.operators.validation import ValidationError
from runclock.plans import ingest, jobs
from runclock.plans.catalog import REPORTS, options_of, publish_reports
from runclock.plans.inputs import (
    Inputs,
    MissingInputError,
    open_logs,
    open_settings,
    open_table,
)
from runclock.profile import Logs
from runclock.session import build_session
from runclock.sources.baseline import baseline_from_config
from runclock.sources.log_files import UnreadableLogError, read_log_files
from runclock.sources.run_choice import RunChoice
from runclock.sources.scratch import new_scratch_path, scratch_scope
from runclock.sources.settings import Settings
from runclock.sources.tables import SCHEMAS
from runclock.streaming.event_table import EventTable
from runclock.streaming.incremental import LiveTable
from runclock.streaming.open_tasks import OpenTasks
from runclock.streaming.queries import read_line_stream
from runclock.streaming.refresh import BreakdownStore
from runclock.streaming.reports import LIVE_REPORTS

_STREAMS_WITH_STATE = {"events": EventTable, "open_tasks": OpenTasks}


def _resolve_inputs(spark: SparkSession, args: argparse.Namespace) -> Inputs:
    """The tables of ``--tables``, except for what the other arguments give."""
    tables, settings = {}, None
    if args.settings:
        config = json.loads(Path(args.settings).read_text("utf-8"))
        if "baseline" in config:
            tables["baseline"] = baseline_from_config(spark, config["baseline"])
        settings = Settings.from_config(spark, config)
    if args.logs:
        tables["log_lines"] = read_log_files(spark, *args.logs)
    elif args.lines:
        tables["log_lines"] = spark.read.schema(SCHEMAS["log_lines"]).parquet(
            args.lines
        )
    inputs = Inputs(spark, args.tables, tables, settings).only(args.run_ids, args.algos)
    if not args.ingested:
        return inputs
    choice = RunChoice.named(
        open_settings(spark, inputs).runs, args.run_ids, args.algos
    )
    return replace(
        inputs, log=ingest.IngestedLogs(spark, args.ingested).event_log(choice=choice)
    )


def _report_options(args: argparse.Namespace) -> dict[str, object]:
    return {"run_ids": args.run_ids, "algos": args.algos, **dict(args.set)}


def _load_settings(spark: SparkSession, args: argparse.Namespace) -> Settings:
    return open_settings(spark, _resolve_inputs(spark, args))


def _load_logs_and_settings(inputs: Inputs) -> tuple[Logs, Settings]:
    return open_logs(inputs.spark, inputs), open_settings(inputs.spark, inputs)


def _resolve_output_path(spark: SparkSession, args: argparse.Namespace) -> str:
    return args.output or new_scratch_path(spark, args.command)


def _option(text: str) -> tuple[str, object]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _list(name: str | None) -> list[str]:
    """List the ready-made reports, or explain one."""
    if name is None:
        return [
            f"{each:26}{inspect.getdoc(REPORTS[each]).splitlines()[0]}"
            for each in REPORTS
        ]
    defaults = [
        f"  --set {key}={json.dumps(value)}" for key, value in options_of(name).items()
    ]
    return [inspect.getdoc(REPORTS[name]), "", *defaults]


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one ready-made report."""
    result = REPORTS[args.names[0]](
        spark, _resolve_inputs(spark, args), **_report_options(args)
    )
    if not args.output:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write several ready-made reports from one decoding of the logs."""
    publish_reports(
        _resolve_inputs(spark, args), args.names, args.output, **_report_options(args)
    )


def _breakdown(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split the wall-clock time of every run into buckets."""
    return jobs.publish_breakdown(
        *_load_logs_and_settings(_resolve_inputs(spark, args)),
        _resolve_output_path(spark, args),
        mode=args.mode,
        key=args.key,
        fold=args.fold,
        subtract_accumulable=args.subtract_accumulable,
        seed=args.seed,
    )


def _chart(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stack the runs of every algorithm side by side, by cluster size."""
    logs, settings = _load_logs_and_settings(_resolve_inputs(spark, args))
    output = _resolve_output_path(spark, args)
    return jobs.publish_scaling_chart(
        logs, settings, output, mode=args.mode, fold=args.fold
    )


def _compare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare every run with another system's timings, bucket by bucket."""
    inputs = _resolve_inputs(spark, args)
    return jobs.publish_comparison(
        *_load_logs_and_settings(inputs),
        open_table(spark, inputs, "baseline"),
        _resolve_output_path(spark, args),
        keep_baseline_only=args.keep_baseline_only,
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate logs, and account for every task that is left out."""
    logs, settings = _load_logs_and_settings(_resolve_inputs(spark, args))
    return jobs.check_logs(
        logs, settings, _resolve_output_path(spark, args), strict=args.strict
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish a tree of log files as typed tables."""
    return ingest.ingest_event_logs(
        spark, args.tree, _load_settings(spark, args).runs, args.output
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply one load of log lines to a stored breakdown."""
    lines, settings = _load_logs_and_settings(_resolve_inputs(spark, args))
    store = BreakdownStore(spark, args.output, settings)
    store.apply(args.load, lines)
    return store.read()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the files of log lines that arrive in a folder."""
    if args.name in LIVE_REPORTS:
        report = LIVE_REPORTS[args.name]
        table = LiveTable(
            spark, args.output, report, lambda: _load_settings(spark, args)
        )
    else:
        table = _STREAMS_WITH_STATE[args.name](spark, args.output)
    lines = read_line_stream(spark, args.inbox, args.files_per_batch)
    table.start(
        lines, **({"processingTime": args.every} if args.every else {})
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="runclock", description="Profile Spark event logs."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    listing = commands.add_parser("list", help=_list.__doc__)
    listing.add_argument("name", nargs="?", choices=REPORTS, metavar="NAME")

    def command(job, needs_output: bool = True) -> argparse.ArgumentParser:
        sub = commands.add_parser(job.__name__.lstrip("_"), help=job.__doc__)
        sub.set_defaults(
            job=job, logs=None, lines=None, ingested=None, names=[], set=[]
        )
        sub.set_defaults(run_ids=None, algos=None)
        sub.add_argument(
            "--tables", help="folder of input tables, for what is not given otherwise"
        )
        sub.add_argument(
            "--settings", help="JSON file with the registry, settings and baseline"
        )
        sub.add_argument("--output", required=needs_output, help="folder to write to")
        sub.add_argument(
            "--show", type=int, default=20, help="rows to print (default 20)"
        )
        return sub

    def analysis(job, needs_output: bool = False) -> argparse.ArgumentParser:
        sub = command(job, needs_output)
        logs = sub.add_mutually_exclusive_group()
        logs.add_argument(
            "--logs", nargs="+", help="event-log files, or folders of them"
        )
        logs.add_argument("--lines", help="Parquet table of log lines")
        logs.add_argument("--ingested", help="output folder of the ingest command")
        sub.add_argument(
            "--run", dest="run_ids", action="append", help="only this run; repeatable"
        )
        sub.add_argument(
            "--algo", dest="algos", action="append", help="only this algorithm's runs"
        )
        return sub

    for sub, count in (
        (analysis(_report), 1),
        (analysis(_publish, needs_output=True), "+"),
    ):
        sub.add_argument("names", nargs=count, choices=REPORTS, metavar="NAME")
        sub.add_argument("--set", type=_option, action="append", metavar="OPTION=VALUE")

    breakdown = analysis(_breakdown)
    chart = analysis(_chart)
    for sub in (breakdown, chart):
        sub.add_argument(
            "--mode", choices=MODES, default=MEAN, help="task that stands for a stage"
        )
        sub.add_argument("--fold", action=argparse.BooleanOptionalAction, default=True)
    breakdown.add_argument(
        "--key", default=TIME_TO_FINISH, help="bucket to rank tasks by"
    )
    breakdown.add_argument("--subtract-accumulable", action="store_true")
    breakdown.add_argument("--seed", type=int, default=0)
    analysis(_compare).add_argument("--keep-baseline-only", action="store_true")
    analysis(_check).add_argument(
        "--strict", action="store_true", help="fail if a run is not ok"
    )

    command(_ingest).add_argument(
        "--logs", dest="tree", required=True, help="log folder"
    )

    refresh = command(_refresh)
    refresh.add_argument(
        "--lines", required=True, help="Parquet table of this load's lines"
    )
    refresh.add_argument(
        "--load", required=True, help="name of the load; a repeat is skipped"
    )

    stream = command(_stream)
    stream.add_argument("name", choices=[*_STREAMS_WITH_STATE, *LIVE_REPORTS])
    stream.add_argument(
        "--lines", dest="inbox", required=True, help="folder where files arrive"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(*_list(args.name), sep="\n")
        return 0
    known = [option for name in args.names for option in options_of(name)]
    if unknown := [option for option, _ in args.set if option not in known]:
        parser.error(f"there is no option {unknown[0]!r}; the options are {known}")
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            result = args.job(spark, args)
            if result is not None and args.show:
                result.show(args.show, truncate=False)
    except (ValidationError, MissingInputError, UnreadableLogError) as error:
        print(f"runclock: {error}", file=sys.stderr)
        return 1
    return 0
